WITH centred AS (
    SELECT *, median(used_mb) OVER pair AS median_mb
    FROM daily_host_use
    WINDOW pair AS (PARTITION BY hosttk, storagetk)
    QUALIFY count(*) OVER pair >= 7
)
SELECT *, median(abs(used_mb - median_mb)) OVER (PARTITION BY hosttk, storagetk) AS mad_mb
FROM centred
QUALIFY mad_mb > 0 AND abs(used_mb - median_mb) > 5 * mad_mb
