WITH new_day AS (
    SELECT max(fulldate) AS snapshot_day FROM date_dimension WHERE latest = 1
), old_day AS (
    SELECT max(fulldate) AS snapshot_day FROM date_dimension WHERE fulldate < (FROM new_day)
)
SELECT hosttk, storagetk,
       CASE WHEN earlier.allocated_mb IS NULL THEN 'added'
            WHEN later.allocated_mb IS NULL THEN 'removed'
            ELSE 'resized'
       END AS change_kind,
       earlier.allocated_mb AS old_mb, later.allocated_mb AS new_mb,
       coalesce(new_mb, 0) - coalesce(old_mb, 0) AS change_mb
FROM (FROM daily_allocations JOIN old_day USING (snapshot_day)) earlier
FULL JOIN (FROM daily_allocations JOIN new_day USING (snapshot_day)) later USING (hosttk, storagetk)
WHERE old_mb IS DISTINCT FROM new_mb
