-- Within a run of equal allocations, the two row numbers advance together.
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY hosttk, storagetk ORDER BY snapshot_day)
              - row_number() OVER (PARTITION BY hosttk, storagetk, allocated_mb ORDER BY snapshot_day) AS run
    FROM daily_allocations
)
SELECT hosttk, storagetk, min(snapshot_day) AS valid_from,
       lead(min(snapshot_day)) OVER (PARTITION BY hosttk, storagetk ORDER BY min(snapshot_day)) AS valid_to,
       max(snapshot_day) AS last_seen, count(*) AS days_seen, allocated_mb
FROM runs
GROUP BY hosttk, storagetk, allocated_mb, run
