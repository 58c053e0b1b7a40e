SELECT *, used_mb - lag(used_mb) OVER days AS change_mb,
       (snapshot_day - lag(snapshot_day) OVER days)::INTEGER AS gap_days,
       avg(used_mb) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d_mb
FROM daily_array_use
WINDOW days AS (PARTITION BY storagetk ORDER BY snapshot_day)
