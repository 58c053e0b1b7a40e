SELECT storagetk, snapshot_day, count(*) AS hosts, sum(used_mb)::BIGINT AS used_mb FROM daily_host_use GROUP BY ALL
