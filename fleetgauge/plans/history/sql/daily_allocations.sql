SELECT hosttk, storagetk, snapshot_day, coalesce(sum(DISTINCT provisionedcapacitymb), 0)::BIGINT AS allocated_mb
FROM daily_facts
GROUP BY ALL
