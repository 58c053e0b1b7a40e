SELECT hosttk, storagetk, snapshot_day, max(usedcapacitymb) AS used_mb
FROM daily_facts
WHERE usedcapacitymb IS NOT NULL
GROUP BY ALL
