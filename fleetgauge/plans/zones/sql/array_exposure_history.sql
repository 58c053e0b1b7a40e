WITH days AS (
    SELECT "Array" AS array_alias, snapshot_day, count(DISTINCT zone_tag) = 2 AS exposed
    FROM cluster_storage_backfill
    LEFT JOIN cluster_zones ON cluster_name = concat_ws('-', Cluster, extra)
    WHERE Cluster IS NOT NULL AND "Array" IS NOT NULL
    GROUP BY ALL
)
SELECT array_alias, min(snapshot_day) FILTER (exposed) AS first_exposed,
       max(snapshot_day) FILTER (exposed) AS last_exposed, count(*) FILTER (exposed) AS exposed_days,
       count(*) AS reported_days
FROM days
GROUP BY array_alias
HAVING bool_or(exposed)
