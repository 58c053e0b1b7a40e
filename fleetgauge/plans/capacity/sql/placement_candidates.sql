WITH candidates AS (
    SELECT Location AS site, coalesce(FZ1, FZ2) AS zone_tag, coalesce(Linux, Windows) AS os_tag,
           concat_ws('-', Cluster, extra) AS cluster_name, min(extra_hosts) AS spare_hosts
    FROM cluster_capacity_report
    WHERE extra_hosts >= 1 AND (FZ1 IS NULL) <> (FZ2 IS NULL) AND (Linux IS NULL) <> (Windows IS NULL)
    GROUP BY ALL
)
SELECT site, zone_tag, os_tag,
       row_number() OVER (PARTITION BY site, zone_tag, os_tag ORDER BY spare_hosts DESC, cluster_name)::INTEGER
           AS place,
       cluster_name, spare_hosts
FROM candidates
QUALIFY place <= 5
