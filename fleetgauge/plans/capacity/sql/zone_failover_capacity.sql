WITH installed AS (
    SELECT cluster AS cluster_name, CASE WHEN bool_and(coalesce(gb > 0, false)) THEN sum(gb) END AS installed_gb
    FROM (SELECT cluster, fullname, max(memorysize) AS gb FROM host_hw WHERE fullname IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), allocable AS (
    SELECT DATACENTER AS datacenter, CL_NAME AS cluster_name, min(MEM_CAPACITY_ALLOCABLE_C) AS allocable_gb
    FROM cleaned_feed
    GROUP BY ALL
), scenarios AS (
    SELECT *, installed_gb - allocable_gb AS used_gb, unnest(['FZ1', 'FZ2']) AS failed_zone
    FROM allocable
    FULL JOIN installed USING (cluster_name)
    JOIN cluster_zones USING (cluster_name)
), totals AS (
    SELECT datacenter, failed_zone, count(*) FILTER (zone_tag = failed_zone) AS clusters,
           count(*) FILTER (zone_tag = failed_zone AND used_gb IS NULL) AS unmeasured_clusters,
           sum(if(zone_tag = failed_zone, greatest(used_gb, 0), 0)) AS displaced_gb,
           sum(if(zone_tag <> failed_zone, greatest(allocable_gb, 0), 0)) AS surviving_spare_gb
    FROM scenarios
    GROUP BY datacenter, failed_zone
)
SELECT *, max(if(datacenter IS NULL, clusters, 0)) OVER (PARTITION BY failed_zone) AS unplaced_clusters,
       CASE WHEN displaced_gb > surviving_spare_gb THEN false
            WHEN unmeasured_clusters + unplaced_clusters = 0 THEN true END AS absorbed
FROM totals
