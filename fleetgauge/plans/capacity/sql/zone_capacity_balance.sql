WITH clusters AS (
    SELECT DATACENTER AS datacenter, CL_NAME AS cluster_name, greatest(min(MEM_CAPACITY_ALLOCABLE_C), 0) AS spare
    FROM cleaned_feed
    WHERE CL_NAME IS NOT NULL
    GROUP BY ALL
)
SELECT datacenter,
       count(*) FILTER (zone_tag = 'FZ1') AS fz1_clusters, count(*) FILTER (zone_tag = 'FZ2') AS fz2_clusters,
       count(*) FILTER (zone_tag IS NULL) AS unzoned_clusters,
       sum(if(zone_tag = 'FZ1', spare, 0)) AS fz1_spare_gb, sum(if(zone_tag = 'FZ2', spare, 0)) AS fz2_spare_gb,
       fz1_spare_gb / nullif(fz1_spare_gb + fz2_spare_gb, 0) AS fz1_share
FROM clusters
LEFT JOIN cluster_zones USING (cluster_name)
GROUP BY datacenter
