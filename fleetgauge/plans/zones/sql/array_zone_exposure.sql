SELECT array_alias,
       count(*) FILTER (zone_tag = 'FZ1') AS fz1_clusters,
       count(*) FILTER (zone_tag = 'FZ2') AS fz2_clusters,
       count(*) FILTER (zone_tag IS NULL) AS unzoned_clusters,
       count(DISTINCT zone_tag) = 2 AS serves_both
FROM array_links
LEFT JOIN cluster_zones USING (cluster_name)
GROUP BY array_alias
