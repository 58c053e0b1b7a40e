WITH RECURSIVE reached(origin, cluster_name) AS (
    SELECT cluster_name, cluster_name FROM array_links
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbour_clusters USING (cluster_name)
), members AS (
    SELECT cluster_name, min(origin) AS domain_name FROM reached GROUP BY cluster_name
), domains AS (
    SELECT domain_name, count(DISTINCT cluster_name) AS domain_clusters,
           count(DISTINCT array_alias) AS domain_arrays, count(DISTINCT zone_tag) = 2 AS spans_zones
    FROM members
    JOIN array_links USING (cluster_name)
    LEFT JOIN cluster_zones USING (cluster_name)
    GROUP BY domain_name
)
SELECT * FROM members JOIN domains USING (domain_name)
