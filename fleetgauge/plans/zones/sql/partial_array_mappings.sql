WITH members AS (
    SELECT DISTINCT cluster_name, short_name FROM mapped_vms JOIN host_arrays USING (short_name)
)
SELECT cluster_name, array_alias, count(*) AS cluster_hosts, count(sees) AS mapped_hosts,
       min(short_name) FILTER (sees IS NULL) AS first_missing_host
FROM array_links
JOIN members USING (cluster_name)
LEFT JOIN (SELECT *, true AS sees FROM host_arrays) USING (short_name, array_alias)
GROUP BY cluster_name, array_alias
HAVING mapped_hosts < cluster_hosts
