WITH listings AS (
    SELECT string_split(lower(fullname), '.')[1] AS short_name, list(cluster) AS clusters
    FROM host_hw
    WHERE cluster IS NOT NULL
    GROUP BY ALL
)
SELECT short_name, cluster_name AS mapped_cluster, list_min(clusters) AS listed_cluster, count(*) AS vm_rows
FROM mapped_vms
JOIN listings USING (short_name)
WHERE NOT list_contains(clusters, cluster_name)
GROUP BY ALL
