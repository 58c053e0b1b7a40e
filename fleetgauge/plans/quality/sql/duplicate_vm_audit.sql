SELECT vmuuid, count(*) AS copies, count(DISTINCT fullname) AS hosts, count(DISTINCT cluster) AS clusters,
       min(cluster) AS first_cluster, max(cluster) AS last_cluster
FROM vm_placements
GROUP BY vmuuid
HAVING copies > 1
