SELECT cluster, count(DISTINCT fullname) AS host_count FROM unique_placements GROUP BY cluster
