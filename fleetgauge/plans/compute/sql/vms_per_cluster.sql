SELECT cluster, count(vmuuid) AS vm_count FROM unique_placements GROUP BY cluster
