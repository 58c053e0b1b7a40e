SELECT cluster AS Cluster, model AS Model, cpumodel AS CPUModel, memorysize AS MemorySize,
       count(DISTINCT fullname) AS "Count"
FROM unique_placements
WHERE model IS NOT NULL AND cpumodel IS NOT NULL AND memorysize IS NOT NULL
GROUP BY ALL
