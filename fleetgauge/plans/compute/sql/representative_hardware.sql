SELECT Cluster AS cluster, Model AS model, CPUModel AS cpumodel, MemorySize AS memorysize
FROM cluster_configs
QUALIFY row_number() OVER (PARTITION BY Cluster ORDER BY CPUModel DESC, MemorySize DESC, Model) = 1
