SELECT * FROM cluster_configs ORDER BY CPUModel DESC, MemorySize DESC, Model, Cluster
