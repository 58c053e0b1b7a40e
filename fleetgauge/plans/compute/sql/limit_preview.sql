SELECT * FROM agg_hosts_per_config ORDER BY Cluster, Model, CPUModel, MemorySize LIMIT 5
