SELECT Cluster, Model, CPUModel, MemorySize FROM agg_hosts_per_config
