SELECT DISTINCT Cluster, Location FROM dated_metrics
