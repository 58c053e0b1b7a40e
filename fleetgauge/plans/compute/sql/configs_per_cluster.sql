SELECT Cluster AS cluster, count(*) AS cluster_audit FROM cluster_configs GROUP BY ALL
