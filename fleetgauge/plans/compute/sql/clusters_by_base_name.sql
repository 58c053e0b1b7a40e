SELECT * EXCLUDE (extra) FROM audited_clusters ORDER BY Cluster, cluster_name
