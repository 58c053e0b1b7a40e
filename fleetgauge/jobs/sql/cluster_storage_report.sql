SELECT * FROM dated_cluster_storage
