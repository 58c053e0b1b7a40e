SELECT * REPLACE (nullif(Cluster, '') AS Cluster, nullif(extra2, '') AS extra2) FROM tags_by_base_name
