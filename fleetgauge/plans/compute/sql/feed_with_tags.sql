SELECT * FROM reported_metrics LEFT JOIN tags_by_base_name USING (Cluster)
