SELECT * FROM reported_metrics LEFT JOIN cluster_audit_report USING (Cluster)
