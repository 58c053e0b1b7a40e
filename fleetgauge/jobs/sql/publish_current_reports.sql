SELECT dataset, nullif(Cluster, '') AS Cluster, date_update, count(*) AS row_count
FROM (
    SELECT 'cluster_capacity_report' AS dataset, Cluster, date_update FROM cluster_capacity_report
    UNION ALL SELECT 'cluster_audit_report', Cluster, NULL FROM cluster_audit_report
    UNION ALL SELECT 'capacity_feed_clean', Cluster, NULL FROM capacity_feed_clean
    UNION ALL SELECT 'cluster_tags_report', Cluster, NULL FROM cluster_tags_report
    UNION ALL SELECT 'cluster_storage_report', Cluster, date_update FROM cluster_storage_report
)
GROUP BY ALL
