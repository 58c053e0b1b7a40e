SELECT 'capacity_report' AS table_name, count(*) AS row_count FROM cluster_capacity_report
UNION ALL SELECT 'cluster_audit', count(*) FROM cluster_audit_report
UNION ALL SELECT 'capacity_feed', count(*) FROM cleaned_feed
UNION ALL SELECT 'cluster_tags', count(*) FROM tags_by_base_name
UNION ALL SELECT 'feed_quarantine', count(DISTINCT row_no) FROM feed_faults
