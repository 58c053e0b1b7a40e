WITH mentions AS (
    SELECT Cluster, 'audit' AS source FROM cluster_audit_report
    UNION ALL SELECT Cluster, 'feed' FROM cleaned_feed
    UNION ALL SELECT Cluster, 'tags' FROM tags_by_base_name
    UNION ALL SELECT Cluster, 'report' FROM cluster_capacity_report
)
SELECT Cluster AS base_name,
       count(*) FILTER (source = 'audit') AS audit_rows, count(*) FILTER (source = 'feed') AS feed_rows,
       count(*) FILTER (source = 'tags') AS tag_rows, count(*) FILTER (source = 'report') AS report_rows,
       CASE WHEN audit_rows = 0 AND feed_rows = 0 THEN 'tags_only'
            WHEN feed_rows = 0 THEN 'not_in_feed'
            WHEN audit_rows = 0 THEN 'not_in_inventory'
            WHEN report_rows > 1 THEN 'multiplied'
            WHEN tag_rows = 0 THEN 'untagged'
            ELSE 'ok'
       END AS finding
FROM mentions
WHERE Cluster IS NOT NULL
GROUP BY Cluster
