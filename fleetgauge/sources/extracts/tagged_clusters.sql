-- One row per tagged cluster, with a column for each fault-zone and operating-system tag.
SELECT entity AS cluster_name,
       MAX(CASE WHEN tagname = 'FZ1' THEN tagname END) AS FZ1,
       MAX(CASE WHEN tagname = 'FZ2' THEN tagname END) AS FZ2,
       MAX(CASE WHEN tagname = 'Linux' THEN tagname END) AS Linux,
       MAX(CASE WHEN tagname = 'Windows' THEN tagname END) AS Windows
FROM tag_assignment
WHERE entitytype = 'ClusterComputeResource'
GROUP BY entity;
