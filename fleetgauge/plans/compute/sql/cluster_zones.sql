SELECT entity AS cluster_name, coalesce(FZ1, FZ2) AS zone_tag
FROM tag_matrix
WHERE (FZ1 IS NULL) <> (FZ2 IS NULL)
