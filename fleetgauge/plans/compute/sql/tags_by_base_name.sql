SELECT string_split(entity, '-')[1] AS Cluster, FZ1, FZ2, Linux, Windows,
       substr(entity, nullif(strpos(entity, '-'), 0) + 1) AS extra2
FROM tag_matrix
