SELECT entity,
       min(tagname) FILTER (tagname = 'FZ1') AS FZ1,
       min(tagname) FILTER (tagname = 'FZ2') AS FZ2,
       min(tagname) FILTER (tagname = 'Linux') AS Linux,
       min(tagname) FILTER (tagname = 'Windows') AS Windows
FROM cluster_tag_assignments
GROUP BY entity
