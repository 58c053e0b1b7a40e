WITH systems AS (
    SELECT entity, entitytype, count(DISTINCT tagname) AS tags, if(tags = 1, min(tagname), NULL) AS os
    FROM tag_assignment
    WHERE tagname IN ('Linux', 'Windows')
    GROUP BY entity, entitytype
)
SELECT DISTINCT cluster AS cluster_name, server, pool.os AS cluster_os, vm.os AS vm_os,
       CASE pool.tags WHEN 1 THEN 'opposite_os' WHEN 2 THEN 'cluster_has_both' ELSE 'cluster_has_none' END AS finding
FROM vm_cluster
JOIN systems vm ON vm.entity = server AND vm.entitytype = 'VirtualMachine' AND vm.tags = 1
LEFT JOIN systems pool ON pool.entity = cluster AND pool.entitytype = 'ClusterComputeResource'
WHERE cluster IS NOT NULL AND pool.os IS DISTINCT FROM vm.os
