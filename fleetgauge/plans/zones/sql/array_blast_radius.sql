SELECT array_alias, count(DISTINCT short_name) AS hosts, count(DISTINCT cluster_name) AS clusters,
       count(DISTINCT vm_name) AS vms, count(DISTINCT vm_name) FILTER (arrays = 1) AS stranded_vms
FROM (SELECT *, count(*) OVER (PARTITION BY short_name) AS arrays FROM host_arrays)
LEFT JOIN mapped_vms USING (short_name)
GROUP BY array_alias
