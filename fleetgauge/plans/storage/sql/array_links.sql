SELECT DISTINCT cluster_name, array_alias
FROM host_arrays
JOIN mapped_vms USING (short_name)
WHERE cluster_name IS NOT NULL
