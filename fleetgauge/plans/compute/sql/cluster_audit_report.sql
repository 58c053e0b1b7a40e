SELECT vcenter, base_name AS Cluster, cluster_audit, extra, model AS Model, cpumodel AS CPUModel,
       memorysize AS MemorySize, host_count, vm_count, evcmodecluster AS EVC
FROM cluster_metrics
JOIN cluster_name_parts USING (cluster)
ANTI JOIN excluded_base_names USING (base_name)
ORDER BY base_name
