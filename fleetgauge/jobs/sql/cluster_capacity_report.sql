SELECT Location, vcenter, Cluster, extra, cluster_audit, FUNCTIONALITY, Model, CPUModel, MemorySize,
       host_count, vm_count, STG_CAPACITY_ALLOCABLE_C, MEM_CAPACITY_ALLOCABLE_C, VCPU_DENSITY, EVC,
       TRY_CAST(floor(MEM_CAPACITY_ALLOCABLE_C / nullif(MemorySize, 0)) AS BIGINT) AS extra_hosts,
       Linux, Windows, FZ1, FZ2, date_update, dc
FROM dated_metrics
LEFT JOIN cluster_audit_report USING (Cluster)
LEFT JOIN tags_by_base_name USING (Cluster)
