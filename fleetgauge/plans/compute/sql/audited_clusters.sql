SELECT DISTINCT concat_ws('-', Cluster, extra) AS cluster_name, Cluster, extra, cluster_audit, MemorySize,
       host_count, vm_count
FROM cluster_audit_report
