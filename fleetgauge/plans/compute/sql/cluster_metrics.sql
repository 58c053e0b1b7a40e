SELECT cluster, vcenter, evcmodecluster, host_count, vm_count, cluster_audit, model, cpumodel, memorysize
FROM hosts_per_mode
JOIN hosts_per_cluster USING (cluster)
JOIN vms_per_cluster USING (cluster)
LEFT JOIN configs_per_cluster USING (cluster)
LEFT JOIN representative_hardware USING (cluster)
