SELECT vcenter, cluster, fullname, model, cpumodel, memorysize, vmuuid, evcmodecluster
FROM active_vm_records
JOIN hosts_in_scope USING (fullname)
