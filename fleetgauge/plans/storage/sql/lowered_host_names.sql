SELECT DISTINCT esxihost, lower(esxihost) AS lowered FROM vm_cluster
