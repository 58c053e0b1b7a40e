SELECT cluster_name AS Cluster, short_name AS ESXiHost, vm_name AS Server, vmallocatedtb AS VMAllocatedTB
FROM mapped_vms
LEFT JOIN vm_storage ON vm_storage.server = vm_name
