-- Every active VM record with the hardware of its host.
SELECT host.vcenter AS vcenter, host.cluster AS Cluster, host.fullname AS FullName,
       host.model AS Model, host.cpumodel AS CPUModel, host.memorysize AS MemorySize,
       vm.vmuuid AS VMUuid, host.evcmodecluster AS EVC
FROM vm_inv vm
INNER JOIN host_hw host ON host.fullname = vm.esxihost
WHERE vm.isactive = 1
  AND host.cluster NOT LIKE '%ESXC%' -- also drops hosts without a cluster
