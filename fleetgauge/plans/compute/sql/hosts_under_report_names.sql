SELECT vcenter, cluster AS Cluster, fullname AS FullName, model AS Model, cpumodel AS CPUModel,
       memorysize AS MemorySize, evcmodecluster AS EVC
FROM host_hw
