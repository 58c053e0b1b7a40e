SELECT Cluster, ESXiHost, coalesce(sum(VMAllocatedTB), 0) AS VMAllocatedTB
FROM join_vm_storage
WHERE Cluster IS NOT NULL AND ESXiHost IS NOT NULL
GROUP BY ALL
