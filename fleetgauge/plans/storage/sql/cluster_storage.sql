SELECT DISTINCT base_name AS Cluster, extra, AllocatedTB, UsedTB, "Array", Tier
FROM host_storage_report
JOIN mapped_vms ON short_name = ESXiHost
