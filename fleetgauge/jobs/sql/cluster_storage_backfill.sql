SELECT DISTINCT snapshot_day, base_name AS Cluster, extra, AllocatedTB, UsedTB, "Array", Tier
FROM reported_volumes
JOIN (SELECT DISTINCT base_name, extra, short_name FROM mapped_vms) ON short_name = ESXiHost
