SELECT DISTINCT host_storage_report.*, cluster_name
FROM host_storage_report
JOIN mapped_vms ON short_name = ESXiHost
