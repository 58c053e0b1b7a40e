SELECT DISTINCT ESXiHost AS short_name, "Array" AS array_alias
FROM host_storage_report
WHERE ESXiHost IS NOT NULL AND "Array" IS NOT NULL
