WITH mentions AS (
    SELECT short_name, cluster_name, domain, true AS is_vm FROM mapped_vms
    UNION ALL SELECT short_name, NULL, NULL, false FROM host_name_parts
)
SELECT short_name, count(*) FILTER (is_vm) AS vm_rows, count(DISTINCT cluster_name) AS clusters,
       count(DISTINCT domain) AS domains, count(*) FILTER (NOT is_vm) AS warehouse_hosts,
       CASE WHEN vm_rows = 0 THEN 'warehouse_only'
            WHEN warehouse_hosts = 0 THEN 'inventory_only'
            WHEN clusters > 1 OR domains > 1 OR warehouse_hosts > 1 THEN 'ambiguous'
            ELSE 'matched'
       END AS finding
FROM mentions
WHERE short_name IS NOT NULL
GROUP BY short_name
