WITH promised AS (
    SELECT ESXiHost AS short_name, sum(VMAllocatedTB) AS vm_tb FROM sum_vm_storage_by_host GROUP BY ALL
), provided AS (
    SELECT ESXiHost AS short_name, coalesce(sum(AllocatedTB::DECIMAL(28, 4)), 0)::DOUBLE AS array_tb
    FROM (SELECT DISTINCT ESXiHost, "Array", AllocatedTB FROM host_storage_report WHERE ESXiHost IS NOT NULL)
    GROUP BY ALL
)
SELECT short_name, vm_tb, array_tb, vm_tb / nullif(array_tb, 0) AS commit_ratio
FROM promised
FULL JOIN provided USING (short_name)
