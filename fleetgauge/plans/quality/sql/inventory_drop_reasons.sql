WITH fates AS (
    SELECT vm.vmuuid,
           CASE WHEN isactive IS DISTINCT FROM 1 THEN 'inactive'
                WHEN NOT EXISTS (FROM host_hw WHERE fullname = esxihost) THEN 'unknown_host'
                WHEN NOT EXISTS (FROM hosts_in_scope WHERE fullname = esxihost) THEN 'out_of_scope'
                WHEN repeated.copies IS NOT NULL THEN 'duplicate'
                WHEN vm.vmuuid IS NULL THEN 'no_uuid'
                ELSE 'kept'
           END AS reason
    FROM vm_inv vm
    LEFT JOIN duplicate_vm_audit repeated ON repeated.vmuuid IS NOT DISTINCT FROM vm.vmuuid
)
SELECT reason, count(*) AS records, count(DISTINCT vmuuid) AS uuids,
       records / (SELECT count(*) FROM vm_inv) AS record_share
FROM fates
GROUP BY reason
