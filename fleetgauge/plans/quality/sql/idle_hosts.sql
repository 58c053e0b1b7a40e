WITH hosts AS (
    SELECT fullname, min(cluster) AS cluster_name, max(memorysize) AS memorysize
    FROM host_hw
    ANTI JOIN active_vm_records USING (fullname)
    WHERE fullname IS NOT NULL
    GROUP BY fullname
)
SELECT hosts.*, count(esxihost) AS past_records, max(recordedat) AS last_recorded
FROM hosts
LEFT JOIN vm_inv ON esxihost = fullname
GROUP BY ALL
