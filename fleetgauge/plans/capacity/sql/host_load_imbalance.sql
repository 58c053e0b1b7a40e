WITH loads AS (
    SELECT cluster AS cluster_name, fullname, count(DISTINCT vmuuid) AS vms
    FROM host_hw
    LEFT JOIN active_vm_records USING (fullname)
    WHERE cluster IS NOT NULL AND fullname IS NOT NULL
    GROUP BY ALL
)
SELECT cluster_name, count(*) AS hosts, min(vms) AS min_vms, median(vms) AS median_vms, max(vms) AS max_vms,
       first(fullname ORDER BY vms DESC, fullname) AS busiest_host,
       max(vms) / nullif(sum(vms), 0) AS busiest_share
FROM loads
GROUP BY cluster_name
