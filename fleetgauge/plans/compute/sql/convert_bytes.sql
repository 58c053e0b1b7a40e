WITH metrics AS (
    SELECT cl_name, pulledat, 'memory' AS metric, mem_capacity_allocable_c AS text FROM capacity_history
    UNION ALL
    SELECT cl_name, pulledat, 'storage', stg_capacity_allocable_c FROM capacity_history
)
SELECT cl_name, pulledat, metric, number AS size_b,
       printf('%.2f', number / 1024)::DOUBLE AS size_kb,
       printf('%.2f', number / 1024 ** 2)::DOUBLE AS size_mb,
       gb AS size_gb,
       printf('%.2f', number / 1024 ** 4)::DOUBLE AS size_tb
FROM metrics
LEFT JOIN feed_numbers USING (text)
