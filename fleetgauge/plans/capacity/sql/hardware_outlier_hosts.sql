WITH members AS (
    SELECT DISTINCT cluster AS cluster_name, fullname, model, cpumodel, memorysize
    FROM host_hw
    WHERE cluster || fullname || model || cpumodel IS NOT NULL AND memorysize IS NOT NULL
), usual AS (
    SELECT cluster_name, model AS usual_model, cpumodel AS usual_cpumodel, memorysize AS usual_memorysize,
           count(*) AS usual_hosts
    FROM members
    GROUP BY cluster_name, model, cpumodel, memorysize
    QUALIFY row_number() OVER (
        PARTITION BY cluster_name ORDER BY count(*) DESC, cpumodel DESC, memorysize DESC, model
    ) = 1
)
SELECT *
FROM members
JOIN usual USING (cluster_name)
WHERE model <> usual_model OR cpumodel <> usual_cpumodel OR memorysize <> usual_memorysize
