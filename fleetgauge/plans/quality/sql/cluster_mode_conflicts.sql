WITH counts AS (
    SELECT cluster AS cluster_name,
           count(DISTINCT (vcenter, evcmodecluster))
               FILTER (vcenter IS NOT NULL AND evcmodecluster IS NOT NULL) AS combinations,
           count(DISTINCT vcenter) AS vcenters, count(DISTINCT evcmodecluster) AS evc_modes,
           count(DISTINCT fullname) AS hosts,
           count(DISTINCT fullname) FILTER (evcmodecluster IS NULL) AS hosts_without_mode
    FROM host_hw
    WHERE cluster IS NOT NULL
    GROUP BY cluster
)
SELECT cluster_name, if(combinations = 0, 'missing', 'conflict') AS problem, * EXCLUDE (cluster_name)
FROM counts
WHERE combinations <> 1
