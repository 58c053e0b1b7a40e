WITH whereabouts AS (
    SELECT fulldate AS snapshot_day, esxihost, cluster_name
    FROM (SELECT DISTINCT fulldate FROM date_dimension)
    JOIN dated_placements ON timezone('UTC', recordedat)::DATE <= fulldate
    QUALIFY row_number() OVER (PARTITION BY vmuuid, fulldate ORDER BY recordedat DESC, esxihost DESC) = 1
)
SELECT cluster_name, snapshot_day, count(*) AS vms, count(DISTINCT esxihost) AS hosts
FROM whereabouts
WHERE cluster_name IS NOT NULL
GROUP BY ALL
