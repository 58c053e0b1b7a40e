SELECT * REPLACE (nullif(Cluster, '') AS Cluster, nullif(extra, '') AS extra,
                  nullif("Array", '') AS "Array", nullif(Tier, '') AS Tier)
FROM dated_cluster_storage
