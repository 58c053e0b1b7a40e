SELECT *, if(left(Cluster, 2) IN ('KC', 'LS'), left(Cluster, 2), 'other') AS Location,
       '2024-01-31' AS date_update
FROM reported_metrics
