SELECT cluster AS cluster_name, string_split(cluster, '-')[1] AS base_name,
       substr(cluster, nullif(strpos(cluster, '-'), 0) + 1) AS extra,
       string_split(lower(esxihost), '.')[1] AS short_name,
       lower(substr(esxihost, nullif(strpos(esxihost, '.'), 0) + 1)) AS domain,
       lower(server) AS vm_name
FROM vm_cluster
