SELECT DISTINCT cluster,
       string_split(cluster, '-')[1] AS base_name,
       substr(cluster, nullif(strpos(cluster, '-'), 0) + 1) AS extra
FROM host_hw
