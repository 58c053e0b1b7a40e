SELECT DISTINCT vmuuid, recordedat, esxihost,
       (SELECT min(cluster) FROM host_hw WHERE fullname = esxihost) AS cluster_name
FROM vm_inv
WHERE vmuuid IS NOT NULL AND recordedat IS NOT NULL AND esxihost IS NOT NULL
