WITH spare AS (
    SELECT concat_ws('-', Cluster, extra) AS cluster_name, min(extra_hosts) AS extra_hosts
    FROM cluster_capacity_report
    WHERE extra_hosts IS NOT NULL
    GROUP BY ALL
), storage AS (
    SELECT cluster_name, bool_and(NOT serves_both) AS isolated
    FROM array_links
    JOIN array_zone_exposure USING (array_alias)
    GROUP BY cluster_name
)
SELECT cluster_name, zone_tag, vm_count,
       zone_tag IS NOT NULL AS one_zone,
       (Linux IS NULL) <> (Windows IS NULL) AS one_os,
       coalesce(cluster_audit = 1, false) AS uniform_hardware,
       coalesce(extra_hosts >= 1, false) AS spare_host,
       coalesce(isolated, false) AS isolated_storage,
       one_zone AND one_os AND uniform_hardware AND spare_host AND isolated_storage AS compliant
FROM audited_clusters
LEFT JOIN cluster_zones USING (cluster_name)
LEFT JOIN spare USING (cluster_name)
LEFT JOIN storage USING (cluster_name)
LEFT JOIN tag_matrix ON entity = cluster_name
