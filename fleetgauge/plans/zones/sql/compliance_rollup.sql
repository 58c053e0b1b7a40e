WITH by_site AS (
    SELECT *, unnest(['all', if(left(cluster_name, 2) IN ('KC', 'LS'), left(cluster_name, 2), 'other')]) AS site
    FROM cluster_compliance_verdict
), by_zone AS (
    SELECT site, unnest(['all', coalesce(zone_tag, 'unzoned')]) AS zone_tag, vm_count, compliant FROM by_site
)
SELECT site, zone_tag, count(*) AS clusters, count(*) FILTER (compliant) AS compliant_clusters,
       compliant_clusters / clusters AS compliant_share, sum(vm_count)::BIGINT AS vms,
       sum(if(compliant, 0, vm_count))::BIGINT AS vms_at_risk
FROM by_zone
GROUP BY site, zone_tag
