WITH placements AS (
    SELECT *, row_number() OVER (PARTITION BY vmuuid ORDER BY recordedat, esxihost) AS step
    FROM dated_placements
    LEFT JOIN cluster_zones USING (cluster_name)
)
SELECT later.vmuuid, later.recordedat AS moved_at, earlier.esxihost AS from_host, later.esxihost AS to_host,
       earlier.cluster_name AS from_cluster, later.cluster_name AS to_cluster, later.zone_tag AS to_zone
FROM placements earlier
JOIN placements later ON later.vmuuid = earlier.vmuuid AND later.step = earlier.step + 1
WHERE later.zone_tag <> earlier.zone_tag
