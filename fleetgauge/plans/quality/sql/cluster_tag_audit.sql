WITH clusters AS (
    SELECT DISTINCT cluster AS cluster_name,
           if(FZ1 || FZ2 IS NULL, coalesce(FZ1, FZ2, 'none'), 'both') AS zone_tag,
           if(Linux || Windows IS NULL, coalesce(Linux, Windows, 'none'), 'both') AS os_tag
    FROM host_hw
    LEFT JOIN tag_matrix ON entity = cluster
    WHERE cluster IS NOT NULL
)
SELECT *,
       (SELECT count(DISTINCT tagname)
        FROM cluster_tag_assignments
        WHERE entity = cluster_name AND tagname NOT IN ('FZ1', 'FZ2', 'Linux', 'Windows')
          AND strlen(tagname) = length(tagname) AND regexp_full_match(tagname, '(?i) *(fz1|fz2|linux|windows) *')
       ) AS misspelt_tags,
       CASE WHEN zone_tag IN ('FZ1', 'FZ2') THEN (
           SELECT count(DISTINCT fullname)
           FROM host_hw
           JOIN tag_assignment ON entity = fullname AND entitytype = 'HostSystem'
           WHERE cluster = cluster_name AND tagname = if(zone_tag = 'FZ1', 'FZ2', 'FZ1')
       ) END AS dissenting_hosts
FROM clusters
