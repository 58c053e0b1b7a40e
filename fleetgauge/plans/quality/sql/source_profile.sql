-- Each table is joined to one marker row, so that an empty table still lists its columns.
WITH marked AS (
    SELECT 'host_hw' AS table_name, present,
           MAP {'vcenter': vcenter, 'cluster': cluster, 'fullname': fullname, 'model': model,
                'cpumodel': cpumodel, 'evcmodecluster': evcmodecluster} AS cells
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM host_hw) ON true
    UNION ALL
    SELECT 'vm_inv', present, MAP {'vmuuid': vmuuid, 'esxihost': esxihost}
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM vm_inv) ON true
    UNION ALL
    SELECT 'vm_cluster', present, MAP {'cluster': cluster, 'esxihost': esxihost, 'server': server}
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM vm_cluster) ON true
    UNION ALL
    SELECT 'tag_assignment', present, MAP {'entity': entity, 'tagname': tagname, 'entitytype': entitytype}
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM tag_assignment) ON true
    UNION ALL
    SELECT 'capacity_feed', present,
           MAP {'cl_name': cl_name, 'functionality': functionality,
                'mem_capacity_allocable_c': mem_capacity_allocable_c,
                'stg_capacity_allocable_c': stg_capacity_allocable_c,
                'vcpu_density': vcpu_density, 'datacenter': datacenter}
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM capacity_feed) ON true
    UNION ALL
    SELECT 'host_dimension', present, MAP {'name': name}
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM host_dimension) ON true
    UNION ALL
    SELECT 'storage_dimension', present,
           MAP {'alias': alias, 'tier': tier, 'family': family, 'microcodeversion': microcodeversion, 'name': name}
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS present FROM storage_dimension) ON true
), texts AS (
    SELECT table_name, present, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS text
    FROM marked
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(text) AS null_count,
       count(*) FILTER (text = '') AS blank_count,
       count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
       count(DISTINCT text) AS distinct_count, count(DISTINCT lower(trim(text, ' '))) AS folded_count,
       max(length(text)) AS max_length
FROM texts
GROUP BY ALL
