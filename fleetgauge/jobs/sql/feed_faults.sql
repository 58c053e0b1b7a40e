WITH cells AS (
    SELECT row_no, cl_name,
           unnest(['cl_name', 'mem_capacity_allocable_c', 'stg_capacity_allocable_c', 'vcpu_density'])
               AS column_name,
           unnest([cl_name, mem_capacity_allocable_c, stg_capacity_allocable_c, vcpu_density]) AS raw_value
    FROM (SELECT row_number() OVER () AS row_no, * FROM capacity_feed)
)
SELECT cells.*, if(column_name = 'cl_name', 'missing_name', 'malformed_number') AS reason
FROM cells
LEFT JOIN feed_numbers ON text = raw_value
WHERE if(column_name = 'cl_name',
         coalesce(raw_value, '') = '',
         number IS NULL AND raw_value <> '' AND NOT regexp_full_match(raw_value, '(?i) *nan *'))
