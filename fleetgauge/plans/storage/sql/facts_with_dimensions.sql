SELECT fact.*, dates.fulldate AS snapshot_day, dates.latest,
       host.name AS host_name, string_split(lower(host.name), '.')[1] AS ESXiHost,
       device.name AS array_name, device.alias AS "Array", device.tier AS Tier,
       CASE WHEN fact.mappedbyvm IS DISTINCT FROM 1 THEN 'not_vm_mapped'
            WHEN coalesce(device.family = 'SVC', true) THEN 'family'
            WHEN coalesce(regexp_matches(device.microcodeversion, 'ONTAP|7-Mode'), true) THEN 'microcode'
       END AS exclusion
FROM chargeback_fact fact
JOIN host_dimension host ON host.tk = fact.hosttk
JOIN storage_dimension device ON device.tk = fact.storagetk
JOIN date_dimension dates ON dates.tk = fact.datetk
