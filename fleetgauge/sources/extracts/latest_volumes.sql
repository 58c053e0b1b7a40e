-- The VM volumes of the latest snapshot on arrays in scope, with names and amounts as stored.
SELECT host.name AS host_name, device.alias AS array_alias, device.tier AS tier,
       fact.provisionedcapacitymb AS provisioned_mb, fact.usedcapacitymb AS used_mb
FROM chargeback_fact fact
INNER JOIN storage_dimension device ON device.tk = fact.storagetk
INNER JOIN host_dimension host ON host.tk = fact.hosttk
WHERE fact.mappedbyvm = 1
  AND fact.datetk IN (SELECT tk FROM date_dimension WHERE latest = 1)
  AND NOT (device.family = 'SVC'
           OR device.microcodeversion LIKE '%ONTAP%'
           OR device.microcodeversion LIKE '%7-Mode%') -- an unknown family or version is out of scope too
