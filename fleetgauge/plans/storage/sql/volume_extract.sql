SELECT host_name, "Array" AS array_alias, Tier AS tier, provisionedcapacitymb AS provisioned_mb,
       usedcapacitymb AS used_mb
FROM reported_volumes
WHERE latest = 1
