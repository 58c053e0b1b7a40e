SELECT storagetk, exclusion AS reason, "Array" AS array_alias, count(*) AS facts, count(DISTINCT hosttk) AS hosts,
       coalesce(sum(provisionedcapacitymb), 0)::BIGINT AS provisioned_mb,
       coalesce(sum(usedcapacitymb), 0)::BIGINT AS used_mb
FROM facts_with_dimensions
WHERE latest = 1 AND exclusion IS NOT NULL
GROUP BY ALL
