SELECT ESXiHost, "Array", Tier, AllocatedTB, UsedTB
FROM reported_volumes
WHERE latest = 1 AND host_name <> 'N/A' AND array_name <> 'N/A'
