SELECT snapshot_day, ESXiHost, "Array", Tier, mappedbyvm, provisionedcapacitymb, usedcapacitymb
FROM facts_with_dimensions
