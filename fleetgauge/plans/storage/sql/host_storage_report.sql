SELECT ESXiHost, "Array", Tier, AllocatedTB, UsedTB FROM reported_volumes WHERE latest = 1
