SELECT hosttk, storagetk, datetk, round(provisionedcapacitymb / 1024 ** 2, 4) AS AllocatedTB,
       round(usedcapacitymb / 1024 ** 2, 4) AS UsedTB
FROM chargeback_fact
