SELECT hosttk, storagetk, snapshot_day, loadedat, provisionedcapacitymb AS provisioned_mb,
       usedcapacitymb AS used_mb
FROM daily_facts
QUALIFY row_number() OVER (
    PARTITION BY hosttk, storagetk
    ORDER BY snapshot_day DESC, loadedat DESC, provisioned_mb DESC NULLS LAST, used_mb DESC NULLS LAST
) = 1
