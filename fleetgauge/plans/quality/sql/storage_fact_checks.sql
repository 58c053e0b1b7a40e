SELECT coalesce(datetk, dates.tk) AS datetk, fulldate AS snapshot_day, count(loadedat) AS facts,
       facts - count(host.tk) AS unknown_host,
       facts - count(device.tk) AS unknown_array,
       count(loadedat) FILTER (provisionedcapacitymb IS NULL OR usedcapacitymb IS NULL) AS missing_amount,
       count(*) FILTER (provisionedcapacitymb < 0 OR usedcapacitymb < 0) AS negative_amount,
       count(*) FILTER (usedcapacitymb > provisionedcapacitymb) AS overfilled,
       count(*) FILTER (timezone('UTC', loadedat)::DATE > fulldate) AS late_facts,
       facts - count(DISTINCT fact) FILTER (loadedat IS NOT NULL) AS repeated_facts
FROM chargeback_fact fact
FULL JOIN date_dimension dates ON dates.tk = fact.datetk
LEFT JOIN host_dimension host ON host.tk = hosttk
LEFT JOIN storage_dimension device ON device.tk = storagetk
GROUP BY 1, 2
