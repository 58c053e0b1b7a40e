SELECT fact.*, fulldate AS snapshot_day
FROM chargeback_fact fact
JOIN date_dimension ON tk = datetk
WHERE mappedbyvm = 1 AND hosttk IS NOT NULL AND storagetk IS NOT NULL
