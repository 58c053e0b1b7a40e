SELECT * FROM chargeback_fact WHERE datetk IN (SELECT tk FROM date_dimension WHERE latest = 1)
