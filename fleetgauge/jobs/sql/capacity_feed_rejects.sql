SELECT cl_name, column_name, raw_value, reason FROM feed_faults
