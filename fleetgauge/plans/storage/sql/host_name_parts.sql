SELECT tk, name, string_split(lower(name), '.')[1] AS short_name,
       lower(substr(name, nullif(strpos(name, '.'), 0) + 1)) AS domain
FROM host_dimension
