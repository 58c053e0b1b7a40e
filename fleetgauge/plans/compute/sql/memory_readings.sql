SELECT cl_name, pulledat, gb AS memory_gb
FROM capacity_history
JOIN feed_numbers ON text = mem_capacity_allocable_c
WHERE cl_name <> ''
