SELECT host_hw.*
FROM host_hw
ANTI JOIN excluded_base_names ON base_name = split_part(cluster, '-', 1)
