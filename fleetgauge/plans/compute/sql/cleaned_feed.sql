SELECT cl_name AS CL_NAME, functionality AS FUNCTIONALITY,
       printf('%.2f', mem_capacity_allocable_c / 1024 ** 3)::DOUBLE AS MEM_CAPACITY_ALLOCABLE_C,
       printf('%.2f', stg_capacity_allocable_c / 1024 ** 3)::DOUBLE AS STG_CAPACITY_ALLOCABLE_C,
       vcpu_density AS VCPU_DENSITY, datacenter AS DATACENTER,
       string_split(cl_name, '-')[1] AS Cluster,
       substr(cl_name, nullif(strpos(cl_name, '-'), 0) + 1) AS extra
FROM feed_with_numbers
