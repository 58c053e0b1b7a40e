SELECT cl_name, functionality, memory.number AS mem_capacity_allocable_c,
       storage.number AS stg_capacity_allocable_c, density.number AS vcpu_density, datacenter
FROM feed_without_blanks feed
LEFT JOIN feed_numbers memory ON memory.text = feed.mem_capacity_allocable_c
LEFT JOIN feed_numbers storage ON storage.text = feed.stg_capacity_allocable_c
LEFT JOIN feed_numbers density ON density.text = feed.vcpu_density
