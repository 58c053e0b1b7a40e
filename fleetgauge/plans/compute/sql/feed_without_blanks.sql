SELECT nullif(cl_name, '') AS cl_name,
       nullif(functionality, '') AS functionality,
       nullif(mem_capacity_allocable_c, '') AS mem_capacity_allocable_c,
       nullif(stg_capacity_allocable_c, '') AS stg_capacity_allocable_c,
       nullif(vcpu_density, '') AS vcpu_density,
       nullif(datacenter, '') AS datacenter
FROM capacity_feed
