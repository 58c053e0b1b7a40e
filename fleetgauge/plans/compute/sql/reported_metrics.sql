SELECT Cluster, FUNCTIONALITY, MEM_CAPACITY_ALLOCABLE_C, STG_CAPACITY_ALLOCABLE_C, VCPU_DENSITY,
       DATACENTER AS dc
FROM cleaned_feed
