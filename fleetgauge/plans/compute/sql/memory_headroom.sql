SELECT Cluster, extra, MEM_CAPACITY_ALLOCABLE_C, MemorySize,
       MEM_CAPACITY_ALLOCABLE_C / nullif(MemorySize, 0) AS headroom
FROM feed_with_audit
