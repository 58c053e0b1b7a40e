SELECT (3 - grouping(Location) - grouping(dc) - grouping(FUNCTIONALITY))::INTEGER AS detail_level,
       Location AS site, dc AS datacenter, FUNCTIONALITY AS functionality, count(*) AS feed_rows,
       count(*) FILTER (MEM_CAPACITY_ALLOCABLE_C < 0) AS overcommitted,
       coalesce(fsum(MEM_CAPACITY_ALLOCABLE_C), 0) AS memory_gb,
       coalesce(fsum(STG_CAPACITY_ALLOCABLE_C), 0) AS storage_gb,
       median(VCPU_DENSITY) AS median_density
FROM dated_metrics
GROUP BY ROLLUP (Location, dc, FUNCTIONALITY)
HAVING feed_rows > 0
