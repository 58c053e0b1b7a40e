WITH tiers AS (
    SELECT Cluster, extra, Tier, count(DISTINCT "Array") AS array_count,
           coalesce(sum(AllocatedTB::DECIMAL(28, 4)), 0) AS allocated,
           coalesce(sum(UsedTB::DECIMAL(28, 4)), 0) AS used
    FROM cluster_storage
    GROUP BY ALL
)
SELECT Cluster, extra, Tier, array_count, allocated::DOUBLE AS allocated_tb, used::DOUBLE AS used_tb,
       used_tb / nullif(allocated_tb, 0) AS fill_ratio,
       allocated_tb / nullif(sum(allocated) OVER (PARTITION BY Cluster, extra), 0)::DOUBLE AS tier_share
FROM tiers
