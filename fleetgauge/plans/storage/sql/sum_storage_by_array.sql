SELECT Cluster, extra, "Array", Tier,
       coalesce(sum(AllocatedTB::DECIMAL(28, 4)), 0)::DOUBLE AS AllocatedTB,
       coalesce(sum(UsedTB::DECIMAL(28, 4)), 0)::DOUBLE AS UsedTB
FROM cluster_storage
GROUP BY ALL
