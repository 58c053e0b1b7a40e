"""Reports for capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.plans.capacity import headroom, hosts, rebalance


def capacity_rollup(spark: SparkSession, sources: str) -> DataFrame:
    """Report allocable memory and storage by location, data centre and functionality, with subtotals."""
    fleet = Fleet.open(spark, sources)
    return headroom.capacity_rollup(fleet.feed, fleet.policy)


def zone_capacity_balance(spark: SparkSession, sources: str) -> DataFrame:
    """Compare the spare memory of the two fault zones in each data centre."""
    fleet = Fleet.open(spark, sources)
    return headroom.zone_balance(fleet.feed, fleet.zones)


def zone_failover_capacity(spark: SparkSession, sources: str) -> DataFrame:
    """Report whether each data centre's surviving fault zone has enough memory for a failover."""
    fleet = Fleet.open(spark, sources)
    return headroom.failover_capacity(fleet.feed, fleet["host_hw"], fleet.zones)


def placement_candidates(spark: SparkSession, sources: str) -> DataFrame:
    """List the five clusters with the most spare hosts for each location, fault zone and operating system."""
    fleet = Fleet.open(spark, sources)
    return headroom.placement_candidates(
        fleet.audit, fleet.feed, fleet.tags, policy=fleet.policy
    )


def hardware_outlier_hosts(spark: SparkSession, sources: str) -> DataFrame:
    """List hosts whose hardware differs from their cluster's most common configuration."""
    return hosts.find_hardware_outliers(Fleet.open(spark, sources)["host_hw"])


def host_load_imbalance(spark: SparkSession, sources: str) -> DataFrame:
    """Report each cluster's distribution of active VMs across hosts, and its busiest host."""
    fleet = Fleet.open(spark, sources)
    return hosts.compute_load_imbalance(fleet["host_hw"], fleet["vm_inv"])


def host_evacuation_cost(spark: SparkSession, sources: str) -> DataFrame:
    """Report the load to migrate if a host is drained or fails, and whether its cluster can absorb it."""
    fleet = Fleet.open(spark, sources)
    return hosts.compute_evacuation_cost(
        fleet["host_hw"], fleet["vm_inv"], fleet["vm_sizing"]
    )


def host_audit_sample(spark: SparkSession, sources: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 10% random sample of each cluster's hosts for manual inventory checks."""
    return hosts.sample_hosts_per_cluster(
        Fleet.open(spark, sources)["host_hw"], seed=seed
    )


def host_rebalance_plan(spark: SparkSession, sources: str) -> DataFrame:
    """Plan host moves within fault zones to fix mixed hardware and shortages, and list unresolved problems."""
    fleet = Fleet.open(spark, sources)
    return rebalance.build_rebalance_plan(
        fleet["host_hw"], fleet["vm_inv"], fleet.feed, fleet.zones, fleet.policy
    )
