"""Reports on the latest storage snapshot."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.plans.storage import allocations, report, warehouse


def host_storage_report(spark: SparkSession, sources: str) -> DataFrame:
    """Return each host's in-scope storage in the latest snapshot, in TB."""
    return Fleet.open(spark, sources).host_storage


def filter_placeholder_names(spark: SparkSession, sources: str) -> DataFrame:
    """Return host storage, excluding facts that reference placeholder hosts or arrays."""
    fleet = Fleet.open(spark, sources)
    return warehouse.host_storage(
        warehouse.drop_placeholders(fleet.latest_snapshot, fleet.policy), fleet.policy
    )


def sum_storage_by_array(spark: SparkSession, sources: str) -> DataFrame:
    """Sum allocated and used TB per cluster, array and tier."""
    return report.compute_totals_by_array(Fleet.open(spark, sources).cluster_storage)


def cluster_tier_mix(spark: SparkSession, sources: str) -> DataFrame:
    """Break down each cluster's storage by tier, with each tier's utilization."""
    return report.compute_tier_mix(Fleet.open(spark, sources).cluster_storage)


def join_vm_storage(spark: SparkSession, sources: str) -> DataFrame:
    """Left join each VM in the host map to its storage allocations."""
    fleet = Fleet.open(spark, sources)
    return allocations.join_vm_allocations(fleet["vm_cluster"], fleet["vm_storage"])


def sum_vm_storage_by_host(spark: SparkSession, sources: str) -> DataFrame:
    """Sum the storage allocated to VMs per cluster and host."""
    fleet = Fleet.open(spark, sources)
    return allocations.sum_allocations_by_host(fleet["vm_cluster"], fleet["vm_storage"])


def host_storage_overcommit(spark: SparkSession, sources: str) -> DataFrame:
    """Compare each host's VM allocations with its provisioned array capacity."""
    fleet = Fleet.open(spark, sources)
    host_allocations = allocations.sum_allocations_by_host(
        fleet["vm_cluster"], fleet["vm_storage"]
    )
    return allocations.compute_overcommit(host_allocations, fleet.host_storage)


def orphaned_vm_storage(spark: SparkSession, sources: str) -> DataFrame:
    """Find allocations that match no VM because the VM no longer exists or its name is stored in the wrong case."""
    fleet = Fleet.open(spark, sources)
    return allocations.find_orphaned_allocations(
        fleet["vm_cluster"], fleet["vm_storage"]
    )
