"""Reports on the inventory and the capacity feed."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.functions.units import BYTE_UNITS
from fleetgauge.plans.compute import feed, inventory
from fleetgauge.sources.stored import run_extract

PREVIEW_ROWS = 5


def cluster_audit_report(spark: SparkSession, sources: str) -> DataFrame:
    """Report each cluster's size and hardware uniformity, sorted by base name."""
    return inventory.sort_for_report(Fleet.open(spark, sources).audit)


def inventory_extract(spark: SparkSession, sources: str) -> DataFrame:
    """Extract active VMs and their hosts' hardware by running a stored query on the inventory source."""
    return run_extract(Fleet.open(spark, sources).source("inventory"), "active_vms")


def agg_hosts_per_config(spark: SparkSession, sources: str) -> DataFrame:
    """Count the audited hosts per cluster and hardware configuration."""
    return inventory.count_hosts_per_config(Fleet.open(spark, sources).occupied_hosts)


def limit_preview(spark: SparkSession, sources: str) -> DataFrame:
    """Return the first five rows of the hosts-per-configuration table."""
    counts = agg_hosts_per_config(spark, sources)
    return counts.orderBy("Cluster", "Model", "CPUModel", "MemorySize").limit(
        PREVIEW_ROWS
    )


def convert_bytes(spark: SparkSession, sources: str) -> DataFrame:
    """Convert the byte counts of every feed pull to B, KB, MB, GB and TB."""
    return feed.convert_sizes_to_units(
        Fleet.open(spark, sources)["capacity_history"], BYTE_UNITS
    )
