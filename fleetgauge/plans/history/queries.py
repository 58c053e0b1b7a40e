"""Historical reports across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.plans.history import allocations, placements, sketches, usage


def storage_snapshot_diff(spark: SparkSession, sources: str) -> DataFrame:
    """Return the host-array allocations added, removed or resized since the previous snapshot."""
    fleet = Fleet.open(spark, sources)
    return allocations.diff_latest_snapshots(
        fleet["chargeback_fact"], fleet["date_dimension"]
    )


def array_daily_growth(spark: SparkSession, sources: str) -> DataFrame:
    """Return each array's daily reported usage, with its change and seven-day moving average."""
    fleet = Fleet.open(spark, sources)
    return usage.compute_daily_growth(fleet["chargeback_fact"], fleet["date_dimension"])


def storage_usage_anomalies(spark: SparkSession, sources: str) -> DataFrame:
    """Return the days on which a host-array pair's usage is an outlier relative to its median."""
    fleet = Fleet.open(spark, sources)
    return usage.detect_anomalies(fleet["chargeback_fact"], fleet["date_dimension"])


def cluster_daily_vm_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Count VMs per cluster, using each VM's latest placement as of each snapshot day."""
    fleet = Fleet.open(spark, sources)
    return placements.compute_daily_vm_counts(
        fleet["host_hw"], fleet["vm_inv"], fleet["date_dimension"]
    )


def approx_hosts_per_tier(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate the distinct host count per storage tier by day, week and month."""
    fleet = Fleet.open(spark, sources)
    return sketches.estimate_hosts_per_tier(
        fleet["chargeback_fact"], fleet["storage_dimension"], fleet["date_dimension"]
    )


def approx_fill_quantiles(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate the median and upper percentiles of volume utilization per storage tier and day."""
    fleet = Fleet.open(spark, sources)
    return sketches.estimate_utilization_quantiles(
        fleet["chargeback_fact"], fleet["storage_dimension"], fleet["date_dimension"]
    )
