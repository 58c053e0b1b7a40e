"""Forecasting, imputation and segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.plans.compute.feed import get_memory_readings
from fleetgauge.plans.compute.tags import get_cluster_labels
from fleetgauge.plans.models import forecasts, imputation, segments


def array_growth_forecast(spark: SparkSession, sources: str) -> DataFrame:
    """Fit each array's growth trend and forecast its reported usage 30 days after the latest snapshot."""
    fleet = Fleet.open(spark, sources)
    return forecasts.forecast_array_growth(
        fleet["chargeback_fact"], fleet["date_dimension"]
    )


def memory_exhaustion_forecast(spark: SparkSession, sources: str) -> DataFrame:
    """Fit each cluster's memory trend and estimate the days until allocable memory is exhausted."""
    return forecasts.forecast_memory_exhaustion(
        get_memory_readings(Fleet.open(spark, sources)["capacity_history"])
    )


def os_tag_classifier(spark: SparkSession, sources: str) -> DataFrame:
    """Return each feed cluster's predicted operating system alongside its existing OS tag."""
    fleet = Fleet.open(spark, sources)
    return imputation.classify_os(
        fleet.feed, fleet["host_hw"], get_cluster_labels(fleet["tag_assignment"])
    )


def vcpu_density_estimate(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate each feed cluster's vCPU density from its workload type, hardware and VM load."""
    fleet = Fleet.open(spark, sources)
    return imputation.estimate_density(fleet.feed, fleet["host_hw"], fleet["vm_inv"])


def cluster_segments(spark: SparkSession, sources: str) -> DataFrame:
    """Group the audited clusters into six size segments by host count, VM count and host memory."""
    return segments.segment_clusters_by_size(Fleet.open(spark, sources).audit)
