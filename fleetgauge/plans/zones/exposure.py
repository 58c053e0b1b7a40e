"""Current and historical exposure of arrays that serve both fault zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from fleetgauge.functions.predicates import all_not_null, is_set
from fleetgauge.operators.joins import lookup
from fleetgauge.plans.compute.tags import in_zone, build_zone_count_aggs
from fleetgauge.plans.storage.report import get_cluster_hosts
from fleetgauge.plans.storage.warehouse import (
    Warehouse,
    select_host_names,
    get_arrays_in_scope,
    with_snapshot_day,
)
from fleetgauge.policy import DEFAULT_POLICY, FZ1, FZ2, ZONE_TAGS, Policy
from fleetgauge.workspace import materialize


def compute_array_exposure(links: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each array's clusters by zone and set ``serves_both`` if it has clusters in both."""
    counts = (
        lookup(links, zones, "cluster_name", "left")
        .groupBy("array_alias")
        .agg(*build_zone_count_aggs())
    )
    return counts.withColumn(
        "serves_both", (col("fz1_clusters") > 0) & (col("fz2_clusters") > 0)
    )


def build_exposure_history(
    host_map: DataFrame,
    warehouse: Warehouse,
    zones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return first and last exposure dates and day counts for each array that has ever served both zones.

    Only a host's zone membership is needed, so the facts are joined to two flags per host and pre-aggregated
    to one row per array and snapshot before joining the remaining dimensions.
    """
    cluster_hosts = lookup(
        get_cluster_hosts(host_map).filter(all_not_null("cluster_name")),
        zones,
        "cluster_name",
        "left",
    )
    host_zones = cluster_hosts.groupBy("ESXiHost").agg(
        *(bool_or(in_zone(zone)).alias(zone) for zone in ZONE_TAGS)
    )
    hosts = materialize(
        lookup(select_host_names(warehouse.hosts), host_zones, "ESXiHost").drop(
            "ESXiHost"
        )
    )
    array_zones = (
        lookup(warehouse.facts.filter(is_set("mappedbyvm")), hosts, "hosttk")
        .groupBy("storagetk", "datetk")
        .agg(*(bool_or(zone).alias(zone) for zone in ZONE_TAGS))
    )
    daily_exposure = (
        lookup(
            with_snapshot_day(array_zones, warehouse.dates),
            get_arrays_in_scope(warehouse.arrays, policy),
            "storagetk",
        )
        .filter(all_not_null("Array"))
        .groupBy(col("Array").alias("array_alias"), "snapshot_day")
        .agg(
            when(bool_or(FZ1) & bool_or(FZ2), col("snapshot_day")).alias("exposed_day")
        )
    )
    exposure_summary = daily_exposure.groupBy("array_alias").agg(
        F.min("exposed_day").alias("first_exposed"),
        F.max("exposed_day").alias("last_exposed"),
        count("exposed_day").alias("exposed_days"),
        count("*").alias("reported_days"),
    )
    return exposure_summary.filter(col("exposed_days") > 0)
