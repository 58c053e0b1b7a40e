"""VM placement as of each snapshot day, reconstructed from placement records."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    sort_array,
    stack,
    struct,
)

from fleetgauge.functions.dates import utc_day
from fleetgauge.functions.predicates import all_not_null
from fleetgauge.plans.compute.inventory import resolve_host_clusters


def compute_daily_vm_counts(
    hosts: DataFrame, vms: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count VMs and occupied hosts per cluster, using each VM's latest placement as of each snapshot day.

    To avoid a cross join of VMs and days, each placement becomes a +1 delta on the new host and a -1 delta on
    the previous one. Running sums turn the deltas into counts, and only those counts are exploded by day.
    """
    # Collect the snapshot days into one sorted array; its size is bounded by the number of calendar days.
    snapshot_days = dates.agg(sort_array(collect_set("fulldate"))).scalar()

    # Keep the latest record per VM and day. Records before the first snapshot are assigned to that snapshot day.
    day = greatest(utc_day("recordedat"), get(snapshot_days, 0))
    records = vms.filter(all_not_null("vmuuid", "esxihost", "recordedat")).withColumn(
        "day", day
    )
    latest_host = F.max(struct("recordedat", "esxihost"))["esxihost"]
    placements = records.groupBy("vmuuid", "day").agg(latest_host.alias("host"))

    moves = placements.withColumn(
        "previous", lag("host").over(_window_ordered_by_day("vmuuid"))
    )
    deltas = moves.select(
        "day",
        stack(lit(2), "host", lit(1), "previous", lit(-1)).alias("fullname", "vms"),
    )
    host_deltas = (
        deltas.filter(all_not_null("fullname"))
        .groupBy("fullname", "day")
        .agg(F.sum("vms").alias("vms"))
    )

    vm_count = F.sum("vms").over(_window_ordered_by_day("fullname"))
    occupancy_deltas = host_deltas.withColumn(
        "hosts", (vm_count > 0).cast("int") - (vm_count > col("vms")).cast("int")
    )
    cluster_deltas = (
        occupancy_deltas.join(resolve_host_clusters(hosts), "fullname")
        .groupBy("cluster_name", "day")
        .agg(F.sum("vms").alias("vms"), F.sum("hosts").alias("hosts"))
    )

    cluster_window = _window_ordered_by_day("cluster_name")
    intervals = cluster_deltas.select(
        "cluster_name",
        "day",
        lead("day").over(cluster_window).alias("until"),
        F.sum("vms").over(cluster_window).alias("vms"),
        F.sum("hosts").over(cluster_window).alias("hosts"),
    )
    start, end = col("day"), col("until")
    covered_days = F.filter(
        "calendar",
        lambda snapshot: (snapshot >= start) & (end.isNull() | (snapshot < end)),
    )
    occupied_intervals = intervals.filter(col("vms") > 0).withColumn(
        "calendar", snapshot_days
    )
    return occupied_intervals.select(
        "cluster_name", explode(covered_days).alias("snapshot_day"), "vms", "hosts"
    )


def _window_ordered_by_day(partition_key: str) -> WindowSpec:
    return Window.partitionBy(partition_key).orderBy("day")
