"""Streaming jobs that process the capacity feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, least, when

from fleetgauge.fleet import Fleet
from fleetgauge.functions.dates import utc_day
from fleetgauge.functions.predicates import all_not_null, null_to_false
from fleetgauge.operators.grouping import top_per_group
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.operators.ordered import with_running_total
from fleetgauge.plans.compute.feed import (
    DENSITY,
    MEMORY_GB,
    STORAGE_GB,
    clean_feed,
    find_invalid_rows,
    get_memory_readings,
)
from fleetgauge.sinks.store import (
    Table,
    Transaction,
    bucket_partition_expr,
    utc_day_partition_expr,
)
from fleetgauge.streaming.runner import StreamJob
from fleetgauge.workspace import run_concurrently, materialize

LATEST_TABLE = Table(
    "feed_latest",
    "cl_name string, pulledat timestamp, memory_gb double, storage_gb double, vcpu_density double",
    partition_by=bucket_partition_expr("cl_name"),
)
QUARANTINE_TABLE = Table("feed_quarantine")
READINGS_TABLE = Table(
    "memory_readings",
    "cl_name string, pulledat timestamp, memory_gb double",
    partition_by=utc_day_partition_expr("pulledat"),
)
ALERTS_TABLE = Table(
    "headroom_alerts",
    "cl_name string, opened_at timestamp, closed_at timestamp, readings bigint, lowest_gb double",
    partition_by=bucket_partition_expr("cl_name"),
)


def upsert_latest(fleet: Fleet, change: Transaction) -> None:
    """Upsert the latest reading for each cluster, and append the batch's invalid rows to the quarantine table."""
    feed_df = fleet["capacity_history"]
    readings_df = (
        clean_feed(feed_df)
        .filter(all_not_null("CL_NAME"))
        .select("CL_NAME", "pulledat", MEMORY_GB, STORAGE_GB, DENSITY)
        .toDF("cl_name", "pulledat", "memory_gb", "storage_gb", "vcpu_density")
    )
    run_concurrently(
        fleet.spark,
        lambda: change.merge(LATEST_TABLE, readings_df, _get_latest_readings),
        lambda: change.append(QUARANTINE_TABLE, find_invalid_rows(feed_df)),
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each cluster, breaking timestamp ties conservatively by the lowest values."""
    order_by = [
        desc("pulledat"),
        *map(asc_nulls_last, ("memory_gb", "storage_gb", "vcpu_density")),
    ]
    return top_per_group(readings, ["cl_name"], order_by).drop("place")


def revise_alerts(fleet: Fleet, change: Transaction) -> None:
    """Maintain one alert per run of consecutive negative memory readings.

    A late reading can split, merge or extend runs, so a cluster's alerts are recomputed from its earliest new
    reading, or from the start of the alert that contains it. Alerts closed before then are unchanged.
    """
    new_readings_df = change.append(
        READINGS_TABLE,
        _get_min_memory_readings(get_memory_readings(fleet["capacity_history"])),
    )
    buckets = change.touched_by(ALERTS_TABLE, new_readings_df)
    alerts_df = change.read(ALERTS_TABLE, buckets)
    start_times_df = materialize(
        _find_recompute_start_times(new_readings_df, alerts_df)
    )

    first_day = start_times_df.agg(F.min(utc_day("restart"))).first()[0]
    if first_day is None:
        return
    history_df = change.read(
        READINGS_TABLE,
        [
            day
            for day in change.partitions(READINGS_TABLE.name)
            if day >= str(first_day)
        ],
    )
    to_recompute_df = lookup(history_df, start_times_df, "cl_name").filter(
        col("pulledat") >= col("restart")
    )
    unchanged_df = lookup(alerts_df, start_times_df, "cl_name", "left").filter(
        ~null_to_false(col("opened_at") >= col("restart"))
    )
    change.replace(
        ALERTS_TABLE,
        union_by_name(
            unchanged_df.drop("restart"),
            _find_negative_runs(_get_min_memory_readings(to_recompute_df)),
        ),
        buckets,
    )


def _get_min_memory_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("cl_name", "pulledat").agg(
        F.min("memory_gb").alias("memory_gb")
    )


def _find_recompute_start_times(
    new_readings_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Return the earliest time at which each cluster's alerts may change. Most clusters are healthy and have no row."""
    batch_stats_df = new_readings_df.groupBy("cl_name").agg(
        F.min("pulledat").alias("restart"), F.min("memory_gb").alias("worst")
    )
    affected_alerts_df = lookup(alerts_df, batch_stats_df, "cl_name").filter(
        ~null_to_false(col("closed_at") < col("restart"))
    )
    return (
        union_by_name(batch_stats_df.filter(col("worst") < 0), affected_alerts_df)
        .groupBy("cl_name")
        .agg(F.min(least("restart", "opened_at")).alias("restart"))
    )


def _find_negative_runs(readings: DataFrame) -> DataFrame:
    """Find each cluster's runs of consecutive negative memory readings (gaps and islands).

    The readings in a run, and the one that closes it, have the same count of preceding healthy readings.
    """
    is_negative = col("memory_gb") < 0
    flagged_df = readings.withColumn("healthy", (~is_negative).cast("int"))
    running_total_df = with_running_total(
        flagged_df, ["cl_name"], ["pulledat"], "healthy"
    )
    runs_df = running_total_df.groupBy(
        "cl_name", (col("running") - col("healthy")).alias("run")
    ).agg(
        F.min("pulledat").alias("opened_at"),
        F.min(when(~is_negative, col("pulledat"))).alias("closed_at"),
        count_if(is_negative).alias("readings"),
        F.min("memory_gb").alias("lowest_gb"),
    )
    return runs_df.filter(col("readings") > 0).drop("run")


FEED_LATEST_JOB = StreamJob("capacity_history", upsert_latest, LATEST_TABLE)
HEADROOM_ALERTS_JOB = StreamJob("capacity_history", revise_alerts, ALERTS_TABLE)
