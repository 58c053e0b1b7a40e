"""Storage array usage over time. Hosts share volumes, so totals reflect reported rather than physical usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    inline,
    lag,
    size,
    transform,
    unix_date,
    when,
)

from fleetgauge.functions.predicates import all_not_null
from fleetgauge.functions.series import array_median
from fleetgauge.operators.grouping import collect_series, daily_max
from fleetgauge.plans.storage.warehouse import HOST_ARRAY_KEYS, get_daily_facts

# Minimum days of data required to compute a baseline or trend.
MIN_DAYS = 7


def compute_daily_host_usage(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute the maximum ``used_mb`` per host-array pair and day. Duplicate rows do not affect the result."""
    usage_facts = get_daily_facts(facts.filter(all_not_null("usedcapacitymb")), dates)
    return daily_max(
        usage_facts.withColumn("used_mb", col("usedcapacitymb")),
        HOST_ARRAY_KEYS,
        "snapshot_day",
        "used_mb",
    )


def compute_daily_array_usage(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute the number of reporting ``hosts`` and their total ``used_mb`` per array and day."""
    by_array_day = compute_daily_host_usage(facts, dates).groupBy(
        "storagetk", "snapshot_day"
    )
    return by_array_day.agg(
        count("*").alias("hosts"), F.sum("used_mb").alias("used_mb")
    )


def compute_daily_growth(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute each array's daily usage, change since the last reported day, and seven-calendar-day moving average."""
    array_window = Window.partitionBy("storagetk").orderBy(unix_date("snapshot_day"))
    return compute_daily_array_usage(facts, dates).withColumns(
        {
            "change_mb": col("used_mb") - lag("used_mb").over(array_window),
            "gap_days": datediff(
                "snapshot_day", lag("snapshot_day").over(array_window)
            ),
            "mean_7d_mb": avg("used_mb").over(
                array_window.rangeBetween(-6, Window.currentRow)
            ),
        }
    )


def detect_anomalies(
    facts: DataFrame, dates: DataFrame, threshold: float = 5
) -> DataFrame:
    """Return days when a host-array pair's usage is over ``threshold`` median absolute deviations from its median."""
    series = collect_series(
        compute_daily_host_usage(facts, dates),
        HOST_ARRAY_KEYS,
        "days",
        partitioned=True,
    ).filter(size("days") >= MIN_DAYS)
    usage_values = col("days.used_mb")
    median = col("median_mb")
    mad = col("mad_mb")
    with_median = series.withColumn("median_mb", array_median(usage_values))
    with_mad = with_median.withColumn(
        "mad_mb", array_median(transform(usage_values, lambda mb: F.abs(mb - median)))
    )
    daily_usage = with_mad.select(*HOST_ARRAY_KEYS, inline("days"), median, mad)
    return daily_usage.filter(
        F.abs(col("used_mb") - median) > when(mad > 0, mad * threshold)
    )
