"""Linear trend forecasts per array or cluster, fitted to daily metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    datediff,
    size,
    try_divide,
    unix_date,
    when,
)

from fleetgauge.functions.dates import day_literal, utc_day
from fleetgauge.functions.predicates import is_set
from fleetgauge.functions.series import median_slope
from fleetgauge.operators.grouping import collect_series
from fleetgauge.plans.history.usage import MIN_DAYS, compute_daily_array_usage

# Memory is considered to be declining when its slope, in GiB per day, is below this threshold.
_DECLINE_SLOPE_THRESHOLD = -1e-6


def forecast_array_growth(
    facts: DataFrame, dates: DataFrame, horizon_days: int = 30
) -> DataFrame:
    """Fit a least-squares trend per array and predict usage at the latest snapshot and ``horizon_days`` later.

    The sums use exact decimals, so constant usage has a slope of exactly zero regardless of partitioning.
    """
    latest_day = day_literal(
        dates.filter(is_set("latest")).agg(F.max("fulldate")).first()[0]
    )
    daily_usage = compute_daily_array_usage(
        facts, dates.filter(col("fulldate") <= latest_day)
    )

    x = datediff("snapshot_day", latest_day).cast("bigint")
    y = col("used_mb").cast("decimal(19)")
    n = count("*")
    scaled_covariance = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    slope = try_divide(
        scaled_covariance.cast("double"), n * F.sum(x * x) - F.sum(x) * F.sum(x)
    )
    intercept = (F.sum(y).cast("double") - slope * F.sum(x)) / n
    trends = daily_usage.groupBy("storagetk").agg(
        n.alias("days_fitted"),
        slope.alias("growth_mb_per_day"),
        intercept.alias("fitted_mb"),
        (intercept + slope * horizon_days).alias("forecast_mb"),
    )
    return trends.filter(col("days_fitted") >= MIN_DAYS)


def forecast_memory_exhaustion(readings: DataFrame) -> DataFrame:
    """Fit an outlier-robust trend to each cluster's allocable memory and estimate the days until exhaustion.

    Readings are first aggregated to a daily minimum, so the cost per cluster depends only on the number of
    days of history.
    """
    by_cluster_day = readings.groupBy(
        "cl_name", unix_date(utc_day("pulledat")).alias("day")
    )
    series = collect_series(
        by_cluster_day.agg(F.min("memory_gb").alias("gb")), ["cl_name"], "points"
    )
    trends = series.filter(size("points") >= MIN_DAYS).select(
        "cl_name",
        size("points").cast("bigint").alias("days_fitted"),
        median_slope("points", "day", "gb").alias("trend_gb_per_day"),
        array_max("points")["gb"].alias("last_gb"),
    )
    slope = col("trend_gb_per_day")
    last_gb = col("last_gb")
    return trends.withColumn(
        "days_left",
        when(last_gb <= 0, 0.0).when(
            slope < _DECLINE_SLOPE_THRESHOLD, last_gb / -slope
        ),
    )
