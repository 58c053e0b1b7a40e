"""Feature engineering for the cluster models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    lit,
    lower,
    nullif,
    stddev_pop,
    struct,
    trim,
)

from fleetgauge.functions.predicates import all_not_null


def build_feed_features(feed: DataFrame) -> DataFrame:
    """Aggregate the cleaned feed to one row per non-null cluster name, with its ``use`` and maximum ``density``."""
    workload_type = nullif(lower(trim("FUNCTIONALITY")), lit(""))
    by_cluster = feed.filter(all_not_null("CL_NAME")).groupBy(
        col("CL_NAME").alias("cl_name")
    )
    return by_cluster.agg(
        F.max(workload_type).alias("use"), F.max("VCPU_DENSITY").alias("density")
    )


def build_hardware_features(hosts: DataFrame) -> DataFrame:
    """Return the most common host configuration (``model``, ``cpumodel``, ``memorysize``) per inventory cluster."""
    valid_hosts = hosts.filter(
        all_not_null("model", "cpumodel") & (col("memorysize") > 0)
    )
    config_counts = valid_hosts.groupBy(
        col("cluster").alias("cl_name"),
        trim("model").alias("model"),
        "cpumodel",
        "memorysize",
    ).agg(count_distinct("fullname").alias("hosts"))
    most_common_config = F.max(
        struct("hosts", "model", "cpumodel", "memorysize")
    ).alias("kind")
    return (
        config_counts.groupBy("cl_name")
        .agg(most_common_config)
        .select("cl_name", "kind.*")
        .drop("hosts")
    )


def compute_z_scores(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Return a z-score expression for each measure over ``df``. Constant measures and null values map to 0."""
    stats = df.agg(
        *(struct(avg(m), stddev_pop(m), F.min(m) < F.max(m)) for m in measures.values())
    ).first()
    return {
        name: (
            coalesce((measure - mean) / stddev, lit(0.0)) if has_variance else lit(0.0)
        )
        for (name, measure), (mean, stddev, has_variance) in zip(
            measures.items(), stats
        )
    }
