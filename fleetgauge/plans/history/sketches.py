"""Approximate aggregates per storage tier. There are few tiers with many rows each, so only fixed-size sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from fleetgauge.functions.predicates import all_not_null, is_set
from fleetgauge.plans.storage.warehouse import with_snapshot_day

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_hosts_per_tier(
    facts: DataFrame, arrays: DataFrame, dates: DataFrame
) -> DataFrame:
    """Estimate the distinct host count per tier by day, week and month by merging daily HyperLogLog sketches."""
    daily_sketches = (
        _join_facts_with_tiers(facts.filter(all_not_null("hosttk")), arrays, dates)
        .groupBy("tier", "snapshot_day")
        .agg(hll_sketch_agg("hosttk", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    day = col("snapshot_day")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("tier", "sketch", inline(array(*periods)))
        .groupBy("tier", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("hosts"))
    )


def estimate_utilization_quantiles(
    facts: DataFrame, arrays: DataFrame, dates: DataFrame
) -> DataFrame:
    """Estimate the median and upper percentiles of utilization (used / provisioned) per tier and day."""
    provisioned = col("provisionedcapacitymb")
    used = col("usedcapacitymb")
    quantiles = percentile_approx(
        used / provisioned, list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        _join_facts_with_tiers(
            facts.filter((provisioned > 0) & (used >= 0)), arrays, dates
        )
        .groupBy("tier", "snapshot_day")
        .agg(
            count("*").alias("facts"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _join_facts_with_tiers(
    facts: DataFrame, arrays: DataFrame, dates: DataFrame
) -> DataFrame:
    tiers = arrays.select(col("tk").alias("storagetk"), "tier")
    return with_snapshot_day(facts.filter(is_set("mappedbyvm")), dates).join(
        tiers, "storagetk"
    )
