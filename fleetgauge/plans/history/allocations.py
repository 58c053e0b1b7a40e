"""Changes in provisioned capacity per host and storage array across snapshots.

The *allocation* of a host-array pair on a day with fact rows is the sum of its distinct provisioned amounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    unix_date,
    when,
    zeroifnull,
)

from fleetgauge.functions.dates import day_literal
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.predicates import is_set
from fleetgauge.operators.joins import filter_by_keys
from fleetgauge.plans.storage.warehouse import HOST_ARRAY_KEYS, get_daily_facts

# Reserve one bit of the 64-bit mask to mark the end of an amount that is still present on the mask's last day.
_DAYS_PER_MASK = 63


def diff_latest_snapshots(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the host-array pairs added, removed or resized between the previous and latest snapshots."""
    day = col("fulldate")
    latest_day = dates.filter(is_set("latest")).agg(F.max(day)).scalar()
    last_two_days = (
        dates.filter(day <= latest_day)
        .select(day)
        .distinct()
        .orderBy(day.desc())
        .take(2)
    )
    new_day, old_day, *_ = map(
        day_literal, [row.fulldate for row in last_two_days] + [None, None]
    )
    snapshot_facts = filter_by_keys(
        facts, "datetk", dates.filter(day.isin(new_day, old_day)).select("tk")
    )

    def sum_allocation(target_day: Column) -> Column:
        return F.sum(
            when(col("snapshot_day") == target_day, zeroifnull("provisionedcapacitymb"))
        )

    amounts = (
        get_daily_facts(snapshot_facts, dates)
        .select(*HOST_ARRAY_KEYS, "snapshot_day", "provisionedcapacitymb")
        .distinct()
    )
    old_mb, new_mb = col("old_mb"), col("new_mb")
    change_kind = (
        when(old_mb.isNull(), "added")
        .when(new_mb.isNull(), "removed")
        .otherwise("resized")
    )
    change_mb = zeroifnull(new_mb) - zeroifnull(old_mb)
    return (
        amounts.groupBy(*HOST_ARRAY_KEYS)
        .agg(
            sum_allocation(old_day).alias("old_mb"),
            sum_allocation(new_day).alias("new_mb"),
        )
        .filter(~old_mb.eqNullSafe(new_mb))
        .select(
            *HOST_ARRAY_KEYS,
            change_kind.alias("change_kind"),
            old_mb,
            new_mb,
            change_mb.alias("change_mb"),
        )
    )


def build_allocation_history(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 allocation history per host-array pair. Days without facts do not close a version.

    ``valid_to`` is exclusive, and null for the current version. Allocations rarely change, so only the deltas
    are processed: their running sums give date intervals with a constant allocation.
    """
    pair_window = Window.partitionBy(*HOST_ARRAY_KEYS).orderBy("day")
    intervals = _compute_allocation_changes(get_daily_facts(facts, dates)).select(
        *HOST_ARRAY_KEYS,
        "day",
        lead("day").over(pair_window).alias("until"),
        F.sum("amounts").over(pair_window).alias("amounts"),
        F.sum("change_mb").over(pair_window).alias("allocated_mb"),
    )
    has_changed = col("allocated_mb") != lag("allocated_mb").over(pair_window)
    versioned_intervals = intervals.filter(col("amounts") > 0).withColumn(
        "version", count_if(has_changed).over(pair_window)
    )
    versions = versioned_intervals.groupBy(
        *HOST_ARRAY_KEYS, "version", "allocated_mb"
    ).agg(
        F.min("day").alias("day"),
        date_sub(F.max("until"), 1).alias("last_seen"),
        F.sum(datediff("until", "day")).alias("days_seen"),
    )
    validity_columns = (
        col("day").alias("valid_from"),
        lead("day").over(pair_window).alias("valid_to"),
    )
    return versions.select(
        *HOST_ARRAY_KEYS, *validity_columns, "last_seen", "days_seen", "allocated_mb"
    )


def _compute_allocation_changes(facts: DataFrame) -> DataFrame:
    """Compute deltas in distinct amount count (``amounts``) and capacity (``change_mb``) per pair and ``day``.

    The facts are shuffled once, to encode the days on which a pair reports each amount as a bitmask. This also
    deduplicates rows. An amount is added or removed wherever two adjacent bits differ.
    """
    epoch_day = unix_date("snapshot_day")
    offset = pmod(epoch_day, lit(_DAYS_PER_MASK))
    masks = facts.groupBy(
        *HOST_ARRAY_KEYS, "provisionedcapacitymb", (epoch_day - offset).alias("start")
    ).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), offset)).alias("mask")
    )
    bits = masks.withColumn("bit", explode(sequence(lit(0), lit(_DAYS_PER_MASK))))
    delta = bit_get("mask", "bit") - bit_get(shiftleft("mask", 1), "bit")
    return (
        bits.filter(delta != 0)
        .groupBy(
            *HOST_ARRAY_KEYS,
            date_from_unix_date(col("start") + col("bit")).alias("day"),
        )
        .agg(
            F.sum(delta).alias("amounts"),
            sum_or_zero(delta * col("provisionedcapacitymb")).alias("change_mb"),
        )
    )
