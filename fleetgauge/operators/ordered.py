"""Skew-resistant running totals, next-row lookups and medians within groups.

A window function processes a whole group in one task. These operators first range-partition the rows into
slices of roughly equal size, so a large group spans many slices. The window runs within each slice, and a
small carry table supplies the values needed from other slices. Only the first and last group of a slice can
cross its boundaries, so that table has at most two rows per shuffle partition and is safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.predicates import all_not_null
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialize

_SLICE_COLUMN = "_slice"


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount_column: str | None = None,
) -> DataFrame:
    """Add the per-group cumulative sum (``running``) and overall sum (``total``) of ``amount_column``.

    If ``amount_column`` is omitted, rows are counted and ``running`` is a 1-based row number. Amounts must not
    be null. Null keys are grouped like any other value.
    """
    amount = col(amount_column) if amount_column else lit(1)
    partitioned = _partition_by_range(df, keys, order_by)

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_values = (
        partitioned.groupBy(*keys, _SLICE_COLUMN)
        .agg(sum_or_zero(amount).alias("_sum"))
        .select(
            *keys,
            _SLICE_COLUMN,
            F.sum("_sum").over(preceding_window).alias("_before"),
            F.sum("_sum").over(group_window).alias("_whole"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    running_sum = F.sum(amount).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_total = F.sum(amount).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return _join_carry_values(partitioned, carry_values, keys).select(
        *df.columns,
        (running_sum + coalesce("_before", lit(0))).alias("running"),
        coalesce("_whole", slice_total).alias("total"),
    )


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of the group's next row in ascending ``order_by`` order (null for the last row)."""
    row_struct = struct(
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    )
    partitioned = _partition_by_range(df, keys, order_by)

    next_slice_first_row = lead("_first").over(
        Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    )
    carry_values = (
        partitioned.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.min(row_struct).alias("_first"))
        .select(*keys, _SLICE_COLUMN, next_slice_first_row.alias("_after"))
        .filter(all_not_null("_after"))
    )

    next_row = lead(row_struct).over(
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    )
    return _join_carry_values(partitioned, carry_values, keys).select(
        *df.columns, coalesce(next_row, "_after").alias("next")
    )


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    alias: str,
) -> DataFrame:
    """Compute each group's exact median from a histogram of value counts, ignoring null values."""
    cumulative = with_running_total(
        histogram.filter(all_not_null(value_column)), keys, [value_column], count_column
    )
    return cumulative.groupBy(*keys).agg(histogram_median(value_column).alias(alias))


def histogram_median(value_column: str) -> Column:
    """Return an aggregate expression for the median of a histogram with ``running`` and ``total`` counts."""
    doubled_running = col("running") * 2
    total = col("total")
    lower = F.min(when(doubled_running >= total, col(value_column)))
    upper = F.min(when(doubled_running > total, col(value_column)))
    return lower / 2 + upper / 2


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are resampled on each evaluation, so materialize to give both consumers the same slices.
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )


def _join_carry_values(
    partitioned: DataFrame, carry_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup(
        partitioned,
        broadcast(carry_values),
        [*keys, _SLICE_COLUMN],
        "left",
        match_nulls=True,
    )
