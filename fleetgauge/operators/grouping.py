"""Per-key operators that reduce their input before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fleetgauge.functions.predicates import all_not_null

ROWS_PER_TASK = 500_000
# Keys are counted in a fixed number of hash buckets, so memory use is independent of key cardinality.
_NUM_BUCKETS = 4_096


def drop_non_unique_keys(
    df: DataFrame, keys: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Drop all rows whose key occurs more than once, keeping none of the duplicates. Null keys compare equal.

    ``copies`` names an optional column holding each row's occurrence count; it is excluded from the output.
    """
    value_columns = [column for column in df.columns if column not in (*keys, copies)]
    occurrences = F.sum(copies) if copies else count("*")
    grouped = df.groupBy(*keys).agg(
        occurrences.alias("_copies"), *(first(c).alias(c) for c in value_columns)
    )
    return grouped.filter(col("_copies") == 1).select(
        *(c for c in df.columns if c != copies)
    )


def distinct_non_null(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    selected = df.select(*columns)
    return selected.filter(all_not_null(*selected.columns)).distinct()


def count_by_key(df: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    """Count rows per key, excluding keys that contain a null."""
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias(output_column))
    )


def daily_max(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    value: str,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the maximum ``value`` per key and day, partitioned by key. The input is read more than once.

    When most keys have one row per day, partial aggregation does not reduce the data and holds an entire input split
    in memory. Instead, rows are counted and shuffled unaggregated into partitions of about ``task_rows`` rows. Only
    skewed key buckets that would overload a task are pre-aggregated.
    """

    def aggregate_max(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys, day).agg(F.max(value).alias(value))

    df = df.select(*keys, day, value)
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if skewed_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > task_rows + 2 * total_rows / _NUM_BUCKETS
    ]:
        df = df.filter(~bucket.isin(skewed_buckets)).unionByName(
            aggregate_max(df.filter(bucket.isin(skewed_buckets)))
        )
    # An explicit partition count prevents AQE from coalescing partitions.
    num_partitions = max(
        math.ceil(total_rows / task_rows),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return aggregate_max(df.repartition(num_partitions, *keys))


def collect_series(
    daily_df: DataFrame,
    keys: Sequence[str],
    output_column: str,
    partitioned: bool = False,
) -> DataFrame:
    """Collect the non-key columns into one array of structs per key. The input has one row per key and day.

    Collecting does not reduce the data, so raw rows are shuffled instead of partial arrays. Set ``partitioned`` to
    skip the shuffle when the input is already partitioned by ``keys``.
    """
    point = struct(*(column for column in daily_df.columns if column not in keys))
    partitioned_df = daily_df if partitioned else daily_df.repartition(*keys)
    return partitioned_df.groupBy(*keys).agg(collect_list(point).alias(output_column))


def pivot_presence(
    df: DataFrame, key: str, column: str, values: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key and one column per value, holding the value if the key has it and null otherwise.

    This uses a single hash aggregation, whereas ``pivot`` on strings needs two sort-based aggregations.
    """
    pivot_columns = (
        when(bool_or(col(column) == value), value).alias(value) for value in values
    )
    return df.groupBy(key).agg(*pivot_columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark also applies the limit before the shuffle, so a group receives at most ``limit`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)
