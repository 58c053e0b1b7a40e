"""Profile string columns for blank values, whitespace padding and case variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.operators.joins import union_by_name

_COUNT_COLUMNS = (
    "row_count",
    "null_count",
    "blank_count",
    "padded_count",
    "distinct_count",
)


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per string column. ``folded_count`` ignores case and surrounding spaces.

    Each table is scanned once. Cells are aggregated by value, then by normalized value, then by column, so both
    distinct counts are exact without collecting all of a column's values in a single partition.
    """
    columns = [
        (name, column)
        for name, df in tables.items()
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    spark = next(iter(tables.values())).sparkSession

    # Seed each column with a zero-weight row so that empty tables still appear in the profile.
    cell_dfs = [
        spark.range(len(columns), numPartitions=1).select(
            col("id").cast("int"), lit(0).alias("weight")
        )
    ]
    for name, df in tables.items():
        cell_structs = [
            struct(lit(column_id).alias("id"), col(column).alias("value"))
            for column_id, (table_name, column) in enumerate(columns)
            if table_name == name
        ]
        if cell_structs:
            cell_dfs.append(
                df.select(inline(array(*cell_structs)), lit(1).alias("weight"))
            )
    value_counts = (
        union_by_name(*cell_dfs)
        .groupBy("id", "value")
        .agg(F.sum("weight").alias("weight"))
    )

    value = col("value")
    normalized_counts = value_counts.groupBy(
        "id", lower(trim(value)).alias("folded")
    ).agg(
        F.sum("weight").alias("row_count"),
        _sum_weight_where(value.isNull()).alias("null_count"),
        _sum_weight_where(value == "").alias("blank_count"),
        _sum_weight_where(value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )
    table_names, column_names = (lit(list(names))[col("id")] for names in zip(*columns))
    totals = normalized_counts.groupBy("id").agg(
        *(F.sum(count_column).alias(count_column) for count_column in _COUNT_COLUMNS),
        count("folded").alias("folded_count"),
        F.max("max_length").cast("bigint").alias("max_length"),
    )
    return totals.select(
        table_names.alias("table_name"),
        column_names.alias("column_name"),
        *totals.columns[1:],
    )


def _sum_weight_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("weight")))
