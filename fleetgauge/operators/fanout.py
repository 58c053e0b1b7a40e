"""Many-to-many joins, where duplicate keys on every side can make the output far larger than the input.

Adaptive query execution (AQE) detects skew by input size, so it misses keys with a high fan-out. This module counts
rows per key first and salts the keys with a large join output: each side is split into equal parts, and each
combination of parts (a cell) is joined independently.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    xxhash64,
)

from fleetgauge.functions.predicates import all_not_null
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.operators.ordered import with_running_total
from fleetgauge.workspace import materialize

MAX_CELL_ROWS = 100_000


def join_many(
    df: DataFrame,
    tables: Sequence[DataFrame],
    key: str,
    how: str = "inner",
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Join (``inner`` or ``left``) each table to ``df`` on ``key``, salting skewed keys.

    Each cell produces at most about ``cell_rows`` rows. Null keys never match. Every input is read more than once, so
    materialize any that are expensive to compute.
    """
    sides = [df, *(table.filter(all_not_null(key)) for table in tables)]
    skewed_keys = _find_skewed_keys(sides, key, cell_rows)
    if skewed_keys.isEmpty():
        return _join_all(sides, [key], how)

    skewed_keys = materialize(skewed_keys)
    unskewed_sides = [
        lookup(side, skewed_keys.select(key), key, "anti", match_nulls=True)
        for side in sides
    ]
    # An explicit partition count prevents AQE coalescing, and the hint stops a broadcast join from bypassing the cells.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_sides = [
        _salt_skewed_rows(side, skewed_keys, key, side_index)
        .repartition(num_partitions, key, "_cell")
        .hint("merge")
        for side_index, side in enumerate(sides)
    ]
    return union_by_name(
        _join_all(unskewed_sides, [key], how),
        _join_all(salted_sides, [key, "_cell"], how).drop("_cell"),
    )


def _join_all(sides: Sequence[DataFrame], keys: list[str], how: str) -> DataFrame:
    columns = dict.fromkeys(column for side in sides for column in side.columns)
    return reduce(lambda joined, side: joined.join(side, keys, how), sides).select(
        *columns
    )


def _find_skewed_keys(
    sides: Sequence[DataFrame], key: str, cell_rows: int
) -> DataFrame:
    """Return the keys whose join output exceeds ``cell_rows``, with the number of parts per side in ``_parts``."""
    tagged_keys = union_by_name(
        *(
            side.select(key, lit(index).alias("_side"))
            for index, side in enumerate(sides)
        )
    )
    sizes = [
        greatest(count_if(col("_side") == index), lit(1.0))
        for index in range(len(sides))
    ]
    # Single-row sides cannot be split, so the other sides share the cell's entire row budget.
    num_splittable = greatest(sum((size > 1).cast("int") for size in sizes), lit(1))
    part_counts = array(
        *(ceil(size / F.pow(lit(cell_rows), 1 / num_splittable)) for size in sizes)
    )
    key_stats = tagged_keys.groupBy(key).agg(
        part_counts.alias("_parts"), math.prod(sizes).alias("_product")
    )
    return key_stats.filter(col("_product") > cell_rows).drop("_product")


def _salt_skewed_rows(
    side: DataFrame, skewed_keys: DataFrame, key: str, side_index: int
) -> DataFrame:
    """Assign each row with a skewed key to a part, and replicate it to every cell containing that part.

    Parts are assigned round-robin by row number, so duplicate rows are spread evenly and no part is empty.
    """
    numbered = with_running_total(
        lookup(side, skewed_keys, key, match_nulls=True),
        [key],
        [xxhash64(*side.columns)],
    )
    part_counts = col("_parts")
    stride = _array_product(F.slice(part_counts, 1, side_index))
    num_parts = part_counts[side_index]
    replica_id = col("_other")
    cell_id = (
        replica_id % stride
        + stride * (col("running") % num_parts)
        + (replica_id - replica_id % stride) * num_parts
    )
    replica_ids = sequence(
        lit(0), call_function("div", _array_product(part_counts), num_parts) - 1
    )
    return numbered.withColumn("_other", explode(replica_ids)).select(
        *side.columns, cell_id.alias("_cell")
    )


def _array_product(numbers: Column) -> Column:
    return aggregate(numbers, lit(1).cast("long"), lambda acc, x: acc * x)
