"""Skew-tolerant joins, and a semi-join with predicate pushdown."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from fleetgauge.functions.predicates import all_not_null

MAX_PUSHED_KEYS = 1_000
MAX_BROADCAST_ROWS = 100_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run an equi-join (``inner``, ``left``, ``semi`` or ``anti``) that always qualifies for skew join handling.

    Adaptive query execution (AQE) splits a skewed join across tasks only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A plain join to a per-key aggregate
    violates the first condition, and one followed by grouping on the join key violates the second, leaving the hot
    key in a single task. A null-safe join on temporary copies of the join keys satisfies both.

    Only an inner join can also split ``table``, so for other join types it should have one row per key; otherwise see
    ``fanout.join_many``. Spark decides whether to broadcast either side based on its measured size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        table = table.filter(all_not_null(*keys))
        if how in ("inner", "semi"):
            rows = rows.filter(all_not_null(*keys))
    left_keys = {f"_row_{key}": col(key) for key in keys}
    right_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        col(left).eqNullSafe(col(right))
        for left, right in zip(left_keys, right_aliases.values())
    ]
    joined = rows.withColumns(left_keys).join(
        table.withColumnsRenamed(right_aliases), conditions, how
    )
    return joined.drop(*left_keys, *right_aliases.values())


def filter_by_keys(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    max_pushed_keys: int = MAX_PUSHED_KEYS,
) -> DataFrame:
    """Keep the rows whose ``column`` value appears in the single-column DataFrame ``keys``.

    Small key sets become a literal IN filter, enabling partition pruning, row group skipping and database pushdown.
    With more than ``max_pushed_keys`` keys, a semi-join is used instead.
    """
    key_values = [key for (key,) in keys.take(max_pushed_keys + 1)]
    if len(key_values) > max_pushed_keys:
        return lookup(rows, keys.toDF(column), column, "semi")
    return rows.filter(col(column).isin(key_values))


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``max_rows`` rows.

    The row count is checked explicitly because Spark cannot estimate the size of a database table.
    """
    return broadcast(table) if table.offset(max_rows).isEmpty() else table


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null.

    Grouping the result can replace a full outer join, with partial aggregation before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
