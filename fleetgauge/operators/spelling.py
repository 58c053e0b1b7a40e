"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from fleetgauge.operators.joins import lookup


def find_single_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of strings at Levenshtein distance 1 from two single-column DataFrames.

    Such strings share the prefix before the edit and the suffix after it. Each string is therefore split at
    every character and every gap between characters, and the hashed prefix and suffix form the join key.
    Strings that share a key are at most one edit apart, so the join size scales with the number of matches.
    """
    (left_column,), (right_column,) = left.columns, right.columns
    pairs = lookup(
        _generate_edit_keys(left, left_column),
        _generate_edit_keys(right, right_column),
        "cut",
    )
    return (
        pairs.filter(levenshtein(left_column, right_column, 1) == 1)
        .select(left_column, right_column)
        .distinct()
    )


def _generate_edit_keys(df: DataFrame, column: str) -> DataFrame:
    """Generate a join key per split position. Even positions split at a gap; odd positions omit a character."""
    positions = df.withColumn("place", explode(sequence(lit(0), length(column) * 2)))
    prefix = F.left(column, shiftright("place", 1))
    suffix = substr(column, shiftright(col("place") + 1, 1) + 1)
    return positions.select(column, xxhash64(prefix, suffix).alias("cut"))
