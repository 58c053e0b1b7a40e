"""Filter predicates. Each documents its null handling, because the reports depend on it."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower


def is_set(flag_col: str) -> Column:
    """Match rows where the flag equals 1. Nulls do not match."""
    return col(flag_col) == 1


def is_non_empty(column: str) -> Column:
    """Match strings that are neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def all_not_null(*columns: str) -> Column:
    """Match rows where all given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def contains_none(
    column: str, substrings: Sequence[str], ignore_case: bool = False
) -> Column:
    """Match strings that contain none of ``substrings``. Nulls do not match."""
    text, substrings = _prepare_comparison(column, substrings, ignore_case)
    return reduce(
        and_,
        (~text.contains(substring) for substring in substrings),
        all_not_null(column),
    )


def equals_none(
    column: str, values: Sequence[str], ignore_case: bool = False
) -> Column:
    """Match strings that are not in ``values``. Nulls do not match."""
    text, values = _prepare_comparison(column, values, ignore_case)
    return all_not_null(column) & ~text.isin(values)


def is_null_or_not_in(text: Column, values: Sequence[str]) -> Column:
    """Match strings that are null or not in ``values``."""
    return text.isNull() | ~text.isin(list(values))


def null_to_false(condition: Column) -> Column:
    """Coalesce the condition to false when missing data makes it null."""
    return coalesce(condition, lit(False))


def _prepare_comparison(
    column: str, values: Sequence[str], ignore_case: bool
) -> tuple[Column, list[str]]:
    if ignore_case:
        return lower(column), [value.lower() for value in values]
    return col(column), list(values)
