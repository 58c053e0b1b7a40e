"""Strict parsing of numeric strings, exact rounding, and order-independent sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, signum, when

# Spark's cast alone is too lenient: it accepts "1d", "0x1p3" and "Infinity" as numbers.
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_MISSING_PATTERN = r"\A(?: *+[nN][aA][nN] *+)?\z"

# At or above this magnitude, doubles are more than 0.01 apart, so rounding to two decimals is a no-op.
_HUNDREDTHS_PRECISION_LIMIT = 2.0**46


def blank_to_null(column: str) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return when(col(column) != "", col(column))


def parse_number(column: str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    text = col(column)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(column: str) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces. Return null if invalid."""
    text = col(column)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_malformed_number(column: str) -> Column:
    """Check whether the string is neither a number nor a missing value (null, empty or ``nan``). Never null."""
    text = col(column)
    return (
        text.isNotNull() & parse_number(column).isNull() & ~text.rlike(_MISSING_PATTERN)
    )


def round_to_hundredths(value: Column) -> Column:
    """Round a double's exact value to two decimals, ties to even.

    ``bround`` rounds the shortest decimal representation instead, which introduces false ties and allocates
    a string for every value. Here the only inexact step is the multiplication by 100. Its rounding error is
    recovered exactly, using 100 = 128 - 32 + 4, and used to break false ties.

    ``value`` appears many times in the expression, so pass a column reference or an equally cheap expression.
    """
    scaled = value * 100
    nearest = rint(scaled)
    error = value * 128 - scaled - value * 32 + value * 4
    rounded = when(
        F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) * 0.5)
    ).otherwise(nearest)
    # Adding zero normalizes -0.0 to 0.0.
    return when(
        F.abs(value) < _HUNDREDTHS_PRECISION_LIMIT, rounded / 100 + 0.0
    ).otherwise(value)


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp the value to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def exact_sum(amount: Column, decimals: int) -> Column:
    """Sum amounts with at most ``decimals`` decimal places, returning 0 if all are null.

    Amounts are scaled to integer values before summing, so the total does not depend on partitioning.
    """
    scale = 10**decimals
    return coalesce(F.sum(rint(amount * scale)) / scale, lit(0.0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(amount), lit(0))
