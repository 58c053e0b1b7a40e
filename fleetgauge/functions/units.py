"""Memory and storage unit conversions (powers of 1024) and headroom calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, signum, try_divide, when

from fleetgauge.functions.numbers import round_to_hundredths

BYTE_UNITS = ("B", "KB", "MB", "GB", "TB")
GB_DECIMALS = 2
TB_DECIMALS = 4

_MB_PER_TB = 1024**2
_BIGINT_LIMIT = 2.0**63


def bytes_to(size_col: str, unit: str) -> Column:
    """Convert bytes to ``unit``, rounding to two decimals with ties to even. Unit ``B`` is not rounded."""
    if unit not in BYTE_UNITS:
        raise ValueError(
            f"Unknown unit {unit!r}; expected one of {', '.join(BYTE_UNITS)}"
        )
    num_bytes = col(size_col).cast("double")
    return (
        num_bytes
        if unit == "B"
        else round_to_hundredths(num_bytes * 1024.0 ** -BYTE_UNITS.index(unit))
    )


def mb_to_tb(size_col: str, decimals: int = TB_DECIMALS) -> Column:
    """Convert integer megabytes to terabytes, rounding ties away from zero."""
    scale = 10**decimals
    scaled = col(size_col) * (scale / _MB_PER_TB)
    return (scaled + signum(scaled) * 0.5).cast("bigint") / scale


def headroom_ratio(allocable_gb: str, host_gb: str) -> Column:
    """Return allocable memory divided by per-host memory, or null if host memory is zero or null."""
    return try_divide(allocable_gb, host_gb)


def spare_hosts(allocable_gb: str, host_gb: str) -> Column:
    """Return a cluster's spare host count, rounded down: negative if overcommitted, null on overflow."""
    ratio = headroom_ratio(allocable_gb, host_gb)
    return when((ratio >= -_BIGINT_LIMIT) & (ratio < _BIGINT_LIMIT), floor(ratio))
