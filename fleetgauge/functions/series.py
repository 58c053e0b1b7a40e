"""Statistics over a daily time series stored in an array column. Array length is bounded by the number of days."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    shiftright,
    sort_array,
    transform,
)


def array_median(values: Column) -> Column:
    """Return the exact median of an array without nulls, averaging the middle two values for even lengths."""

    def median_of_sorted(sorted_values: Column) -> Column:
        length = F.size(sorted_values)
        lower = get(sorted_values, shiftright(length - 1, 1)).cast("double")
        return (lower + get(sorted_values, shiftright(length, 1))) / 2

    # Bind the sorted array to a lambda argument so it is evaluated once, not once per reference.
    return get(transform(array(sort_array(values)), median_of_sorted), 0)


def median_slope(points_col: str, day_field: str, value_field: str) -> Column:
    """Return the Theil-Sen slope: the median change per day over all pairs of points in a series.

    ``points_col`` is an array of structs, each with a distinct numeric ``day_field`` and a ``value_field``. The median
    uses selection, not a full sort. A task holds the slopes of one series at a time: 5 MB for three years of daily data.
    """

    def pairwise_differences(series: np.ndarray) -> np.ndarray:
        # Circular shifts of up to half the series length cover every pair once.
        size = len(series)
        rotations = sliding_window_view(np.tile(series, 2), size)[1 : size // 2 + 1]
        return (rotations - series).ravel()[: size * (size - 1) // 2]

    def compute_median_slopes(days: pa.Array, values: pa.Array) -> pa.Array:
        series = zip(
            days.to_numpy(zero_copy_only=False), values.to_numpy(zero_copy_only=False)
        )
        # Adding zero normalizes -0.0 to 0.0.
        medians = [
            (
                np.median(pairwise_differences(y) / pairwise_differences(x)) + 0.0
                if len(x) > 1
                else None
            )
            for x, y in series
        ]
        return pa.array(medians, pa.float64())

    return arrow_udf(compute_median_slopes, "double")(
        col(points_col)[day_field], col(points_col)[value_field]
    )
