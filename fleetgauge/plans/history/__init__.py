"""Historical and time series reports.

Rows are aggregated to one per key and day before windowing or collecting into arrays, so group size is bounded
by the number of days, even for skewed keys.
"""
