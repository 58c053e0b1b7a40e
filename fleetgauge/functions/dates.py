"""Date expressions and run-date formatting."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, unix_seconds

# Run-date formats for the compute and storage reports.
COMPUTE_DATE_FORMAT = "%Y-%m-%d"
STORAGE_DATE_FORMAT = "%m.%d.%Y"
# STORAGE_DATE_FORMAT as a Spark datetime pattern.
STORAGE_SPARK_DATE_FORMAT = "MM.dd.yyyy"

# Trial runs use a fixed date instead of today's so their results are comparable.
TRIAL_DATE = date(2024, 1, 31)

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def day_literal(day: date | None) -> Column:
    """Return a date literal, cast from a string because ``lit`` rejects sentinel years such as 0001."""
    return lit(day and day.isoformat()).cast("date")


def format_run_date(run_date: date, date_format: str) -> Column:
    """Format the run date as a report's ``date_update`` column."""
    return lit(run_date.strftime(date_format)).alias("date_update")
