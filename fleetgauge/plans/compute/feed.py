"""Parse and validate the capacity feed, a string-typed export of each cluster's allocable memory and storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from fleetgauge.functions.names import base_name, name_suffix
from fleetgauge.functions.numbers import (
    blank_to_null,
    is_malformed_number,
    parse_number,
)
from fleetgauge.functions.predicates import all_not_null, is_non_empty
from fleetgauge.functions.units import bytes_to
from fleetgauge.schemas import TABLE_SCHEMAS

FEED_COLUMNS = TABLE_SCHEMAS["capacity_feed"].names
BYTE_COLUMNS = ("mem_capacity_allocable_c", "stg_capacity_allocable_c")
NUMBER_COLUMNS = (*BYTE_COLUMNS, "vcpu_density")

# The cleaned feed uses upper-case column names.
MEMORY_GB, STORAGE_GB, DENSITY = (column.upper() for column in NUMBER_COLUMNS)


def nullify_blanks(feed: DataFrame) -> DataFrame:
    """Replace blank strings in the feed with null."""
    return feed.withColumns({column: blank_to_null(column) for column in FEED_COLUMNS})


def cast_metrics(feed: DataFrame) -> DataFrame:
    """The feed without blanks and with its three metrics as doubles. A malformed number becomes null."""
    parsers = {
        column: parse_number if column in NUMBER_COLUMNS else blank_to_null
        for column in FEED_COLUMNS
    }
    return feed.withColumns(
        {column: parse(column) for column, parse in parsers.items()}
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Cast metrics, convert capacities to GiB and split the cluster name. All rows and other columns are preserved."""
    return (
        cast_metrics(feed)
        .withColumns({column: bytes_to(column, "GB") for column in BYTE_COLUMNS})
        .withColumns({"Cluster": base_name("cl_name"), "extra": name_suffix("cl_name")})
        .withColumnsRenamed({column: column.upper() for column in FEED_COLUMNS})
    )


def get_memory_readings(history: DataFrame) -> DataFrame:
    """Return ``cl_name``, ``pulledat`` and ``memory_gb`` for history rows with a name and a valid memory value."""
    named_rows = history.filter(is_non_empty("cl_name"))
    parsed = named_rows.withColumn(
        "bytes", parse_number("mem_capacity_allocable_c")
    ).filter(all_not_null("bytes"))
    return parsed.select(
        "cl_name", "pulledat", bytes_to("bytes", "GB").alias("memory_gb")
    )


def convert_sizes_to_units(history: DataFrame, units: tuple[str, ...]) -> DataFrame:
    """Unpivot each history row into ``memory`` and ``storage`` rows, with a ``size_<unit>`` column per unit."""
    sizes = history.select(
        "cl_name",
        "pulledat",
        parse_number("mem_capacity_allocable_c").alias("memory"),
        parse_number("stg_capacity_allocable_c").alias("storage"),
    ).unpivot(["cl_name", "pulledat"], ["memory", "storage"], "metric", "size")
    size_columns = (
        bytes_to("size", unit).alias(f"size_{unit.lower()}") for unit in units
    )
    return sizes.select("cl_name", "pulledat", "metric", *size_columns)


def find_invalid_rows(feed: DataFrame) -> DataFrame:
    """The rows without a name or with a malformed number, as stored, with an array of their ``faults``."""
    checks = [
        _build_validation_error("cl_name", ~is_non_empty("cl_name"), "missing_name"),
        *(
            _build_validation_error(
                column, is_malformed_number(column), "malformed_number"
            )
            for column in NUMBER_COLUMNS
        ),
    ]
    return feed.filter(coalesce(*checks).isNotNull()).withColumn(
        "faults", array_compact(array(*checks))
    )


def explode_validation_errors(invalid_rows: DataFrame) -> DataFrame:
    """Explode the output of ``find_invalid_rows`` into one row per validation error."""
    return invalid_rows.select("cl_name", inline("faults"))


def _build_validation_error(column: str, is_invalid: Column, reason: str) -> Column:
    return when(
        is_invalid,
        struct(
            lit(column).alias("column_name"),
            col(column).alias("raw_value"),
            lit(reason).alias("reason"),
        ),
    )
