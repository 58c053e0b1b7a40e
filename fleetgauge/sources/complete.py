"""Validate that every file of a table contains every column.

With an explicit schema, Spark fills a column missing from a file with nulls, or with the column's existence default
if it has one. Setting that default to a sentinel that never occurs in real data makes such files detectable.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from fleetgauge.errors import SourceError
from fleetgauge.schemas import BIGINT, DATE, DOUBLE, FLAG, TIMESTAMP, TEXT

# SQL literals outside the range of real values, so min/max statistics let the scan skip complete files.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\U0010ffff absent'",
    FLAG: "-2147483647",
    BIGINT: "-9223372036854775807L",
    DOUBLE: "-1.7976931348623155E308D",
    DATE: "DATE'9999-12-30'",
    TIMESTAMP: "TIMESTAMP'9999-12-30 01:02:03.456Z'",
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that reads columns missing from a Parquet or ORC file as sentinel values."""
    columns = ((field.name, field.dataType) for field in schema)
    return StructType(
        [
            StructField(
                name,
                dtype,
                metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
            )
            for name, dtype in columns
        ]
    )


def validate_file_columns(table_name: str, df: DataFrame) -> None:
    """Eagerly check a table read using ``with_sentinel_defaults``, and raise if any file is missing a column.

    The check runs on the executors, which read only the footers of complete files. Timestamp columns are checked
    separately, since the legacy INT96 encoding has no statistics and would force a scan of all columns.
    """
    for is_timestamp in (False, True):
        fields = [
            field
            for field in df.schema
            if (field.dataType == TIMESTAMP) == is_timestamp
        ]
        if fields and (
            message := df.filter(_any_column_missing(fields))
            .agg(F.min(_build_missing_columns_message(table_name, fields)))
            .first()[0]
        ):
            raise SourceError(message)


def fail_on_incomplete_files(table_name: str, df: DataFrame) -> DataFrame:
    """Validate a stream read using ``with_sentinel_defaults``. A micro-batch fails if a file is missing a column."""
    fields = df.schema.fields
    validated_df = df.filter(
        when(
            _any_column_missing(fields),
            raise_error(_build_missing_columns_message(table_name, fields)),
        ).otherwise(True)
    )
    return validated_df.select(
        *(
            col(field.name).alias(field.name, metadata={"complete": True})
            for field in fields
        )
    )


def _is_column_missing(field: StructField) -> Column:
    return col(field.name) == expr(_MISSING_COLUMN_SENTINELS[field.dataType])


def _any_column_missing(fields: list[StructField]) -> Column:
    return reduce(or_, map(_is_column_missing, fields))


def _build_missing_columns_message(
    table_name: str, fields: list[StructField]
) -> Column:
    missing = concat_ws(
        ", ", *(when(_is_column_missing(field), field.name) for field in fields)
    )
    return concat(
        lit(f"Table {table_name} lacks the columns "),
        missing,
        lit(" in "),
        "_metadata.file_path",
    )
