"""Full reload of a reporting table from staged CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, isnotnull, lit, raise_error, try_to_date, when
from pyspark.sql.types import (
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fleetgauge.errors import LoadError
from fleetgauge.schemas import TEXT
from fleetgauge.sinks.delimited import read_csv
from fleetgauge.sinks.store import Store, Table
from fleetgauge.sources.delimited import make_positional_names, try_cast_text


class Target(Protocol):
    """A table that can be overwritten atomically."""

    def schema(self) -> StructType | None:
        """Return the table's schema, or None if the first load will create the table."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, leaving it unchanged on failure."""


@dataclass(frozen=True)
class StoreTarget:
    """A Parquet table in a ``Store``."""

    store: Store
    name: str

    def schema(self) -> StructType | None:
        snapshot = self.store.snapshot()
        return snapshot.schema(self.name) if self.name in snapshot.names() else None

    def replace(self, df: DataFrame) -> None:
        with self.store.transaction() as txn:
            txn.replace(Table(self.name), df)


def reload_from_csv(
    spark: SparkSession,
    paths: Sequence[str],
    staged_schema: StructType,
    target: Target,
    date_format: str = "yyyy-MM-dd",
) -> None:
    """Overwrite the target from CSV files, mapping the fields of ``staged_schema`` to its columns by position.

    Each field is cast to its target column's type. Decimals are rounded half away from zero, and dates are parsed
    with ``date_format``. A failed cast never produces null: like any other failure, it raises ``LoadError`` and
    leaves the target unchanged. A failed load can be rerun without cleanup.
    """
    try:
        target_schema = target.schema() or staged_schema
        if len(target_schema) != len(staged_schema):
            raise ValueError(
                f"the files have {len(staged_schema)} fields but the table has {len(target_schema)} columns"
            )
        field_names = make_positional_names(len(target_schema))
        raw_df = read_csv(
            spark, paths, StructType([StructField(name, TEXT) for name in field_names])
        )
        target.replace(
            raw_df.select(
                *(
                    _cast_or_raise(name, field, date_format)
                    for name, field in zip(field_names, target_schema)
                )
            )
        )
    except Exception as error:
        raise LoadError(f"The table was not reloaded: {error}") from error


def _cast_or_raise(
    source_column: str, target_field: StructField, date_format: str
) -> Column:
    data_type = target_field.dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = try_to_date(source_column, date_format).cast(data_type)
    else:
        value = try_cast_text(source_column, data_type)
    error_message = concat(
        lit(f"Column {target_field.name} ({data_type.simpleString()}) cannot hold "),
        source_column,
    )
    return (
        when(isnotnull(source_column) & value.isNull(), raise_error(error_message))
        .otherwise(value)
        .alias(target_field.name)
    )
