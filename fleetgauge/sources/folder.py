"""Read tables stored as files in a single folder."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lower,
    map_contains_key,
    raise_error,
    transform_keys,
    when,
)

from fleetgauge.errors import SourceError
from fleetgauge.filesystem import Location
from fleetgauge.schemas import TABLE_SCHEMAS
from fleetgauge.sources import delimited
from fleetgauge.sources.base import as_subquery, validate_schema, conform_to_schema
from fleetgauge.sources.complete import validate_file_columns, with_sentinel_defaults


@dataclass(frozen=True)
class FolderSource:
    """A folder in which each table is a file or subfolder named ``<table>.<format>``.

    The format is ``parquet``, ``orc``, ``json``, ``csv`` or ``tsv``. ``options`` are passed to Spark's reader. A column
    missing from any file is an error. In JSON a missing column is indistinguishable from an omitted null, so every
    record must contain every column unless ``nulls_omitted`` is set for writers that drop null fields, as Spark's does.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    nulls_omitted: bool = False

    def table(self, name: str) -> DataFrame:
        location = self._location(name)
        if not location.exists():
            raise SourceError(f"Table {name} not found at {location}")
        options = {"mode": "FAILFAST", **self.options}
        if self.file_format in delimited.SEPARATORS:
            return conform_to_schema(
                name,
                delimited.read_as_text(
                    self.spark, str(location), self.file_format, **options
                ),
            )
        if self.file_format == "json":
            records_df = self.spark.read.options(
                **options, singleVariantColumn="record"
            ).json(str(location))
            return self._from_json(name, records_df)
        return read_columnar(self.spark, name, location, self.file_format, self.options)

    def query(self, sql: str, split_column: str | None = None) -> DataFrame:
        """Run Spark SQL with the folder's tables exposed as CTEs for this statement. ``split_column`` is ignored."""
        tokens = set(re.findall(r"\w+", sql.lower()))
        tables = {
            name: self.table(name)
            for name in TABLE_SCHEMAS
            if name in tokens and self._location(name).exists()
        }
        if not tables:
            raise SourceError(f"The query names no table that {self.folder} holds")
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        subquery = as_subquery(sql).replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} SELECT * FROM {subquery}", **tables)

    def _from_json(self, name: str, records_df: DataFrame) -> DataFrame:
        """Extract the declared columns case-insensitively as strings, then cast them without schema inference."""
        fields = col("fields")
        field_map = transform_keys(
            col("record").cast("map<string, string>"), lambda key, _: lower(key)
        )
        fields_df, schema = (
            records_df.select(field_map.alias("fields")),
            TABLE_SCHEMAS[name],
        )
        if not self.nulls_omitted and (first_row := fields_df.first()):
            schema = validate_schema(name, first_row.fields or ())

        def get_field(column: str) -> Column:
            error_message = f"Table {name} lacks the columns {column} in a record"
            on_missing = None if self.nulls_omitted else raise_error(error_message)
            return when(map_contains_key(fields, column), fields[column]).otherwise(
                on_missing
            )

        return conform_to_schema(
            name,
            fields_df.select(
                *(get_field(column).alias(column) for column in schema.names)
            ),
        )

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.{self.file_format}"


def read_columnar(
    spark: SparkSession,
    table_name: str,
    location: Location,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet or ORC table with its declared schema, after validating that every file has every column."""

    def make_reader() -> DataFrameReader:
        return spark.read.format(file_format).options(**options or {})

    columns = (
        location.parquet_columns()
        if file_format == "parquet"
        else make_reader().load(str(location)).columns
    )
    if columns is None:
        raise SourceError(f"Table {table_name} has no files at {location}")
    schema = validate_schema(table_name, columns)
    if not location.is_file():
        validate_file_columns(
            table_name,
            make_reader().schema(with_sentinel_defaults(schema)).load(str(location)),
        )
    return make_reader().schema(schema).load(str(location)).selectExpr(*schema.names)
