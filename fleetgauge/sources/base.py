"""The source interface, and validation of source columns against the declared schema."""

import re
from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetgauge.errors import SourceError
from fleetgauge.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS

# Match quoted strings and comments first, so that semicolons inside them are preserved.
_FINAL_SEMICOLON = re.compile(
    r"""('[^']*'|"[^"]*"|--.*)|;(?=(?:\s|(?:--|#).*$)*\Z)""", re.MULTILINE
)


class Source(Protocol):
    """A source system that provides some of the declared tables."""

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared column names and types."""

    def query(self, sql: str, split_column: str | None = None) -> DataFrame:
        """Run one SELECT statement. Database sources read the result in parallel, partitioned on ``split_column``."""


def validate_schema(table_name: str, source_columns: Iterable[str]) -> StructType:
    """Return the declared schema without any missing optional columns. Raise if a required column is missing."""
    present = {column.lower() for column in source_columns}
    missing = [
        column
        for column in TABLE_SCHEMAS[table_name].names
        if column not in present | OPTIONAL_COLUMNS
    ]
    if missing:
        raise SourceError(f"Table {table_name} lacks the columns {', '.join(missing)}")
    return StructType(
        [field for field in TABLE_SCHEMAS[table_name] if field.name in present]
    )


def conform_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Rename, reorder and cast columns to the declared schema, matching source names case-insensitively."""
    source_columns = {column.lower(): column for column in df.columns}
    schema = validate_schema(table_name, source_columns)
    return df.select(
        *(
            df[source_columns[field.name]].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def as_subquery(sql: str) -> str:
    """Wrap a statement as a derived table. The newline keeps the closing parenthesis out of a trailing comment."""
    statement = _FINAL_SEMICOLON.sub(r"\1", sql)
    return f"({statement}\n) stored_query"
