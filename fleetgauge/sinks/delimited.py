"""Write CSV exports for external tools, and read them back with their text preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.sources.delimited import DIALECT

# An explicit line separator stops the parser from normalizing line endings inside quoted fields.
_EXPORT_OPTIONS = {**DIALECT, "lineSep": "\n"}


def write_csv(writer: DataFrameWriter, path: str) -> None:
    """Write CSV files with headers to a new folder. Nulls and empty strings are both written as empty fields."""
    writer.options(**_EXPORT_OPTIONS, emptyValue="").csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read exports into ``schema`` by position, or as strings. Empty fields become null; malformed records raise."""
    return spark.read.options(**_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        list(paths), schema
    )
