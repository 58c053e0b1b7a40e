"""Read a single delimited file of any size in parallel splits, tracking the line number of every record.

Each line is one record and quoted fields never span lines, which makes the file splittable.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from fleetgauge.errors import SourceError
from fleetgauge.filesystem import Location
from fleetgauge.operators.joins import broadcast_if_small
from fleetgauge.sources import delimited
from fleetgauge.sources.delimited import DEFAULT_FORMAT, ParseResult
from fleetgauge.workspace import materialize


def read_bulk(
    spark: SparkSession,
    path: str,
    file_format: str = DEFAULT_FORMAT,
    schema: StructType | None = None,
) -> ParseResult:
    """Parse the records after the header, each with its ``line_no``. Empty lines are numbered but skipped.

    Column names come from the header and must match ``schema`` if given; otherwise types are inferred from all values.
    Records are rejected as ``surplus_fields`` or ``bad_number``. Malformed quoting affects only its own line.
    """
    separator = delimited.get_separator(file_format)
    if not Location(spark, path).is_file():
        raise SourceError(f"{path} is not a file")
    lines_df = _read_numbered_lines(spark, str(path)).filter(col("record") != "")
    header = (
        lines_df.orderBy("line_no")
        .select("line_no", delimited.split_fields(col("record"), separator))
        .first()
    )
    if header is None:
        raise SourceError(f"{path} has no header")
    header_line_no, column_names = header
    if schema is not None and column_names != schema.names:
        raise SourceError(f"{path} has the columns {column_names}, not {schema.names}")

    records_df = lines_df.filter(col("line_no") > header_line_no).withColumn(
        "reason", lit(None).cast("string")
    )
    fields_df = delimited.with_text_fields(records_df, len(column_names), separator)
    return delimited.parse_typed_records(
        fields_df, column_names, schema, place=("line_no",), misfit="bad_number"
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number lines by assigning consecutive IDs within each file split, then adding a per-split offset."""
    line = col("value")
    record = (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("record")
    )
    split = col("_metadata.file_block_start").alias("part")
    row_id = monotonically_increasing_id().alias("serial")
    # Split boundaries depend on the executors available at the time, so materialize to keep them stable.
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(split, row_id, record)
    )

    # The unpartitioned window processes only one row per split.
    splits_df = lines_df.groupBy("part").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offset = F.sum("lines").over(Window.orderBy("part")) - col("last")
    offsets_df = broadcast_if_small(
        materialize(splits_df.select("part", offset.alias("shift")))
    )
    return lines_df.join(offsets_df, "part").select(
        (col("serial") + col("shift")).alias("line_no"), "record"
    )
