"""Read and validate many small delimited files, tracking every rejected file and record.

Files are passed as rows of ``(filepath, file_format, filetext)``, either from a table that bundles them or from a
folder via ``read_whole_files``. Unlike Spark's CSV reader, this validates each file's header separately, distinguishes
empty files from missing ones, and continues after a bad file. Each file is loaded whole by one task, so read large
files with ``bulk.read_bulk``, or with ``delimited.read_delimited`` if quoted fields span lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    when,
)
from pyspark.sql.types import StructType

from fleetgauge.errors import SourceError
from fleetgauge.sources import delimited
from fleetgauge.sources.delimited import DEFAULT_FORMAT, SEPARATORS, ParseResult

_BYTE_ORDER_MARK = "\ufeff"


def read_lake(
    spark: SparkSession,
    path: str,
    file_format: str = DEFAULT_FORMAT,
    schema: StructType | None = None,
) -> ParseResult:
    """Read and parse a file, a folder tree or the files matching a glob pattern."""
    return parse_files(read_whole_files(spark, path, file_format), file_format, schema)


def read_whole_files(
    spark: SparkSession, path: str, file_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read each UTF-8 file under ``path`` into a single row."""
    delimited.get_separator(file_format)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return files_df.select(
        col("path").alias("filepath"),
        lit(file_format).alias("file_format"),
        col("content").cast("string").alias("filetext"),
    )


def parse_files(
    files_df: DataFrame,
    file_format: str = DEFAULT_FORMAT,
    schema: StructType | None = None,
) -> ParseResult:
    """Parse the files of one format. Their headers must match the column names in ``schema``.

    Without a schema, names come from the most common header and types are inferred from all values. Records are
    numbered from 1 in ``record_no`` and rejected as ``surplus_fields`` or ``bad_value``. A file without records yields
    one entry with a null ``record_no``, which is rejected if the file is ``empty`` or has a ``bad_header``.
    """
    separator = delimited.get_separator(file_format)
    matching_df = files_df.filter(_resolve_file_format() == file_format)
    split_df = matching_df.select(
        "filepath", _split_records(col("filetext"), separator).alias("records")
    )
    with_header_df = split_df.withColumn(
        "header", delimited.split_fields(get("records", 0), separator)
    )

    names = _get_most_common_header(with_header_df) if schema is None else schema.names
    records_df = delimited.with_text_fields(
        _extract_data_records(with_header_df, names), len(names), separator
    )
    result = delimited.parse_typed_records(
        records_df, names, schema, place=("filepath",), detail=("record_no",)
    )
    return ParseResult(
        result.entries.withColumn("parsed", when(isnotnull("record_no"), col("parsed")))
    )


def find_unsupported_files(files_df: DataFrame) -> DataFrame:
    """Return the ``filepath`` and rejection ``reason`` of each file in an unsupported format."""
    unsupported_df = files_df.filter(~_resolve_file_format().isin(list(SEPARATORS)))
    return unsupported_df.select("filepath", lit("unsupported_format").alias("reason"))


def _resolve_file_format() -> Column:
    return coalesce("file_format", lit(DEFAULT_FORMAT))


def _get_most_common_header(files_df: DataFrame) -> list[str]:
    header_counts_df = files_df.filter(isnotnull("header")).groupBy("header").count()
    most_common = header_counts_df.orderBy(desc("count"), "header").first()
    if most_common is None:
        raise SourceError("No file has a header to take column names from")
    return most_common.header


def _extract_data_records(files_df: DataFrame, names: list[str]) -> DataFrame:
    header_matches = col("header") == lit(names)
    data_records = when(header_matches, F.slice("records", 2, size("records")))
    records_df = files_df.select(
        "filepath",
        when(isnull("header"), "empty")
        .when(~header_matches, "bad_header")
        .alias("reason"),
        posexplode_outer(data_records).alias("record_no", "record"),
    )
    return records_df.withColumn("record_no", col("record_no") + 1)


def _split_records(text: Column, separator: str) -> Column:
    """Split file contents into non-empty records. Line breaks inside quotes do not end a record."""
    field_pattern = delimited.build_field_pattern(separator)
    record_pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({field_pattern}(?:{separator}{field_pattern})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(text, lit(record_pattern), 1), "")
