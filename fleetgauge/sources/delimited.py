"""Parse TSV and CSV data with a header: split fields, cast types and track rejected records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from fleetgauge.errors import SourceError
from fleetgauge.functions.numbers import parse_integer, parse_number
from fleetgauge.schemas import BIGINT, DOUBLE, TEXT

SEPARATORS = {"tsv": "\t", "csv": ","}
DEFAULT_FORMAT = "tsv"

# Strings that represent a missing value in exported files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# Quotes are escaped only by doubling, and leading and trailing whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ParseResult:
    """The valid and rejected records from parsing delimited text.

    ``entries`` has one row per record. A valid record has its values in the ``parsed`` struct; a rejected one has a
    ``reason`` and its raw text in ``record``. ``place`` lists the source location columns of every entry, and
    ``detail`` lists additional diagnostic columns for rejected records.
    """

    entries: DataFrame
    place: tuple[str, ...] = ("filepath",)
    detail: tuple[str, ...] = ("record_no",)

    @property
    def rows(self) -> DataFrame:
        return self.entries.filter(isnull("reason") & isnotnull("parsed")).select(
            *self.place, "parsed.*"
        )

    @property
    def rejects(self) -> DataFrame:
        return self.entries.filter(isnotnull("reason")).select(
            *self.place, *self.detail, "reason", "record"
        )


def get_separator(file_format: str) -> str:
    """Return the field separator for a file format. Raise if the format is unsupported."""
    if file_format not in SEPARATORS:
        raise SourceError(
            f"Unsupported file format {file_format!r}; expected {' or '.join(SEPARATORS)}"
        )
    return SEPARATORS[file_format]


def read_as_text(
    spark: SparkSession,
    path: str,
    file_format: str = DEFAULT_FORMAT,
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Every field as text, named by the header. A file with another header than the rest is an error."""
    defaults = {
        **DIALECT,
        "sep": get_separator(file_format),
        "multiLine": True,
        "enforceSchema": False,
    }
    # With column pruning enabled, Spark would not detect records with the wrong number of fields.
    return spark.read.options(**{**defaults, **options}, columnPruning=False).csv(
        str(path), schema
    )


def read_delimited(
    spark: SparkSession, path: str, file_format: str = DEFAULT_FORMAT, **options
) -> ParseResult:
    """Read files of unknown schema, taking column names from the header and inferring types from all valid records.

    A record with more fields than the header is rejected as ``surplus_fields``; one with fewer is padded with nulls.
    Files are streamed, and quoted fields may span lines. If none do, ``multiLine=False`` makes the files splittable.
    """
    names = read_as_text(spark, path, file_format, **options).columns
    if not names:
        raise SourceError(f"{path} has no header")
    corrupt_record_col = "_" * max(map(len, names)) + "record"
    schema = StructType(
        [StructField(name, TEXT) for name in (*names, corrupt_record_col)]
    )
    raw_df = read_as_text(
        spark,
        path,
        file_format,
        schema,
        **options,
        columnNameOfCorruptRecord=corrupt_record_col,
    )

    fields = make_positional_names(len(names))
    with_path_df = raw_df.select("*", "_metadata.file_path").toDF(
        *fields, "record", "filepath"
    )
    is_short = isnull(fields[-1]) & (
        size(split_fields(col("record"), get_separator(file_format))) < len(names)
    )
    reason = when(isnotnull("record") & ~is_short, "surplus_fields")
    records_df = with_path_df.withColumns(
        {"reason": reason, **{field: without_missing(col(field)) for field in fields}}
    )
    return parse_typed_records(records_df, names, place=(), detail=("filepath",))


def with_text_fields(df: DataFrame, num_fields: int, separator: str) -> DataFrame:
    """Split each ``record`` into ``num_fields`` positional fields, and set ``reason`` if it has more."""
    values = transform(split_fields(col("record"), separator), without_missing)
    # Filters cannot be pushed through a generator, so each record is split once and not once per condition.
    split_df = df.withColumn("fields", explode(array(values)))
    reason = when(size("fields") > num_fields, "surplus_fields").otherwise(
        col("reason")
    )
    fields = {
        field: get("fields", position)
        for position, field in enumerate(make_positional_names(num_fields))
    }
    return split_df.withColumns({"reason": reason, **fields}).drop("fields")


def parse_typed_records(
    df: DataFrame,
    names: Sequence[str],
    schema: StructType | None = None,
    *,
    place: tuple[str, ...],
    detail: tuple[str, ...] = (),
    misfit: str = "bad_value",
) -> ParseResult:
    """Cast positional string fields to ``schema``, which is inferred if omitted.

    Records with a type mismatch are rejected with ``misfit`` as the reason.
    """
    field_mapping = list(
        zip(
            make_positional_names(len(names)),
            schema or infer_schema(df.filter(isnull("reason")), names),
        )
    )
    mismatches = (
        is_type_mismatch(field, target.dataType)
        for field, target in field_mapping
        if target.dataType != TEXT
    )
    validated_df = df.withColumn(
        "reason", coalesce("reason", when(reduce(or_, mismatches, lit(False)), misfit))
    )
    rejected_record = when(isnotnull("reason"), col("record")).alias("record")
    parsed = struct(
        *(
            try_cast_text(field, target.dataType).alias(target.name)
            for field, target in field_mapping
        )
    ).alias("parsed")
    return ParseResult(
        validated_df.select(*place, *detail, "reason", rejected_record, parsed),
        place,
        detail,
    )


def build_field_pattern(separator: str) -> str:
    """Build a regex for one field: an optional quoted section followed by unquoted text.

    Possessive quantifiers prevent a regex stack overflow on long fields.
    """
    return rf'(?:"[^"]*+(?:""[^"]*+)*+")?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and need only a plain split."""
    pattern = f"({build_field_pattern(separator)}){separator}"
    raw_fields = regexp_extract_all(concat(record, lit(separator)), lit(pattern), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, separator)
    )


def make_positional_names(num_fields: int) -> list[str]:
    """Generate positional column names, since header names may contain dots or backticks, or be duplicated."""
    return [f"field_{position}" for position in range(num_fields)]


def without_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(list(MISSING_TOKENS)), text)


def try_cast_text(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null where the cast fails."""
    if data_type == BIGINT:
        return parse_integer(column)
    if data_type == DOUBLE:
        return parse_number(column)
    return col(column).try_cast(data_type)


def is_type_mismatch(column: str, data_type: DataType) -> Column:
    """Return true where a non-null value cannot be cast to ``data_type``."""
    return col(column).isNotNull() & try_cast_text(column, data_type).isNull()


def infer_schema(df: DataFrame, names: Sequence[str]) -> StructType:
    """Infer the narrowest type that fits all values of each positional field: bigint, double or string."""
    types = (BIGINT, DOUBLE, TEXT)
    type_index_exprs = (
        F.max(
            when(
                isnotnull(field),
                sum(is_type_mismatch(field, dtype).cast("int") for dtype in types[:-1]),
            )
        )
        for field in make_positional_names(len(names))
    )
    type_indices = df.agg(*type_index_exprs).first()
    return StructType(
        [
            StructField(name, TEXT if i is None else types[i])
            for name, i in zip(names, type_indices)
        ]
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
