"""DataFrame helpers for cleaning text, keying documents, and joining small results back to a large corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from fleetgauge.operators.joins import broadcast_if_small, lookup
from fleetgauge.workspace import materialize

# doc_id may be null or duplicated, so the join key also includes a hash of the text.
DOCUMENT_KEY = ["doc_id", "_version"]

# Narrow tables (a few numbers per row) are broadcast up to this row count and shuffled above it.
MAX_BROADCAST_KEYS = 1_000_000
# Broadcast threshold for tables of any width, measured by their size as JSON.
MAX_BROADCAST_BYTES = 32 << 20
FILTER_WORDS = 1 << 21


def clean_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def keyed(docs: DataFrame) -> DataFrame:
    """Add the ``_version`` text hash used in ``DOCUMENT_KEY``."""
    return docs.withColumn("_version", F.hash("text"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names."""
    temp_name = "_" * max(map(len, df.columns)) + "record"
    nested = df.withColumn(temp_name, struct_col)
    return nested.withColumns(
        {name: col(temp_name)[name] for name in nested.schema[temp_name].dataType.names}
    ).drop(temp_name)


def maybe_broadcast(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is within ``MAX_BROADCAST_KEYS``."""
    return broadcast_if_small(table, MAX_BROADCAST_KEYS)


def apply_bloom_filter(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop most rows whose ``column`` has no match in ``keys``, to reduce the shuffle in a later join.

    The Bloom filter sets three bits of one 64-bit word per value. It has at most ``FILTER_WORDS`` rows regardless of
    the number of values; a saturated filter only passes more false positives to the join.
    """
    hashed = xxhash64(column)
    word = pmod(hashed, lit(FILTER_WORDS))
    positions = (
        pmod(shiftright(hashed, shift), lit(64)).cast("int") for shift in (40, 46, 52)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )


def select_documents(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a null-safe ``semi`` or ``anti`` join against ``keys``, keeping all their columns."""
    keys = maybe_broadcast(materialize(keys.select(*DOCUMENT_KEY).distinct()))
    return lookup(
        _wrap_documents(docs), keys, DOCUMENT_KEY, how, match_nulls=True
    ).select("document.*")


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    name: str,
    derive: Callable[[Column, Column], Column],
) -> DataFrame:
    """Left-join ``findings`` and add column ``name``, derived from each text and its findings, which may be null."""
    findings = materialize(findings)
    size_bytes = findings.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    findings = broadcast(findings) if size_bytes <= MAX_BROADCAST_BYTES else findings
    joined = lookup(
        _wrap_documents(docs.drop(name)),
        findings,
        DOCUMENT_KEY,
        "left",
        match_nulls=True,
    )
    return joined.select(
        "document.*", derive(joined["document"]["text"], joined["findings"]).alias(name)
    )


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Return the join key, with all columns nested in a ``document`` struct to avoid name collisions."""
    return keyed(docs.select("doc_id", "text", struct("*").alias("document"))).drop(
        "text"
    )
