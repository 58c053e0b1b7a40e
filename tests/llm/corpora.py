"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "en": "th he an in er ed ing ly st wh".split(),
    "de": "sch ein ung keit ver ü ä pf tz ich".split(),
    "fr": "eau é è que ier eux oi ç ment ou".split(),
    "ru": "ко на ст ов ли ра ть ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é\u00a0nbsp İ ß",
    "\ufeff😀 梦 a\u0301\x00b",
    "▁ literal  ▁mark ",
    "12 345",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs from 0, then append edge-case texts, a duplicate row, a duplicate ID and two rows with null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
        (None, None),
    ]


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table with the named table's schema. Missing trailing columns are filled with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows)).repartition(3)


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "score spans secrets ids n_tokens lang_pred kept size node word term position start end row count part others "
        "document found findings shard payload vector _version _word _row_doc_id"
    )
    return docs.withColumns({name: lit(name) for name in names.split()})
