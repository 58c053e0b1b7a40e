"""Exact corpus word counts, and a unigram model with add-one smoothing as a baseline for other language models.

Text is split into words on ASCII whitespace, and only ASCII letters are lowercased. Each document is tokenized as its
words followed by one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from fleetgauge.llm.arrays import (
    group_sums,
    to_list_array,
    lengths_to_offsets,
    split_words,
    to_struct_array,
)
from fleetgauge.llm.relational import clean_text
from fleetgauge.llm.tasks import prepare_workers, make_text_udf
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialize

# A word is common if its relative frequency is at least 1 / MAX_COMMON_WORDS, so at most this many words qualify.
MAX_COMMON_WORDS = 1_000_000
_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class WordCounts:
    """Corpus word statistics. ``table`` holds the ``count`` of each ``word`` and grows with the corpus."""

    table: DataFrame
    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + (self.documents > 0)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def count_words(docs: DataFrame) -> WordCounts:
    """Count word occurrences across all rows. Null or empty text contributes only an end token."""
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
        _count_batches, "word string, count bigint"
    )
    counts_df = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_words, distinct_words = counts_df.agg(F.sum("count"), count("*")).first()
    return WordCounts(counts_df, docs.count(), total_words or 0, distinct_words)


def add_one_scores(
    docs: DataFrame, counts: WordCounts, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score each row independently using a unigram model with add-one (Laplace) smoothing.

    Replaces ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability).
    A token with count c has probability (c + 1) / (total tokens + distinct tokens + 1). Common words would be hot
    keys, so they are looked up in a broadcast table; the remaining words are joined to the full counts table.
    """
    is_common = (col("count") >= counts.words / max_common_words) & (
        octet_length("word") <= _COMMON_WORD_BYTES
    )
    common = counts.table.filter(is_common).toArrow()
    kernel = partial(
        _score_common_words,
        common["word"].combine_chunks(),
        np.log10(common["count"].to_numpy() + 1),
    )
    return_type = (
        "struct<words: bigint, known: bigint, weight: double, rare: array<string>>"
    )
    common_scores = make_text_udf(docs.sparkSession, kernel, return_type)(clean_text())

    output_names = ("n_tokens", "n_known", "base_score")
    passthrough = struct("*", lit(0).alias("_placeholder")).dropFields(
        "text", *output_names
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_scores = materialize(
        docs.select(passthrough.alias("others"), common_scores.alias("part"), row_id)
    )
    rare_words = lookup(
        partial_scores.select("row", explode("part.rare").alias("word")),
        counts.table,
        "word",
    )
    rare_scores = rare_words.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("weight")
    )

    num_tokens = col("part.words") + 1
    num_known = (
        col("part.known") + coalesce("known", lit(0)) + int(counts.documents > 0)
    )
    weight = (
        col("part.weight")
        + coalesce("weight", lit(0.0))
        + log10(lit(counts.documents + 1))
    )
    score = weight - num_tokens * log10(lit(counts.tokens + counts.distinct_tokens + 1))
    output_columns = (
        column.alias(name)
        for column, name in zip((num_tokens, num_known, score), output_names)
    )
    return (
        partial_scores.join(rare_scores, "row", "left")
        .select("others.*", *output_columns)
        .drop("_placeholder")
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            split_lowercase_words(batch["text"])[0].value_counts().flatten(),
            names=["word", "count"],
        )


def _score_common_words(
    common: pa.Array, weights: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    words, offsets = split_lowercase_words(texts)
    index = pc.index_in(words, common).fill_null(-1).to_numpy()
    rare_offsets = lengths_to_offsets(index < 0)[offsets]
    return to_struct_array(
        words=np.diff(offsets),
        known=np.diff(offsets - rare_offsets),
        weight=group_sums(np.append(weights, 0.0)[index], offsets),
        rare=to_list_array(words.filter(index < 0), rare_offsets),
    )
