"""Positional inverted index and phrase search, using only built-in Spark functions.

A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. The index is partitioned
by document: each task writes its own documents' postings directly, so indexing needs no shuffle or sort and frequent
words cause no skew. A search fetches the posting lists for all its terms together, using a join that does not require
sorted files. Terms are stored as 64-bit word hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
    when,
    xxhash64,
)

from fleetgauge.llm.relational import (
    DOCUMENT_KEY,
    maybe_broadcast,
    keyed,
    apply_bloom_filter,
)
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.workspace import materialize, make_scratch_path

# Java's regex engine checks the ranges in order, so the most common comes first.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANDIDATE_KEY = ["phrase_id", "length", *DOCUMENT_KEY, "origin"]


def extract_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)


def hash_term(word: Column) -> Column:
    # lower() is much faster than translate(), but would also lowercase non-ASCII characters.
    is_ascii = octet_length(word) == length(word)
    translated = translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return xxhash64(
        when(is_ascii, lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index with one ``postings`` row per word occurrence: ``term``, document key and 0-based ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Write a full-text index to ``path`` or this run's scratch directory. Null texts produce no postings."""
        path = path or make_scratch_path(docs.sparkSession, "postings")
        words = keyed(docs.select("doc_id", "text")).select(
            *DOCUMENT_KEY,
            posexplode(extract_words(col("text"))).alias("position", "word")
        )
        postings = words.select(
            hash_term(col("word")).alias("term"), *DOCUMENT_KEY, "position"
        )
        # Use zstd because Snappy, the default, compresses poorly when repeated hashes are far apart.
        postings.write.option("parquet.enable.dictionary#term", False).parquet(
            path, compression="zstd"
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.parquet(path))

    def document_lengths(self) -> DataFrame:
        """Return the word count, ``n_words``, of each document with at least one word."""
        return self.postings.groupBy(*DOCUMENT_KEY).agg(
            (F.max("position") + 1).cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each phrase's ``words``, returning ``phrase_id``, document key, ``start`` and ``end``.

        Candidates come from the posting list of the phrase's rarest term. The second-rarest term removes nearly all
        false positives, and the other terms are checked only in the remaining documents.

        Positions are measured in words. Each word may be up to ``slop`` positions from where it is expected relative
        to the rarest term. Empty phrases never match. Phrase IDs must be unique and non-null.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms = materialize(self._ranked_terms(phrases))
        rarest_terms = terms.filter(col("rank") == 1)
        position = col("position")
        anchors = lookup(
            apply_bloom_filter(self.postings, "term", rarest_terms),
            maybe_broadcast(rarest_terms),
            "term",
        ).withColumns(
            {"origin": position - col("offset"), "start": position, "end": position + 1}
        )
        # Deduplicate candidates to avoid a quadratic join fan-out from duplicate input rows.
        candidates = materialize(
            anchors.select(*_CANDIDATE_KEY, "start", "end").distinct()
        )
        candidates = materialize(self._intersect(candidates, terms, 2, lit(2), slop))
        candidates = self._intersect(candidates, terms, 3, col("length"), slop)
        return candidates.select("phrase_id", *DOCUMENT_KEY, "start", "end").distinct()

    def _ranked_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each ``term`` with its ``offset`` and its ``rank`` in the phrase by ascending corpus frequency."""
        exploded_words = posexplode("words").alias("offset", "word")
        words = phrases.select(
            "phrase_id", size("words").alias("length"), exploded_words
        )
        terms = materialize(
            words.withColumn("term", hash_term(col("word"))).drop("word")
        )
        frequencies = (
            apply_bloom_filter(self.postings, "term", terms).groupBy("term").count()
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        terms_with_counts = lookup(terms, frequencies, "term", "left")
        return terms_with_counts.withColumn(
            "rank", row_number().over(frequency_window)
        ).drop("count")

    def _intersect(
        self,
        candidates: DataFrame,
        terms: DataFrame,
        first_rank: int,
        last_rank: Column,
        slop: int,
    ) -> DataFrame:
        """Keep candidates where every phrase term in the rank range occurs within ``slop`` of its expected position."""
        required_terms = terms.filter(
            col("rank").between(first_rank, last_rank)
        ).select("phrase_id", "offset", "term")
        expected = col("origin") + col("offset")
        positions = (
            explode(sequence(expected - slop, expected + slop)) if slop else expected
        )
        probes = lookup(
            candidates, maybe_broadcast(required_terms), "phrase_id"
        ).withColumn("position", positions)
        postings = apply_bloom_filter(
            apply_bloom_filter(self.postings, "term", required_terms),
            "doc_id",
            candidates,
        )
        matches = (
            lookup(
                probes, postings, [*DOCUMENT_KEY, "position", "term"], match_nulls=True
            )
            .groupBy(*_CANDIDATE_KEY)
            .agg(
                F.min(least("start", "position")).alias("start"),
                F.max(greatest("end", col("position") + 1)).alias("end"),
                count_distinct("offset").alias("in_place"),
            )
            .filter(col("in_place") == last_rank - first_rank + 1)
        )
        return union_by_name(
            matches.drop("in_place"), candidates.filter(col("length") < first_rank)
        )
