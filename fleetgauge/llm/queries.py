"""Queries that run each operator with its production settings over a full table in a corpus directory.

The directory contains ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as ``<name>.parquet``. Each result
has one row per input row, with large outputs replaced by digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from fleetgauge.llm import (
    decontaminate,
    language,
    lattice,
    merge_dropout,
    token_store,
    top_k,
    warc,
    word_counts,
)
from fleetgauge.llm.entities import PII_ENTITY_KINDS
from fleetgauge.llm.near_duplicates import cluster_near_duplicates
from fleetgauge.llm.sanitise import with_sanitised_text
from fleetgauge.llm.secret_scan import RULES, with_secrets
from fleetgauge.llm.spans import format_spans
from fleetgauge.llm.vocabularies import (
    PIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    resolve_vocabulary_file,
)
from fleetgauge.workspace import make_scratch_path

END_OF_DOCUMENT = 2


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability under subword lattice and add-one word models, holding out 1/7."""
    docs = _with_held_out(
        corpus_table(spark, folder, "documents").select("doc_id", "text"),
        folds=7,
        fold=2,
    )
    counts = word_counts.count_words(docs.filter(~col("held_out")))
    model = lattice.fit_scores(
        lattice.UnigramModel.from_sentencepiece(
            resolve_vocabulary_file(PIECE_MODEL_FILE)
        ),
        counts,
    )
    scored = word_counts.add_one_scores(lattice.with_lattice_score(docs, model), counts)
    train_tokens = lit(counts.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each page's record."""
    archive_path = make_scratch_path(spark, "archive")
    warc.write_archive(corpus_table(spark, folder, "pages"), archive_path)
    records = warc.resolve_revisits(
        warc.read_archive(spark, archive_path, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and its ``lang:start:end`` spans, holding out 1/5 from training."""
    docs = _with_held_out(corpus_table(spark, folder, "documents"), folds=5, fold=0)
    labelled = language.with_language(
        docs, language.fit_language_model(docs.filter(~col("held_out")))
    )
    spans = format_spans(col("lang_spans"), "lang").alias("spans")
    return labelled.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score"), spans
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's spans of PII and of terms that would disclose it."""
    annotated = with_sanitised_text(
        corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return _span_summary(
        annotated, col("spans"), [kind.name for kind in PII_ENTITY_KINDS]
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner products over all vectors for each vector whose id is divisible by 50."""
    vectors = top_k.quantise(corpus_table(spark, folder, "embeddings"))
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    clusters = cluster_near_duplicates(corpus_table(spark, folder, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    tables = (corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    n_items = size("items").cast("long").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return decontaminate.score_contamination(*tables).select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's secrets. Kinds are prefixed with any encoding layers, as in ``base64_assign``."""

    def prefix_kind_with_layers(secret: Column) -> Column:
        return secret.withField(
            "kind", concat_ws("_", secret["layers"], secret["kind"])
        )

    scanned = with_secrets(corpus_table(spark, folder, "documents"))
    return _span_summary(
        scanned, transform("secrets", prefix_kind_with_layers), list(RULES)
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and checksum."""
    store_path = make_scratch_path(spark, "tokens")
    encoder = token_store.TextEncoder(
        resolve_vocabulary_file(WORD_TOKENIZER_FILE), END_OF_DOCUMENT, by_word=True
    )
    token_store.write_tokens(
        corpus_table(spark, folder, "documents"), store_path, encoder
    )
    checksum = token_store.ids_checksum("ids").alias("ids_crc32")
    return token_store.read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def sampled_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids with merge dropout, and flag whether the text round-trips."""
    model = merge_dropout.PieceModel(resolve_vocabulary_file(PIECE_MODEL_FILE))
    encoded = merge_dropout.with_piece_ids(
        corpus_table(spark, folder, "documents"), model
    )
    return encoded.select("doc_id", "n_tokens", "lossless", "ids")


def _with_held_out(docs: DataFrame, folds: int, fold: int) -> DataFrame:
    """Flag rows whose ``doc_id`` hashes to ``fold`` as ``held_out``. Rows with a null id are never held out."""
    return docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
    )


def _span_summary(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return the span count per base kind, a digest of the base-kind spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256")
    doc_spans = docs.select("doc_id", spans.alias("spans"))
    return doc_spans.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )
