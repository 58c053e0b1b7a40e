"""Detect benchmark contamination in training documents using only built-in Spark functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from fleetgauge.llm.phrase_index import PhraseIndex, extract_words
from fleetgauge.llm.relational import DOCUMENT_KEY, keyed, select_documents
from fleetgauge.operators.joins import lookup
from fleetgauge.workspace import materialize

WINDOW_WORDS = 13
MIN_PERCENT = 5


def find_benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the ``item_id``, document key, ``start`` and ``end`` of every match of a benchmark n-gram.

    An n-gram is ``window`` consecutive words of an item's ``text``. A shorter item produces a single n-gram, and an
    item with no words produces none.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items_df = benchmark.select("item_id", extract_words(col("text")).alias("words"))
    ngram_start = explode(
        sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    )
    ngrams_df = items_df.withColumn("first", ngram_start).select(
        "item_id", F.slice("words", col("first"), window).alias("words")
    )
    phrases_df = materialize(ngrams_df.withColumn("phrase_id", xxhash64("words")))

    # Deduplicate so that an n-gram shared by several items (e.g. from one template) is searched for only once.
    matches_df = index.search(phrases_df.select("phrase_id", "words").distinct(), slop)
    return lookup(
        matches_df, phrases_df.select("phrase_id", "item_id").distinct(), "phrase_id"
    ).drop("phrase_id")


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Return the document key, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words covered by a benchmark n-gram match. A document is contaminated if ``n_hit`` is nonzero
    and at least ``min_percent`` percent of ``n_words``. ``items`` holds the matching item ids, sorted as strings; an
    item with a null id counts towards ``n_hit`` but is not listed.

    A null or empty text has no words and is never flagged, and an empty benchmark flags nothing. Duplicate rows get
    the same result, and ids may be null. Pass a prebuilt ``index`` of these documents to reuse it across benchmarks.
    """
    index = index or PhraseIndex.build(docs)
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits_df = (
        find_benchmark_matches(index, benchmark, window, slop)
        .withColumn("newly_hit", new_hit_count)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            collect_set(col("item_id").cast("string")).alias("items"),
        )
    )
    counts_df = lookup(
        index.document_lengths(), hits_df, DOCUMENT_KEY, "left", match_nulls=True
    )
    doc_keys_df = keyed(docs.select("doc_id", "text")).select(*DOCUMENT_KEY)
    n_words = coalesce("n_words", lit(0))
    n_hit = coalesce("n_hit", lit(0))
    return lookup(
        doc_keys_df, counts_df, DOCUMENT_KEY, "left", match_nulls=True
    ).select(
        *DOCUMENT_KEY,
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        sort_array(coalesce("items", array())).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents flagged by ``score_contamination``, preserving all columns."""
    scores_df = score_contamination(docs, benchmark, window, min_percent, slop)
    return select_documents(docs, scores_df.filter("contaminated"), "anti")
