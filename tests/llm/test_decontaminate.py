"""Tests for the phrase index and contamination scoring against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from fleetgauge.llm import queries, relational
from fleetgauge.llm.decontaminate import score_contamination, drop_contaminated
from fleetgauge.llm.phrase_index import PhraseIndex
from tests.compare import assert_rows_equal, get_executed_plan, collect_rows
from tests.llm.corpora import (
    create_dataframe,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, benchmark):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = split_words(item_text)
        ngrams = {
            item_words[start : start + 13]
            for start in range(max(len(item_words) - 12, bool(item_words)))
        }
        ngram_size = min(len(item_words), 13)
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    digest = hashlib.sha256(",".join(sorted_ids).encode()).hexdigest()
    return (
        len(words),
        len(matched_positions),
        len(sorted_ids),
        digest,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("limit", [0, 10**6])
def test_query_matches_brute_force(spark, tmp_path, monkeypatch, as_if_large, limit):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(relational, "FILTER_WORDS", limit + 1)
    rng = random.Random(0)
    long_item = generate_text(rng, 40)
    short_item = generate_text(rng, 13, "fr")
    benchmark = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, short_item),
        (3, "Étée x"),
        (4, "la " * 20),
        (5, "solo"),
        (6, "?!"),
        (7, None),
    ]
    benchmark += [
        (None, "no id"),
        (8, "never seen anywhere"),
        (11, " ".join(rng.choices("ab", k=30))),
    ]
    item_words = long_item.split()
    texts = [
        f"{generate_text(rng, 30)} {long_item.upper().replace(' ', ',_')}",
        " ".join(item_words[:12]),
        " ".join([*item_words[:15], "break", *item_words[10:30]]),
        f"{generate_text(rng, 247)} {short_item}",
        f"{generate_text(rng, 248)} {short_item}",
        "ÉTéE X, étée x",
        "la " * 30,
        "SOLO with no id",
        " ".join(rng.choices("ab", k=3_000)),
        f"{generate_text(rng, 100_000)} {short_item}",
    ]
    rows = with_edge_case_rows(texts)
    result = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, documents=rows, benchmark=benchmark)
    )
    assert_rows_equal(
        result,
        [
            (doc_id, *brute_force_contamination(text, benchmark))
            for doc_id, text in rows
        ],
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "the quick brown fox",
        "the quick and brown fox",
        "so the quick old and brown fox",
        "the brown fox",
        "the fox",
    ]
    PhraseIndex.build(
        create_dataframe(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    phrases = spark.createDataFrame(
        [(1, ["The", "quick", "brown", "fox"]), (2, [])],
        "phrase_id int, words array<string>",
    )
    expected = [(0, 0, 4), (1, 0, 5), (2, 1, 7)]
    for slop in range(3):
        assert_rows_equal(
            index.search(phrases, slop).select("doc_id", "start", "end"),
            expected[: slop + 1],
        )


def test_postings_are_emitted_in_input_order_without_sorting(spark):
    long_text = generate_text(random.Random(3), 500)
    rows = [
        (0, long_text),
        (0, long_text),
        (0, "same id"),
        (None, "no id"),
        (None, None),
        (1, ""),
        (2, "?!"),
    ]
    docs = create_dataframe(spark, rows).select("doc_id", "text").coalesce(1)
    expected = [
        (doc_id, position)
        for doc_id, text in collect_rows(docs)
        for position in range(len(split_words(text)))
    ]
    assert (
        collect_rows(PhraseIndex.build(docs).postings.select("doc_id", "position"))
        == expected
    )


def test_drops_only_contaminated_documents(spark):
    rng = random.Random(1)
    item = generate_text(rng, 20)
    rows = [
        (0, item),
        (0, "same id but clean"),
        (None, item),
        (None, None),
        (1, f"{item} {generate_text(rng, 500)}"),
    ]
    docs = create_dataframe(spark, rows)
    benchmark = create_dataframe(spark, [(1, item)], "benchmark")
    assert_rows_equal(
        drop_contaminated(docs, benchmark).select("doc_id", "text"),
        [rows[1], rows[3], rows[4]],
    )
    assert score_contamination(docs, benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    item = generate_text(random.Random(2), 13)
    num_copies = 60_000
    docs = create_dataframe(spark, [(0, item)] * num_copies + [(1, None)] * 2)
    benchmark = create_dataframe(spark, [(1, item)], "benchmark")
    counts_df = (
        score_contamination(docs, benchmark)
        .groupBy("doc_id", "n_words", "n_hit", "contaminated")
        .count()
    )
    assert_rows_equal(counts_df, [(0, 13, 13, True, num_copies), (1, 0, 0, False, 2)])
