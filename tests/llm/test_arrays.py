"""Tests for the array helpers and span expressions."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sequence

from fleetgauge.llm.arrays import (
    WordCache,
    split_into_blocks,
    to_code_points,
    split_words,
)
from fleetgauge.llm.relational import clean_text
from fleetgauge.llm.spans import match_spans, replace_spans, prefix_scan

TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c\u00a0abÉ😀", max_size=12), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_extracts_words_and_code_points_from_sliced_batch(texts):
    batch = pa.array(["skipped words", *texts])[1:]
    words, offsets = split_words(batch)
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [re.findall(r"[^ \t-\r]+", text) for text in texts]
    code_points, offsets = to_code_points(batch)
    assert [
        "".join(map(chr, code_points[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ] == texts


@given(st.lists(st.integers(0, 50), max_size=30))
def test_blocks_cover_input_and_stay_near_target_size(sizes):
    blocks = split_into_blocks(np.array(sizes, np.int64), 20)
    assert [size for block in blocks for size in sizes[block]] == sizes
    assert all(sum(sizes[block][:-1]) <= 31 for block in blocks)


def test_word_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=1_000)
    for batch in range(40):
        words = ["the", *(f"rare{batch}-{'x' * index}" for index in range(10)), "the"]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    cache(pa.array(["rare20-"]))
    assert cache_misses.count("the") == 1 and cache_misses.count("rare20-") == 2


def test_prefix_sums_and_match_offsets(spark):
    text = "😀a12 é345\n6"
    sum_exprs = [
        prefix_scan(sequence(lit(1), lit(n)), lambda a, b: a + b)
        for n in (1, 2, 7, 8, 9)
    ]
    *actual_sums, spans = (
        spark.range(1).select(*sum_exprs, match_spans(lit(text), "[0-9]+")).first()
    )
    assert actual_sums == [list(accumulate(range(1, n + 1))) for n in (1, 2, 7, 8, 9)]
    assert list(map(tuple, spans)) == [
        (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
    ]


def test_overlapping_spans_are_replaced_once(spark):
    rows = [
        ("\ufeff😀bcdefgh", [(2, 5), (3, 4), (4, 6), (6, 7)]),
        ("kept", []),
        (None, []),
    ]
    docs = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced_df = docs.select(
        replace_spans(col("text"), col("spans"), lambda _: lit("#"))
    )
    assert [text for (text,) in replaced_df.collect()] == ["\ufeff😀##gh", "kept", None]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    assert (
        spark.range(1).select(clean_text(lit(b"a\xffb").cast("string"))).first()[0]
        == "a\ufffdb"
    )
