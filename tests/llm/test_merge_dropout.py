"""Tests for BPE merge dropout: parity with SentencePiece and a naive reference encoder, and round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm.merge_dropout import (
    DropoutEncoder,
    PieceModel,
    with_decoded_text,
    with_piece_ids,
)
from fleetgauge.llm.vocabularies import PIECE_MODEL_FILE, resolve_vocabulary_file
from tests.compare import assert_rows_equal
from tests.llm.corpora import create_dataframe, generate_text, with_edge_case_rows

FRAGMENTS = [
    "the",
    "ing",
    "ation",
    "aaaa",
    "ab" * 40,
    " ",
    " " * 20,
    "\r\n",
    ");",
    "12",
    "é",
    "на",
    "梦",
    "😀",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=15).map(
        "".join
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_vocabulary_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_file(PIECE_MODEL_FILE))
    )


def encode(encoder, texts):
    return (
        encoder(
            pa.array(texts, pa.string()), pa.array([1_000] * len(texts), pa.int64())
        )
        .field("ids")
        .to_pylist()
    )


def reference_encode(processor, encoder, text):
    """Encode the text by applying the highest-scoring merge not skipped by dropout until none remain."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    skipped = set()
    while True:
        pairs = (
            (index, offset, left + right)
            for index, ((offset, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
        )
        candidates = [
            (index, offset, piece)
            for index, offset, piece in pairs
            if processor[piece] and (offset, piece) not in skipped
        ]
        if not candidates:
            return [processor[symbol] for _, symbol in symbols]
        index, offset, piece = max(
            candidates,
            key=lambda candidate: processor.get_score(processor[candidate[2]]),
        )
        if encoder.skips(
            np.array([1_000 + offset], np.uint64), np.array([processor[piece]])
        )[0]:
            skipped.add((offset, piece))
        else:
            symbols[index : index + 2] = [(offset, piece)]


@given(TEXTS)
@settings(deadline=None)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(DropoutEncoder(model, 0), texts) == [
        library.encode(text) for text in texts
    ]


@given(TEXTS, st.sampled_from([0.1, 0.5, 1]))
@settings(deadline=None)
def test_sentencepiece_decodes_original_text_at_any_dropout_rate(
    model, library, texts, dropout
):
    texts = [*texts, " a ▁literal mark"]
    assert [
        library.decode(ids) for ids in encode(DropoutEncoder(model, dropout), texts)
    ] == texts


def test_dropout_matches_reference_encoder(model, library):
    rng = random.Random(0)
    texts = [
        *(generate_text(rng, 25, lang) for lang in ("en", "de", "fr")),
        "the" * 50,
        "a" * 61,
        "a" * 62,
        "x" + " " * 90,
    ]
    encoder = DropoutEncoder(model, 0.3)
    assert encode(encoder, texts) == [
        reference_encode(library, encoder, text) for text in texts
    ]


def test_merges_are_skipped_at_configured_rate(model):
    (ids,) = encode(DropoutEncoder(model, 0.1), [" ".join("a" * 20_000)])
    assert len(ids) / 20_000 == pytest.approx(1.1, abs=0.01)


def test_edge_case_rows_round_trip(spark, model):
    rows = with_edge_case_rows(
        [generate_text(random.Random(1), 200_000), "ab" * 20_000]
    )
    encoded_df = with_piece_ids(create_dataframe(spark, rows), model).select(
        "doc_id", "ids", "lossless"
    )
    assert_rows_equal(
        with_decoded_text(encoded_df, model).drop("ids"),
        [(doc_id, True, text or "") for doc_id, text in rows],
    )


def test_ids_depend_on_seed_and_document_but_not_on_partitioning(spark, model):
    docs = create_dataframe(
        spark, [(doc_id, generate_text(random.Random(2), 200)) for doc_id in range(6)]
    )

    def collect_piece_ids(df, seed):
        return [
            tuple(row.ids)
            for row in with_piece_ids(df, model, seed=seed).orderBy("doc_id").collect()
        ]

    baseline = collect_piece_ids(docs, seed=1)
    assert baseline == collect_piece_ids(docs.coalesce(1), seed=1)
    assert len({*baseline, *collect_piece_ids(docs, seed=2)}) == 12


def test_decoding_handles_special_and_invalid_ids(spark, model, library):
    id_sequences = [
        [1, *library.encode("hi"), 2],
        [library["<0xFF>"]],
        [],
        None,
        [5, None],
        [10**6],
        [-1],
    ]
    decoded_df = with_decoded_text(
        spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>"), model
    )
    assert [row.text for row in decoded_df.collect()] == [
        "hi",
        "\ufffd",
        "",
        None,
        None,
        None,
        None,
    ]
