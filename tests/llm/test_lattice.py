"""Tests for lattice and add-one smoothed scores against brute-force reference implementations."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.lattice import UnigramModel, fit_scores, with_lattice_score
from fleetgauge.llm.vocabularies import PIECE_MODEL_FILE, resolve_vocabulary_file
from fleetgauge.llm.word_counts import add_one_scores, count_words
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_dataframe,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

MODEL = UnigramModel.from_scores(
    {
        " ": -1,
        "a": -1,
        "b": -2,
        " a": -2,
        "ab": -1.5,
        "aba": -3,
        " ab": -2,
        "é": -4,
        "AB": 0,
    }
)


def split_words(text):
    return re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())


def enumerate_segmentations(model, data):
    """Yield every segmentation of the bytes into vocabulary pieces, with its probability."""
    if not data:
        yield [], 1.0
    for piece, score in zip(model.pieces, model.scores):
        if data.startswith(piece):
            for rest, probability in enumerate_segmentations(model, data[len(piece) :]):
                yield [piece, *rest], math.exp(score) * probability


def reference_marginal_score(model, text):
    marginals = (
        sum(
            probability
            for _, probability in enumerate_segmentations(model, b" " + word)
        )
        for word in split_words(text)
    )
    return sum(map(math.log10, marginals)) + model.end_score / math.log(10)


def reference_add_one_score(training_texts, text):
    counts = Counter(
        token
        for training_text in training_texts
        for token in [*split_words(training_text), None]
    )
    tokens = [*split_words(text), None]
    score = sum(
        math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), counts.total(), score


def test_score_sums_over_all_segmentations(spark):
    rows = with_edge_case_rows(["abab ABA\tb", "a" * 9, "éab zab"])
    scored_df = with_lattice_score(create_dataframe(spark, rows), MODEL).select(
        "doc_id", "score"
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, reference_marginal_score(MODEL, text)) for doc_id, text in rows],
    )


def test_very_long_words_and_texts_do_not_underflow(spark):
    rows = [(0, "z" * 70_000), (1, "abab " * 200_000)]
    word_score = reference_marginal_score(MODEL, "abab") - reference_marginal_score(
        MODEL, ""
    )
    end_score = reference_marginal_score(MODEL, "")
    letter_score = reference_marginal_score(MODEL, "zz") - reference_marginal_score(
        MODEL, "z"
    )
    expected = [
        (0, reference_marginal_score(MODEL, "z") + 69_999 * letter_score),
        (1, 200_000 * word_score + end_score),
    ]
    assert_rows_equal(
        with_lattice_score(create_dataframe(spark, rows), MODEL).select(
            "doc_id", "score"
        ),
        expected,
    )


def test_single_em_iteration_matches_expected_piece_counts(spark):
    texts = ["abab aba b", "abab", None]
    piece_counts = Counter()
    for word in (word for text in texts for word in split_words(text)):
        segmentations = list(enumerate_segmentations(MODEL, b" " + word))
        for pieces, probability in segmentations:
            for piece in pieces:
                piece_counts[piece] += probability / sum(p for _, p in segmentations)
    expected = (
        np.array([*(piece_counts[piece] for piece in MODEL.pieces), len(texts)]) + 0.1
    )
    fitted_model = fit_scores(
        MODEL,
        count_words(create_dataframe(spark, list(enumerate(texts)))),
        iterations=1,
    )
    assert np.exp([*fitted_model.scores, fitted_model.end_score]) == pytest.approx(
        expected / expected.sum()
    )


def test_fitting_increases_likelihood_of_unseen_text(spark):
    rng = random.Random(0)
    initial_model = UnigramModel.from_sentencepiece(
        resolve_vocabulary_file(PIECE_MODEL_FILE)
    )
    fitted_model = fit_scores(
        initial_model,
        count_words(create_dataframe(spark, [(0, generate_text(rng, 20_000, "de"))])),
    )
    held_out_df = create_dataframe(spark, [(1, generate_text(rng, 500, "de"))])
    initial_score, fitted_score = (
        with_lattice_score(held_out_df, model).first().score
        for model in (initial_model, fitted_model)
    )
    assert (
        fitted_model.pieces == initial_model.pieces
        and 0.8 * initial_score < fitted_score < 0
    )


@pytest.mark.parametrize("common_words", [1, 100, 10**6])
def test_add_one_scores_are_independent_of_broadcast_vocabulary_size(
    spark, common_words
):
    rng = random.Random(1)
    training_texts = [generate_text(rng, 200) for _ in range(5)] + ["x" * 100, None]
    rows = with_edge_case_rows([*training_texts, generate_text(rng, 300)])
    counts = count_words(create_dataframe(spark, list(enumerate(training_texts))))
    scored_df = add_one_scores(
        create_dataframe(spark, rows).select("doc_id", "text"), counts, common_words
    )
    assert_rows_equal(
        scored_df,
        [
            (
                doc_id,
                *reference_add_one_score(training_texts, text)[:2],
                reference_add_one_score(training_texts, text)[3],
            )
            for doc_id, text in rows
        ],
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rng = random.Random(2)
    rows = with_edge_case_rows(generate_text(rng, 40).title() for _ in range(40))
    is_held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    }
    training_texts = [text for doc_id, text in rows if not is_held_out[doc_id]]
    result = queries.document_likelihoods(
        spark, write_corpus(tmp_path, documents=rows)
    ).toArrow()
    assert_rows_equal(
        result.drop_columns("score"),
        [
            (i, is_held_out[i], *reference_add_one_score(training_texts, text))
            for i, text in rows
        ],
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())
