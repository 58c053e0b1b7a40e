"""Tests for language identification: held-out accuracy, spans, and Viterbi decoding against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from fleetgauge.llm import queries
from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.language import (
    viterbi_decode,
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    create_dataframe,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)


def generate_labelled_rows():
    rng = random.Random(0)
    return [
        (index, generate_text(rng, 150, lang), lang)
        for index, lang in enumerate([*SYLLABLES] * 15)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_dataframe(
            spark,
            [
                *generate_labelled_rows(),
                (90, None, "xx"),
                (91, "123", "yy"),
                (92, "unlabelled", None),
            ],
        )
    )


def identify_languages(spark, model, *texts):
    return (
        with_language(create_dataframe(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 80))
    scores = rng.integers(-6, 1, (offsets[-1], 3)).astype(np.float32)
    labels = viterbi_decode(scores, offsets, penalty=3)

    def score_path(emissions, path):
        return sum(row[label] for row, label in zip(emissions, path)) - 3 * sum(
            a != b for a, b in pairwise(path)
        )

    for start, end in pairwise(offsets):
        emissions = scores[start:end]
        assert score_path(emissions, labels[start:end]) == max(
            score_path(emissions, path)
            for path in product(range(3), repeat=len(emissions))
        )


def test_spans_split_at_language_boundaries(spark, model):
    rng = random.Random(1)
    segments = [
        ("en", generate_text(rng, 30)),
        ("de", generate_text(rng, 60, "de").upper()),
        ("ru", generate_text(rng, 1, "ru")),
        ("fr", generate_text(rng, 20, "fr")),
    ]
    text = "😀 1. " + ", ".join(segment for _, segment in segments) + "!"
    (row,) = identify_languages(spark, model, text)
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert row.lang_pred == "de"
    assert row.lang_score == pytest.approx(
        sum(map(str.isalpha, segments[1][1])) / sum(map(str.isalpha, text))
    )


def test_single_short_foreign_word_does_not_switch_language(spark, model):
    rng = random.Random(2)
    isolated, in_context = identify_languages(
        spark, model, "ein", f"{generate_text(rng, 20)} ein {generate_text(rng, 20)}"
    )
    assert isolated.lang_pred == "de" and [
        span.lang for span in in_context.lang_spans
    ] == ["en"]


def test_script_restricts_candidate_languages(spark, model):
    unseen_cyrillic, mixed_script, unknown_script = identify_languages(
        spark, model, "юз", "thingко", "梦"
    )
    assert (unseen_cyrillic.lang_pred, unseen_cyrillic.lang_score) == ("ru", 1.0)
    assert list(map(tuple, mixed_script.lang_spans)) == [(0, 5, "en"), (5, 7, "ru")]
    assert unknown_script.lang_pred in SYLLABLES and unknown_script.lang_score == 0


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = with_edge_case_rows(
        ["\u0301 !?", generate_text(random.Random(3), 150_000, "fr")]
    )
    predictions = with_language(create_dataframe(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (not row.lang_spans)
        )
        assert 0 <= row.lang_score <= (row.lang_pred != "und")


def test_filter_drops_texts_without_letters_or_dominant_language(spark, model):
    rng = random.Random(4)
    docs = create_dataframe(
        spark,
        [
            (0, generate_text(rng, 5)),
            (1, "1 2 3"),
            (2, " ".join(generate_text(rng, 50, lang) for lang in SYLLABLES)),
            (3, None),
        ],
    )
    assert_rows_equal(filter_by_language_score(docs, model).select("doc_id"), [(0,)])
    assert_rows_equal(
        filter_by_language_score(docs, fit_language_model(docs)).select("doc_id"),
        [(0,), (2,)],
    )


def test_filter_keeps_text_with_long_foreign_quotation(spark, model):
    rng = random.Random(5)
    text = " ".join(
        generate_text(rng, 200, lang)[:length]
        for lang, length in [("fr", 300), ("en", 420), ("fr", 300)]
    )
    assert_rows_equal(
        filter_by_language_score(create_dataframe(spark, [(0, text)]), model).select(
            "doc_id"
        ),
        [(0,)],
    )


def test_training_sample_is_independent_of_partitioning(spark):
    docs = create_dataframe(spark, generate_labelled_rows())
    sampled_model = fit_language_model(docs, 5)
    repartitioned_model = fit_language_model(docs.repartition(5), 5)
    full_model = fit_language_model(docs)
    assert (sampled_model.gram_scores == repartitioned_model.gram_scores).all() and (
        sampled_model.gram_scores != full_model.gram_scores
    ).any()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = write_corpus(tmp_path, documents=generate_labelled_rows())
    baseline = queries.document_languages(spark, folder).collect()
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    write_corpus(
        tmp_path,
        documents=[
            (i, text, "zz" if i in held_out_ids else lang)
            for i, text, lang in generate_labelled_rows()
        ],
    )
    assert held_out_ids
    assert_rows_equal(queries.document_languages(spark, folder), baseline)


def test_held_out_accuracy_on_sample_corpus(spark, sample_fleet):
    predictions_df = queries.document_languages(spark, sample_fleet).filter(
        "held_out AND lang_pred != 'und'"
    )
    labelled_df = predictions_df.join(
        queries.corpus_table(spark, sample_fleet, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
