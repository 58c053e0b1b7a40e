"""Tests for the pipeline on injected bad records, and for operator handling of empty tables and extra columns."""

import base64
import random

import pytest

import corpus_pipeline
from fleetgauge.catalog import discover_reports
from fleetgauge.llm import queries
from fleetgauge.llm.decontaminate import drop_contaminated
from fleetgauge.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from fleetgauge.llm.lattice import UnigramModel, with_lattice_score
from fleetgauge.llm.merge_dropout import PieceModel, with_decoded_text, with_piece_ids
from fleetgauge.llm.near_duplicates import drop_near_duplicates
from fleetgauge.llm.sanitise import with_sanitised_text
from fleetgauge.llm.secret_scan import redact_secrets, with_secrets
from fleetgauge.llm.vocabularies import PIECE_MODEL_FILE, resolve_vocabulary_file
from fleetgauge.llm.word_counts import add_one_scores, count_words
from fleetgauge.workspace import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    apply_random_edits,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

QUERIES = {
    name: query
    for name, query in discover_reports(queries).items()
    if query is not queries.corpus_table
}
OPERATORS = {
    "lattice": lambda docs: with_lattice_score(docs, UnigramModel.from_scores({})),
    "add one": lambda docs: add_one_scores(docs, count_words(docs)),
    "language": lambda docs: with_language(docs, fit_language_model(docs)),
    "language filter": lambda docs: filter_by_language_score(
        docs, fit_language_model(docs)
    ),
    "sanitise": with_sanitised_text,
    "deduplicate": drop_near_duplicates,
    "decontaminate": lambda docs: drop_contaminated(
        docs, docs.filter("doc_id = 2").withColumnRenamed("doc_id", "item_id")
    ),
    "secrets": with_secrets,
    "redact": redact_secrets,
    "pieces": lambda docs: with_piece_ids(
        docs, PieceModel(resolve_vocabulary_file(PIECE_MODEL_FILE))
    ),
}


def test_each_stage_handles_bad_records_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [
        (generate_text(rng, 120, lang), lang) for lang in ["en", "de", "fr"] * 5
    ]
    benchmark_text = generate_text(rng, 30)
    prefix_text = generate_text(rng, 80)
    # A fake credential, both in plain text and Base64-encoded.
    secrets = f"token=MadeUp99 and {base64.b64encode(b'token=MadeUp').decode()}"
    bad_docs = {
        20: "1 2 3",
        21: None,
        30: clean_docs[0][0],
        31: apply_random_edits(rng, clean_docs[3][0], 2),
        40: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    texts = [
        *((i, *row) for i, row in enumerate(clean_docs)),
        *((i, text, "en") for i, text in bad_docs.items()),
    ]
    rows = [
        (i, text, lang, "web", len(text or ""))
        for i, text, lang in [*texts, (50, f"{prefix_text} {secrets}", None)]
    ]
    folder = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs = queries.corpus_table(spark, folder, "documents")
    remaining_ids, expected_dtypes = {row[0] for row in rows}, docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {30, 31}, {40}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, folder)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert_rows_equal(
            docs.filter("n_chars = length(text)").select("doc_id"),
            [(doc_id,) for doc_id in remaining_ids],
        )

    decoded_df = with_decoded_text(
        corpus_pipeline.run(spark, folder),
        PieceModel(resolve_vocabulary_file(PIECE_MODEL_FILE)),
    )
    expected = [
        *((i, text) for i, (text, _) in enumerate(clean_docs)),
        (50, f"{prefix_text} [SECRET] and [SECRET]"),
    ]
    assert_rows_equal(decoded_df.filter("lossless").select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=[*QUERIES, "pipeline"]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_all_null_row(spark, tmp_path, name):
    folder = write_corpus(
        tmp_path, documents=[()], benchmark=[()], pages=[()], embeddings=[()]
    )
    assert len(QUERIES[name](spark, folder).collect()) == (name != "nearest_embeddings")


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    # The email address and token are fake.
    docs = create_dataframe(
        spark,
        [
            (0, "ask Quill at q@example.org", "en"),
            (1, "ask Quill at q@example.org"),
            (2, "token=MadeUp"),
        ],
    )
    wide_df = with_conflicting_columns(docs)
    baseline = OPERATORS[name](docs)
    result = OPERATORS[name](wide_df)
    extra_columns = {
        column: column for column in wide_df.columns if column not in docs.columns
    }
    assert sorted(result.columns) == sorted({*extra_columns, *baseline.columns})
    assert [row.asDict() for row in result.orderBy("doc_id").collect()] == [
        extra_columns | row.asDict() for row in baseline.orderBy("doc_id").collect()
    ]
