"""Tests for PII sanitisation against reference regexes and hand-computed disclosure scores. All PII is synthetic."""

import hashlib
import math
import random
import re

import pytest

from fleetgauge.llm import queries, relational
from fleetgauge.llm.entities import EntityKind
from fleetgauge.llm.sanitise import (
    DisclosurePolicy,
    find_disclosing_terms,
    with_sanitised_text,
)
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.corpora import create_dataframe, with_edge_case_rows, write_corpus


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2] + [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]])
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [label for *_, label in sorted(matches)]


def test_entities_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = "a.b @ x.org . . . - + +1 ( ) 😀 é _ %".split()
    fragments += (
        "1 25 255 256 0000000000007 99999999999 4111111111111111 555-7713".split()
    )
    texts = [
        "".join(
            rng.choices(
                [*fragments, " ", " ", "\n", "10.0.0.1", "+1 (017) 555-7713"], k=40
            )
        )
        for _ in range(400)
    ]
    rows = with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+4111 1111 1111 116"]
    )
    result = queries.personal_data_spans(spark, write_corpus(tmp_path, documents=rows))

    def summarise_spans(text):
        spans = find_reference_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in PII_RULES)
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    assert_rows_equal(
        result.drop("spans"),
        [(doc_id, *summarise_spans(text)) for doc_id, text in rows],
    )
    for row in result.where("doc_id BETWEEN 2 AND 399").collect():
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(PII_RULES))
        ] == find_reference_spans(texts[row.doc_id])
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_handles_long_character_runs_and_many_entities(spark):
    multi_entity_text = " ".join(
        f"name{index} u{index}@example.org" for index in range(5_000)
    )
    rows = [
        (0, "a" * 500_000 + " @"),
        (1, "1 " * 200_000),
        (2, "a@b" + ".c" * 100_000),
        (3, multi_entity_text),
    ]
    result = (
        with_sanitised_text(create_dataframe(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.sanitised for row in result] == [
        rows[0][1],
        rows[1][1],
        "[EMAIL]",
        " ".join(["[REMOVED] [EMAIL]"] * 5_000),
    ]


POLICY = DisclosurePolicy(
    kinds=[EntityKind.of_names("illness", ["greyscale"])], window=20
)
CLINICAL_TEXTS = [
    "one Zorbex for Greyscale",
    "two zorbex for greyscale",
    "six zorbex for greyscale at Stoneward",
    "ZORBEX is sold here",
    "Quill sat here for one or two days, greyscale",
    *["one two six for at is sold here days or"] * 94,
]


def test_disclosure_score_is_pmi_divided_by_entity_information_content(spark):
    # Zorbex co-occurs with the illness in 3 of its 4 documents; the illness is in 4 of 99. Quill is outside the window.
    zorbex_score = math.log(0.75 / 0.04) / -math.log(0.04)
    assert_rows_equal(
        find_disclosing_terms(
            create_dataframe(spark, list(enumerate(CLINICAL_TEXTS))), POLICY
        ),
        [("zorbex", zorbex_score), ("stoneward", 1.0)],
    )


@pytest.mark.parametrize("limit", [0, 10**6])
def test_disclosing_terms_are_generalised_or_removed_in_all_documents(
    spark, monkeypatch, as_if_large, limit
):
    monkeypatch.setattr(relational, "FILTER_WORDS", limit + 1)
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    taxonomy_rows = [
        ("Zorbex", "medicine"),
        ("zorbex", "Stoneward"),
        ("stoneward", "hospital"),
        (None, None),
    ]
    taxonomy = spark.createDataFrame(taxonomy_rows, "term string, general string")
    result = (
        with_sanitised_text(
            create_dataframe(spark, list(enumerate(CLINICAL_TEXTS))), POLICY, taxonomy
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in result] == [
        "one medicine for [ILLNESS]",
        "two medicine for [ILLNESS]",
        "six medicine for [ILLNESS] at [REMOVED]",
        "medicine is sold here",
        "Quill sat here for one or two days, [ILLNESS]",
        *CLINICAL_TEXTS[5:],
    ]
    assert [tuple(span)[:3] for span in result[2].spans] == [
        ("generalised", 4, 10),
        ("illness", 15, 24),
        ("removed", 28, 37),
    ]


def test_duplicate_passages_do_not_produce_disclosing_terms(spark):
    texts = ["write to help@example.org"] * 200 + ["write to me", "write to us"]
    assert find_disclosing_terms(
        create_dataframe(spark, list(enumerate(texts)))
    ).isEmpty()
