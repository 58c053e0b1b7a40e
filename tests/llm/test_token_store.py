"""Tests for token store encoding against the tokenizers library, and for its Parquet layout."""

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fleetgauge.llm import queries
from fleetgauge.llm.token_store import (
    StorageLayout,
    TextEncoder,
    read_token_range,
    read_tokens,
    write_tokens,
)
from fleetgauge.llm.vocabularies import WORD_TOKENIZER_FILE, resolve_vocabulary_file
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.corpora import (
    create_dataframe,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    write_corpus,
)

FRAGMENTS = [
    "It's",
    "'",
    "s",
    "e",
    "\u0301",
    "ΟΣ",
    "İ",
    "<|endoftext|>",
    "<|",
    "12",
    "^",
    ".",
    ",",
    "梦",
    *" \n\x0b\x1c\u00a0\u2003",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_file(WORD_TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        resolve_vocabulary_file(WORD_TOKENIZER_FILE), end_id=2, by_word=True
    )


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    file = resolve_vocabulary_file("byte_bpe_50k.json")
    texts = ["Two  words\n", ""]
    assert TextEncoder(file, 2)(pa.array(texts)).to_pylist() == [
        encode_with_eos(Tokenizer.from_file(str(file)), t) for t in texts
    ]
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(file, 2, by_word=True)


def test_stored_token_ids_match_tokenizer_output(
    spark, tmp_path, as_if_large, tokenizer
):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randint(1, 80), "fr") for _ in range(100)),
            generate_text(rng, 100_000),
        ]
    )
    rng.shuffle(rows)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded_docs = [encode_with_eos(tokenizer, text) for _, text in sorted_rows]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            sorted_rows, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
    assert_rows_equal(
        queries.stored_token_ids(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_range_reads_and_pushdown(
    spark, tmp_path, tokenizer, encoder, encoding, stored_as
):
    rng = random.Random(1)
    rows = [(doc_id, generate_text(rng, 100)) for doc_id in range(600)]
    path = str(tmp_path / "store")
    layout = StorageLayout(
        encoding, row_group_bytes=20_000, page_bytes=2_000, page_rows=10
    )
    write_tokens(
        with_conflicting_columns(create_dataframe(spark, rows)),
        path,
        encoder,
        layout,
        shards=3,
    )

    files = [
        pq.ParquetFile(file)
        for file in sorted((tmp_path / "store/tokens").glob("*.parquet"))
    ]
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    assert [
        i for file in files for i in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(600))
    doc_id_chunk, ids_chunk = (
        files[0].metadata.row_group(0).column(index) for index in (1, 4)
    )
    assert (
        stored_as in ids_chunk.encodings
        and ids_chunk.has_offset_index
        and doc_id_chunk.has_column_index
    )

    all_tokens = [
        token for _, text in rows for token in encode_with_eos(tokenizer, text)
    ]
    end = len(all_tokens)
    for start, stop in [
        (-5, 3),
        (1_000, 1_001),
        (20_000, end - 20_000),
        (end - 2, 10**9),
        (10**8, 10**9),
        (9, 9),
    ]:
        range_rows = (
            read_token_range(spark, path, start, stop).orderBy("start").collect()
        )
        assert [token for row in range_rows for token in row.ids] == all_tokens[
            max(start, 0) : stop
        ]

    plan = get_executed_plan(read_tokens(spark, path).filter("doc_id = 7").drop("ids"))
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan.replace(str(tmp_path), "")
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(create_dataframe(spark, rows), path, encoder)
