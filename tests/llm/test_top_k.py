"""Tests for top-k inner product search against a brute-force reference."""

import math
from operator import mul

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.top_k import SortedLists, quantise, top_inner_products
from tests.compare import assert_rows_equal
from tests.llm.corpora import create_dataframe, with_conflicting_columns, write_corpus


def brute_force_top_k(rows, is_query, k):
    valid_rows = [
        (i, v)
        for i, v in rows
        if None not in (i, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = dict(
        sorted(
            (i, [math.floor(256 * float(np.float32(x))) for x in v])
            for i, v in valid_rows
        )
    )
    for query_id in filter(is_query, vectors):
        scores = sorted(
            (-sum(map(mul, vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        )


def test_query_matches_brute_force(spark, tmp_path):
    rows = list(
        enumerate(np.random.default_rng(0).normal(0, 0.2, (600, 16)).tolist(), -100)
    )
    rows += [
        (550, None),
        (600, [math.nan] * 16),
        (601, [math.inf] * 16),
        (602, [1.0, None]),
        (650, [0.0] * 16),
    ]
    result = queries.nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(result, brute_force_top_k(rows, lambda i: i % 50 == 0, 5))


@pytest.mark.parametrize("magnitude", [1 / 256, 1e6])
def test_handles_ties_duplicates_and_edge_case_vectors_across_shards(spark, magnitude):
    rows = list(
        enumerate(
            (np.random.default_rng(1).integers(-1, 2, (90, 4)) * magnitude).tolist()
        )
    )
    rows += [(100 + i, rows[0][1]) for i in range(45)]
    rows += [
        rows[5],
        (6, [magnitude] * 4),
        (None, [magnitude] * 4),
        (200, []),
        (201, [magnitude]),
        (202, [magnitude] * 6),
    ]
    vectors = quantise(
        with_conflicting_columns(create_dataframe(spark, rows, "embeddings"))
    )
    assert_rows_equal(
        top_inner_products(vectors, vectors, 3, shard_rows=20, block_rows=50),
        brute_force_top_k(rows, lambda _: True, 3),
    )


def test_handles_fewer_than_k_vectors_and_skips_overflowing_vectors(spark):
    vectors = quantise(
        create_dataframe(spark, [(0, [1.0]), (1, [-1.0]), (2, [1e30])], "embeddings")
    )
    assert_rows_equal(
        top_inner_products(vectors, vectors, 5),
        [(0, 1, 1, -65_536), (1, 1, 0, -65_536)],
    )


def test_scan_stops_early_when_no_unseen_vector_can_enter_top_k():
    matrix = np.random.default_rng(2).random((6_400, 8))
    matrix[[7, 70, 700]] += 5
    sorted_lists = SortedLists(matrix)
    top_indices, depths = sorted_lists.best(np.ones((1, 8)), 3)
    assert top_indices.tolist() == [[7, 70, 700]] and depths.tolist() == [100]
    assert (sorted_lists.entries(top_indices)[0] == matrix[[7, 70, 700]]).all()
