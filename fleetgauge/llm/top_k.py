"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

Vectors are hash-partitioned into shards, each with one sorted list per dimension. A query scans each list in the
direction given by the sign of its own component. The scanned entries give lower and upper bounds on every score, and
the scan stops once no vector outside the top k has an upper bound that reaches the k-th lower bound. The per-shard
results are then merged. See Fagin, Lotem and Naor, "Optimal aggregation algorithms", 2001.

Every query block is cogrouped with every shard, so a task holds one block and one shard regardless of table size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from fleetgauge.llm.tasks import prepare_workers
from fleetgauge.workspace import materialize

# Scan depths, as fractions of the list length, at which the stopping condition is checked.
_DEPTH_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 1)
_QUERY_BATCH_SIZE = 64
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` to the integers floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, if a component is null or not finite, or if the vector's
    squared norm is at least 2 ** 63, since its scores could overflow a long.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 8_192,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantise``. Matches with the query's own id are excluded, and ties
    go to the smaller id. Duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors are
    zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(vectors.sparkSession)
    max_vector = F.max("vector").alias("vector")
    queries, vectors = (
        materialize(df.groupBy("vec_id").agg(max_vector)) for df in (queries, vectors)
    )
    num_blocks = math.ceil(queries.count() / block_rows) or 1
    num_shards = math.ceil(vectors.count() / shard_rows) or 1

    query_blocks = queries.withColumn(
        "shard", _explode_bucket_ids(num_shards)
    ).withColumn("block", _hash_bucket_id(num_blocks))
    vector_shards = vectors.withColumn("shard", _hash_bucket_id(num_shards)).withColumn(
        "block", _explode_bucket_ids(num_blocks)
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        vector_shards.groupBy("shard", "block")
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    candidates = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """An index with one descending list per matrix column, scanned sequentially without random access.

    Scores are weighted sums. Weights must be non-negative, and no two rows may have the same score for a query.
    """

    def __init__(self, matrix: np.ndarray):
        self._rows = np.argsort(-matrix.T, axis=1)
        self._values = np.take_along_axis(matrix.T, self._rows, axis=1)

    def best(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unordered top ``k`` row indices and the scan depth reached for each row of ``weights``."""
        num_rows = self._rows.shape[1]
        top_rows = np.empty((len(weights), k), np.int64)
        depths = np.zeros(len(weights), np.int64)
        # An unscanned entry is bounded by its list's minimum and the last value scanned.
        min_values = np.repeat(self._values[:, -1:], num_rows, axis=1)
        scanned = 0
        for depth in sorted(
            {math.ceil(fraction * num_rows) for fraction in _DEPTH_FRACTIONS}
        ):
            if not len(pending := np.flatnonzero(depths == 0)):
                break
            np.put_along_axis(
                min_values,
                self._rows[:, scanned:depth],
                self._values[:, scanned:depth],
                axis=1,
            )
            max_values = np.maximum(min_values, self._values[:, depth - 1 : depth])
            scanned = depth
            for batch in np.array_split(
                pending, math.ceil(len(pending) / _QUERY_BATCH_SIZE)
            ):
                lower_bounds = weights[batch] @ min_values
                upper_bounds = weights[batch] @ max_values
                threshold = np.partition(lower_bounds, -k, axis=1)[:, -k, None]
                is_candidate = upper_bounds >= threshold
                converged = is_candidate.sum(axis=1) == k
                top_rows[batch[converged]] = np.nonzero(is_candidate[converged])[
                    1
                ].reshape(-1, k)
                depths[batch[converged]] = depth
        return top_rows, depths

    def entries(self, row_indices: np.ndarray) -> np.ndarray:
        """Return all values of the given rows, using one additional scan of the lists."""
        unique_rows, inverse = np.unique(row_indices, return_inverse=True)
        column, position = np.nonzero(np.isin(self._rows, unique_rows, kind="table"))
        values = np.empty((len(unique_rows), len(self._rows)), self._values.dtype)
        values[np.searchsorted(unique_rows, self._rows[column, position]), column] = (
            self._values[column, position]
        )
        return values[inverse.reshape(row_indices.shape)]


def _explode_bucket_ids(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _hash_bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    queries, vectors = map(
        partial(_as_matrix, width=width), (block["vector"], shard["vector"])
    )

    # Integer sums are exact in float64 below 2 ** 53. Fall back to Python integers for larger scores.
    num_vectors = len(vectors)
    score_bound = (
        np.abs(queries).astype(np.float64) @ np.abs(vectors).max(axis=0)
    ).max()
    exact_dtype = np.float64 if (score_bound + 1) * num_vectors < 2**53 else object

    # Negative weights use the negated lists. An extra list breaks ties by id, contributing less than one score unit.
    lists = SortedLists(
        np.column_stack([vectors, -vectors, -np.arange(num_vectors)]).astype(
            exact_dtype
        )
    )
    weights = np.column_stack(
        [
            queries.clip(min=0) * num_vectors,
            (-queries).clip(min=0) * num_vectors,
            np.ones(len(queries), int),
        ]
    )
    # Fetch one extra candidate, since the query may match itself.
    top_rows, _ = lists.best(weights.astype(exact_dtype), min(k + 1, num_vectors))
    scores = (
        lists.entries(top_rows)[..., :width].astype(np.int64) * queries[:, None]
    ).sum(axis=2)

    query_ids = np.repeat(block["vec_id"].to_numpy(), top_rows.shape[1])
    match_ids = shard["vec_id"].to_numpy()[top_rows.ravel()]
    return pa.table(
        [query_ids, match_ids, scores.ravel()], schema=_MATCHES_SCHEMA
    ).filter(query_ids != match_ids)


def _as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix
