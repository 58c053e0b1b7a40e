"""Store token ids as Parquet list columns, laid out for efficient partial reads.

A store has two tables. ``tokens`` holds the documents in ascending ``doc_id`` order, one file per shard, along with
each document's offset in its shard. ``shards`` holds each shard's start offset in the global token stream; it is
written last, so a store without it is incomplete. Row groups and pages are small and indexed, so a filter on
``doc_id`` or on a token range skips unrelated data, and a read without ``ids`` scans only the metadata columns.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import (
    WordCache,
    split_into_blocks,
    to_byte_array,
    to_list_array,
    lengths_to_offsets,
    split_words,
)
from fleetgauge.llm.relational import maybe_broadcast, clean_text
from fleetgauge.llm.tasks import prepare_workers

_TOKENS_SCHEMA = (
    "shard int, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
_BYTES_PER_CALL = 2_000
_SEPARATOR = "^"
_IS_PUNCTUATION = np.array([byte in b".,;:!?" for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings. Use ``dictionary`` encoding for natural text and ``delta`` for mostly ascending ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; choose dictionary or delta"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Rows are whole documents, so check sizes more often than the default of every 100 to 10,000 rows.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "32",
        }


class TextEncoder:
    """Encode texts using a Hugging Face ``tokenizers`` file, appending ``end_id`` to each document.

    Set ``by_word`` only if the tokenizer drops whitespace and uses no context across whitespace or between a letter
    and the punctuation after it. Each distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(
        self, tokenizer_file: str | os.PathLike, end_id: int, by_word: bool = False
    ):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word
        if by_word and not _supports_per_word_encoding(
            Tokenizer.from_str(self._definition)
        ):
            raise ValueError(
                f"{tokenizer_file} looks beyond single words, so it cannot be applied word by word"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            words, word_offsets = split_words(_separate_punctuation(texts))
            encoded = self._memo(words)
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()[word_offsets]
        else:
            rows = [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
            ids = np.fromiter(chain.from_iterable(rows), np.int32)
            offsets = lengths_to_offsets([len(row) for row in rows])
        return to_list_array(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator_ids(self) -> list[int]:
        return _encode_text(self._tokenizer, _SEPARATOR)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, max_bytes=32 << 20)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        blocks = split_into_blocks(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL)
        ids = np.concatenate(
            [self._encode_together(word_list[block]) for block in blocks]
        )
        ends = np.flatnonzero(ids < 0)
        return to_list_array(ids[ids >= 0], np.append(0, ends - np.arange(len(ends))))

    def _encode_together(self, words: list[str]) -> np.ndarray:
        """Return each word's ids followed by -1. Words are joined with a rare separator to amortise call overhead."""
        ids = _encode_text(self._tokenizer, f" {_SEPARATOR} ".join([*words, ""]))
        if len(self._separator_ids) == 1 and ids.count(self._separator_ids[0]) == len(
            words
        ):
            id_array = np.array(ids, np.int32)
            return np.where(id_array == self._separator_ids[0], -1, id_array)
        return np.array(
            [
                token
                for word in words
                for token in (*_encode_text(self._tokenizer, word), -1)
            ],
            np.int32,
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> None:
    """Encode each text in full and write a new token store to ``path``. Fail if a store already exists there.

    A null or empty text is stored as just the end id. No rows are dropped: null ``doc_id`` values sort first, and rows
    with the same ``doc_id`` are ordered by text. Empty input produces an empty store. If ``shards`` is not set, the
    session's shuffle settings determine the number of files; token positions never depend on the shard count.
    """
    spark = docs.sparkSession
    options = layout.options()
    prepare_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids = broadcast_encoder.value(batch["text"])
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            columns = [
                batch["shard"],
                batch["doc_id"],
                offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(
                columns, names=["shard", "doc_id", "offset", "n_tokens", "ids"]
            )

    texts = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
    partitioned = (
        texts.repartitionByRange(shards, "doc_id")
        if shards
        else texts.repartitionByRange("doc_id")
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", spark_partition_id()
    )
    ordered.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(**options).parquet(
        f"{path}/tokens"
    )

    # The unpartitioned window is safe because there is only one row per file.
    sizes = (
        _read_token_table(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    sizes.select("shard", start.alias("shard_start"), "shard_tokens").write.parquet(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``."""
    return _with_global_offsets(
        _read_token_table(spark, path), _read_shard_table(spark, path)
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_tokens``, but sliced to global offsets ``[start, stop)``. Pages outside the range are skipped."""
    shard_start = col("shard_start")
    shards = _read_shard_table(spark, path).filter(
        (shard_start < stop) & (shard_start + col("shard_tokens") > start)
    )
    first, last = shards.agg(
        F.min(struct("shard", "shard_start")), F.max(struct("shard", "shard_start"))
    ).first()
    if first is None or start >= stop:
        return read_tokens(spark, path).limit(0)

    tokens = _read_token_table(spark, path)
    shard = col("shard")
    offset = col("offset")
    leading_docs = tokens.filter(
        (shard == first.shard) & (offset <= max(start - first.shard_start, 0))
    )
    start_filter = (shard > first.shard) | (shard == first.shard) & (
        offset >= leading_docs.agg(F.max(offset)).first()[0]
    )
    stop_filter = (shard < last.shard) | (shard == last.shard) & (
        offset < stop - last.shard_start
    )

    slice_start = greatest("start", lit(start))
    count = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), count.cast("int")
    )
    overlapping_docs = _with_global_offsets(
        tokens.filter(start_filter & stop_filter), shards
    )
    return overlapping_docs.select(
        "doc_id", slice_start.alias("start"), count.alias("n_tokens"), ids.alias("ids")
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of a list of ids, each encoded as a little-endian unsigned 32-bit integer."""

    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_numpy().tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(checksum, "bigint")(ids)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following punctuation mark, so each word has one cache key."""
    data, offsets = to_byte_array(texts)
    punct_indices = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
    splits = punct_indices[_IS_LETTER.take(data[punct_indices - 1])]
    buffers = [
        (offsets + np.searchsorted(splits, offsets)).astype(np.int32),
        np.insert(data, splits, ord(" ")),
    ]
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    probe = " Two  words,\tthen\r\nmore. a.b, c;d e:f g!? "
    words = split_words(_separate_punctuation(pa.array([probe])))[0].to_pylist()
    return _encode_text(tokenizer, probe) == [
        token for word in words for token in _encode_text(tokenizer, word)
    ]


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shard_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = col("shard_start") + col("offset")
    return tokens.join(maybe_broadcast(shards), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )
