"""Helpers for text batches stored as flat arrays, where group ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each group as float64, or 0 for an empty group."""
    return np.bincount(offsets_to_group_ids(offsets), values, len(offsets) - 1).astype(
        np.float64
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_into_blocks(sizes: np.ndarray, block_size: int) -> list[slice]:
    """Split items into contiguous slices whose sizes sum to about ``block_size``. Empty input gives one empty slice."""
    offsets = lengths_to_offsets(sizes)
    num_blocks = max(1, round(offsets[-1] / block_size))
    boundaries = (
        np.flatnonzero(np.diff(offsets[:-1] * num_blocks // (offsets[-1] + 1))) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values if is_word.all() else tokens.values.filter(is_word)
    return words, lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]


def to_byte_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, with per-value offsets."""
    joined = pc.binary_join(
        to_list_array(values.cast(pa.binary()), np.array([0, len(values)])), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, with per-text offsets."""
    utf32_bytes = str(to_byte_array(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordCache:
    """Caches ``compute`` results per word, evicting the least frequently used entries to stay within ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None
        self._uses = np.empty(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        slots = np.full(len(encoded.dictionary), -1)
        if self._known is not None:
            # Build the hash table from the batch and probe it with the cached words, so it fits in the CPU cache.
            batch_indices = (
                pc.index_in(self._known["word"], distinct_words)
                .fill_null(-1)
                .to_numpy()
            )
            hits = np.flatnonzero(batch_indices >= 0)
            slots[batch_indices[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._uses) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_entries = pa.record_batch(
            {"word": new_words, "answer": self._compute(new_words)}
        )
        self._known = (
            new_entries
            if self._known is None
            else pa.concat_batches([self._known, new_entries])
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[slots] += 1

        results = self._known["answer"].take(slots).take(encoded.indices)
        while self._known.nbytes > self._max_bytes and len(self._uses):
            most_used = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
            )
            self._known, self._uses = self._known.take(most_used), self._uses[most_used]
        return results
