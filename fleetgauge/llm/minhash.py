"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021).

Standard MinHash needs one permutation per signature value. C-MinHash uses only two: the first randomises a set over
the 32-bit integers, and value k is the set's minimum under the second, circularly shifted by k positions.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    mix64,
    to_struct_array,
)
from fleetgauge.llm.word_counts import split_lowercase_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VALUES_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * band_rows`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share no LSH band.

        With the defaults, this false negative rate is about 2e-6 at 0.75 and 5e-9 at 0.8.
        """
        return (1 - similarity**self.band_rows) ** self.bands

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words, offsets = split_lowercase_words(texts)
        encoded = words.cast(pa.binary()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

        counts = np.diff(offsets)
        width = self.shingle_words
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
        offsets = lengths_to_offsets(counts + padding)
        window_hashes = np.zeros(len(hashes), np.uint64)
        for shift in range(width):
            window_hashes = window_hashes * _MULTIPLIER + np.roll(hashes, -shift)
        in_bounds = (
            np.arange(len(hashes)) + width <= offsets[1:][offsets_to_group_ids(offsets)]
        )
        values = mix64(window_hashes[in_bounds])
        offsets = lengths_to_offsets(in_bounds)[offsets]

        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = values != np.roll(values, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            values[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def signatures(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash signature matrix, with one column per set."""
        n_hashes = self.bands * self.band_rows
        min_hashes = np.full(
            (n_hashes, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
        )
        permuted = self.scatter(values.astype(np.uint32))
        set_ids = offsets_to_group_ids(offsets)
        for block_start in range(0, len(values), _VALUES_PER_BLOCK):
            block = slice(block_start, block_start + _VALUES_PER_BLOCK)
            set_starts = np.flatnonzero(np.diff(set_ids[block], prepend=-1))
            shifted = (
                self.order(permuted[block] - np.uint32(shift))
                for shift in range(n_hashes)
            )
            minima = [np.minimum.reduceat(ranks, set_starts) for ranks in shifted]
            block_set_ids = set_ids[block][set_starts]
            min_hashes[:, block_set_ids] = np.minimum(
                min_hashes[:, block_set_ids], minima
            )
        return min_hashes

    def scatter(self, values: np.ndarray) -> np.ndarray:
        """Apply the first, seeded C-MinHash permutation."""
        return _permute(
            values ^ np.uint32(self.seed & 0xFFFFFFFF), 0x85EBCA6B, 0xC2B2AE35
        )

    def order(self, values: np.ndarray) -> np.ndarray:
        """Apply the second C-MinHash permutation."""
        return _permute(values, 0x7FEB352D, 0x846CA68B)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``size``, ``checksum`` and per-band LSH ``buckets`` of each text's shingle set."""
        values, offsets = self.shingles(texts)
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None] * _MULTIPLIER
        for row in self.signatures(values, offsets).reshape(
            self.band_rows, self.bands, len(texts)
        ):
            buckets = mix64(buckets + row)
        return to_struct_array(
            size=np.diff(offsets),
            checksum=np.diff(lengths_to_offsets(values.view(np.int64))[offsets]),
            buckets=to_list_array(
                buckets.T.ravel().view(np.int64), np.arange(len(texts) + 1) * self.bands
            ),
        )

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        values, offsets = self.shingles(texts)
        return to_list_array(values.view(np.int64), offsets)

    def similarities(self, texts: pa.Array, other_texts: pa.Array) -> pa.StructArray:
        """Return the ``intersection`` and ``union`` sizes of the full shingle sets for each pair of texts."""
        encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
        values, offsets = self.shingles(encoded.dictionary)
        sets = np.split(values, offsets[1:-1])
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        overlap = np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in pairs.T
            ],
            np.int64,
        )
        return to_struct_array(
            intersection=overlap, union=np.diff(offsets)[pairs].sum(axis=0) - overlap
        )


def _permute(values: np.ndarray, first_factor: int, second_factor: int) -> np.ndarray:
    """Permute the 32-bit integers. This is a bijection because odd multipliers and xorshift are both invertible."""
    values = values * np.uint32(first_factor)
    values ^= values >> np.uint32(15)
    values *= np.uint32(second_factor)
    return values
