"""SentencePiece BPE with seeded merge dropout (Provilkov, Emelianenko and Voita, "BPE-Dropout", 2020).

Candidate merges of adjacent symbols are held in a priority queue, highest score first with ties broken left to right.
Each popped candidate is either applied or skipped based on a hash of the document key, position and piece. The
segmentation therefore varies with the seed, but is deterministic across partitionings and task retries.

Text is not normalised and out-of-vocabulary characters fall back to byte pieces, so decoding is lossless.
"""

import heapq
from functools import cached_property
from itertools import pairwise
from os import PathLike

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm.arrays import (
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    mix64,
    to_struct_array,
)
from fleetgauge.llm.relational import clean_text, with_struct_fields
from fleetgauge.llm.tasks import prepare_workers, make_text_udf
from fleetgauge.llm.vocabularies import SPACE_MARK

# Runs up to these lengths are batched into matrices for vectorised merging. Longer runs each use a heap.
_WIDTHS = (4, 8, 16, 62)
_SLOT_BITS = 6
_NO_CANDIDATE = 1 << 30
_BLOCK_BYTES = 512 << 10


class PieceModel:
    """Vocabulary and merge rules of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str | PathLike):
        model = SentencePieceProcessor(model_file=str(model_file))
        self.size = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in regular_ids
        }
        self._characters = {
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        }
        piece_bytes = {piece: text.encode() for text, piece in vocab.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size)]
        )

        merges = {
            self._pair(vocab[text[:split]], vocab[text[split:]]): piece
            for text, piece in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        # Character pairs that occur only inside longer pieces do not merge directly, but must stay in the same run.
        bigrams = {
            (vocab.get(left), vocab.get(right))
            for text in vocab
            for left, right in pairwise(text)
        }
        self._merges = {
            self._pair(*pair): self.size for pair in bigrams if None not in pair
        } | merges
        ranks = np.unique(
            [-model.get_score(piece) for piece in range(self.size)], return_inverse=True
        )[1]
        self.priorities = np.append(ranks << _SLOT_BITS, _NO_CANDIDATE).astype(np.int32)

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to piece IDs. Here and in the merge lookups, ``size`` is the sentinel for no piece."""
        return self._character_table[code_points]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece ID for each pair of pieces, or -1 if no piece contains the pair."""
        pairs, pieces = self._merge_table
        return pieces[pairs.get_indexer(self._pair(left.astype(np.int64), right))]

    def merged_pair(self, left: int, right: int) -> int:
        return self._merges.get(self._pair(left, right), self.size)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to bytes, stripping the leading space added during encoding."""
        values = ids.values.fill_null(-1).to_numpy()
        pieces = self._spellings.take(
            pa.array(values, mask=(values < 0) | (values >= self.size))
        )
        decoded = pc.binary_join(to_list_array(pieces, ids.offsets.to_numpy()), b"")
        text = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(ids.is_valid(), text, None)

    def _pair(self, left, right):
        return left * (self.size + 1) + right

    @cached_property
    def _character_table(self) -> np.ndarray:
        table = np.full(0x110000, self.size, np.int32)
        table[list(self._characters)] = list(self._characters.values())
        return table

    @cached_property
    def _merge_table(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self._merges), np.int64), np.array(
            [*self._merges.values(), -1], np.int32
        )


def with_piece_ids(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``lossless``, which indicates whether the IDs decode to the original text.

    Each candidate merge is skipped with probability ``dropout``: 0 matches SentencePiece's segmentation and 1 yields
    single characters. Unlike SentencePiece, this encodes a literal U+2581 as bytes so it does not decode to a space.
    Null and empty texts produce no IDs. Sampling depends on ``seed`` and the nullable ``doc_id``, so the same text is
    segmented differently under different document IDs, while duplicate rows are segmented identically.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    return_type = "struct<ids: array<int>, n_tokens: bigint, lossless: boolean>"
    encode_udf = make_text_udf(
        docs.sparkSession, DropoutEncoder(model, dropout), return_type, _BLOCK_BYTES
    )
    return with_struct_fields(
        docs, encode_udf(clean_text(), xxhash64(lit(seed).cast("long"), "doc_id"))
    )


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, decoded from ``ids``.

    Control pieces decode to empty strings and invalid UTF-8 sequences become U+FFFD. The result is null if the list
    is null or contains a null or out-of-vocabulary ID.
    """
    prepare_workers(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(ids)

    return df.withColumn(
        "text", make_valid_utf8(arrow_udf(decode, "binary")("ids").cast("string"))
    )


class DropoutEncoder:
    """Encodes a batch of texts, seeding dropout with a 64-bit key per text."""

    def __init__(self, model: PieceModel, dropout: float):
        self._model = model
        self._threshold = np.uint64(round(dropout * 2**32))

    def __call__(self, texts: pa.Array, keys: pa.Array) -> pa.StructArray:
        model = self._model
        code_points, offsets = to_code_points(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        )
        symbols = model.symbols(code_points)
        position_keys = (
            (keys.to_numpy() - offsets[:-1])[offsets_to_group_ids(offsets)]
            + np.arange(len(code_points))
        ).view(np.uint64)

        # Split into independent runs at character pairs that occur in no piece, since no merge can cross them.
        pair_merges = model.merged(symbols, np.roll(symbols, -1))
        pair_merges[offsets[offsets > 0] - 1] = -1
        ends = np.flatnonzero(pair_merges < 0) + 1
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        for prev_width, width in pairwise((1, *_WIDTHS)):
            run_ids = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_short_runs(
                symbols, pair_merges, position_keys, starts[run_ids], lengths[run_ids]
            )
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_long_run(
                symbols[starts[run] : ends[run]], position_keys[starts[run] : ends[run]]
            )

        ids = self._spell_out(symbols, code_points, offsets)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return to_struct_array(
            ids=ids,
            n_tokens=pc.list_value_length(ids).cast(pa.int64()),
            lossless=lossless,
        )

    def skips(self, position_keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of merges to skip. A position key is the document key plus the merge's start position."""
        return (
            mix64(position_keys + (pieces.astype(np.uint64) << np.uint64(40)))
            >> np.uint64(32)
            < self._threshold
        )

    def _merge_short_runs(
        self,
        symbols: np.ndarray,
        pair_merges: np.ndarray,
        position_keys: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge a batch of runs in place, one candidate per run per step. Consumed symbols are set to -1.

        Each run is a matrix column padded with empty slots at both ends. Queue entries pack the priority into the high
        bits and the slot into the low bits, so a column's minimum is the run's next candidate.
        """
        model, n_runs = self._model, len(starts)
        if not n_runs:
            return
        slots = np.arange(lengths.max() + 2, dtype=np.int32)[:, None]
        occupied = np.flatnonzero((slots >= 1) & (slots <= lengths))
        source_indices = (starts + slots - 1).ravel()[occupied]
        slot_by_cell = np.repeat(slots.ravel(), n_runs)
        tokens, candidates = np.full((2, len(slot_by_cell)), model.size, np.int32)
        tokens[occupied], candidates[occupied] = (
            symbols[source_indices],
            pair_merges[source_indices],
        )
        queue = model.priorities[candidates] + slot_by_cell
        prev_index = np.arange(-n_runs, len(tokens) - n_runs)
        next_index = np.arange(n_runs, len(tokens) + n_runs)

        while len(
            active_runs := np.flatnonzero(
                (best := queue.reshape(-1, n_runs).min(axis=0)) < _NO_CANDIDATE
            )
        ):
            slot = (best[active_runs] & ((1 << _SLOT_BITS) - 1)).astype(np.int64)
            cell = slot * n_runs + active_runs
            piece = candidates[cell]
            queue[cell] = _NO_CANDIDATE
            accepted = np.flatnonzero(
                ~self.skips(position_keys[starts[active_runs] + slot - 1], piece)
            )
            cell, piece = cell[accepted], piece[accepted]

            consumed = next_index[cell]
            left = prev_index[cell]
            right = next_index[consumed]
            tokens[cell], tokens[consumed], queue[consumed] = piece, -1, _NO_CANDIDATE
            next_index[cell], prev_index[right] = right, cell
            for start, candidate in (
                (left, model.merged(tokens[left], piece)),
                (cell, model.merged(piece, tokens[right])),
            ):
                candidates[start] = candidate
                queue[start] = model.priorities[candidate] + slot_by_cell[start]
        symbols[source_indices] = tokens[occupied]

    def _merge_long_run(self, symbols: np.ndarray, position_keys: np.ndarray) -> None:
        """Merge a single run of any length in place using a heap. Consumed symbols are set to -1."""
        model, n_symbols = self._model, len(symbols)
        tokens = [*symbols.tolist(), model.size]
        prev_index = list(range(-1, n_symbols))
        next_index = list(range(1, n_symbols + 2))
        queue: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (
                    piece := model.merged_pair(tokens[start], tokens[next_index[start]])
                )
                != model.size
            ):
                heapq.heappush(queue, (int(model.priorities[piece]), start, piece))

        for position in range(n_symbols):
            push_candidate(position)
        while queue:
            _, start, piece = heapq.heappop(queue)
            consumed = next_index[start]
            is_stale = (
                tokens[start] < 0
                or model.merged_pair(tokens[start], tokens[consumed]) != piece
            )
            if (
                is_stale
                or self.skips(position_keys[start : start + 1], np.array([piece]))[0]
            ):
                continue
            tokens[start], tokens[consumed] = piece, -1
            next_index[start], prev_index[next_index[consumed]] = (
                next_index[consumed],
                start,
            )
            push_candidate(prev_index[start])
            push_candidate(start)
        symbols[:] = tokens[:n_symbols]

    def _spell_out(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return each text's final piece IDs, using UTF-8 byte fallback for out-of-vocabulary characters."""
        model = self._model
        remaining = np.flatnonzero(symbols >= 0)
        pieces = symbols[remaining]
        oov_indices = np.flatnonzero(pieces == model.size)
        oov_code_points = code_points[remaining[oov_indices]]
        widths = np.ones(len(pieces), np.int64)
        widths[oov_indices] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_code_points, side="right"
        )
        ids = np.repeat(pieces, widths)
        ids[ids == model.size] = model.byte_ids[
            np.frombuffer(str(oov_code_points, "utf-32-le").encode(), np.uint8)
        ]
        return to_list_array(
            ids, lengths_to_offsets(widths)[np.searchsorted(remaining, offsets)]
        )
