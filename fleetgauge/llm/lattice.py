"""Compute text probabilities under a unigram subword model, marginalised over all segmentations.

Each text is split into words (see ``word_counts``), each prefixed with a space, and terminated by an end symbol. Every
piece match is a lattice arc between two byte positions, and the forward algorithm sums over all paths in log space
(Kudo, "Subword Regularization", 2018). Pieces never cross word boundaries, so the probability factorises over words.
The vocabulary comes from an existing tokenizer; only the piece scores are estimated here.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from os import PathLike

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm.arrays import (
    WordCache,
    split_into_blocks,
    to_byte_array,
    group_sums,
    lengths_to_offsets,
    offsets_to_group_ids,
)
from fleetgauge.llm.relational import clean_text
from fleetgauge.llm.tasks import prepare_workers, make_text_udf
from fleetgauge.llm.vocabularies import SPACE_MARK
from fleetgauge.llm.word_counts import WordCounts, split_lowercase_words

_BLOCK_BYTES = 64 << 10
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary that includes all single bytes, with natural-log probabilities for each piece and the end symbol."""

    pieces: list[bytes]
    scores: np.ndarray
    end_score: float

    @classmethod
    def from_scores(
        cls, scores: Mapping[str, float], end_probability: float = 1e-3
    ) -> "UnigramModel":
        """Build a model by normalising piece log weights. A leading space marks the start of a word.

        Pieces that cannot occur in a lowercase word are dropped. Missing bytes default to the minimum input weight.
        """
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values(), default=0.0)
        )
        for text, score in scores.items():
            if (
                (piece := text.encode()) == piece.lower()
                and piece
                and b" " not in piece[1:]
            ):
                weights[piece] = score
        values = np.array(list(weights.values()))
        normalised = values - np.logaddexp.reduce(values) + np.log1p(-end_probability)
        return cls(list(weights), normalised, float(np.log(end_probability)))

    @classmethod
    def from_sentencepiece(cls, model_file: str | PathLike) -> "UnigramModel":
        """Load a SentencePiece vocabulary. BPE scores are ranks, so they are converted to weights using Zipf's law."""
        model = SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece
            for piece in range(model.get_piece_size())
            if not any(check(piece) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece) for piece in ids])
        if (scores == scores.round()).all():
            scores = -np.log(np.minimum(-scores, len(ids)) + 1)
        texts = (model.id_to_piece(piece).replace(SPACE_MARK, " ") for piece in ids)
        return cls.from_scores(dict(zip(texts, scores.tolist())))

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece ID of every match, traversing the trie from all positions at once."""
        edges, piece_by_node = self._trie
        padded = np.append(data, np.uint8(ord(" ")))
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        length = 0
        matches = [(start[:0],) * 3]
        while len(start):
            node = edges.get_indexer(node * 256 + padded[start + length]) + 1
            active = np.flatnonzero(node)
            start = start[active]
            node = node[active]
            length = length + 1
            terminal = np.flatnonzero(piece_by_node[node] >= 0)
            matches.append(
                (
                    start[terminal],
                    start[terminal] + length,
                    piece_by_node[node[terminal]],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """The trie's edge index and the piece ID of each node (-1 for non-terminal nodes).

        Edge ``i`` is keyed by its parent node and byte, and leads to node ``i + 1``.
        """
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_by_node = np.full(len(nodes) + 1, -1)
        piece_by_node[terminal_nodes] = np.arange(len(terminal_nodes))
        return pd.Index(list(nodes), np.int64), piece_by_node


def fit_scores(
    model: UnigramModel, word_counts: WordCounts, iterations: int = 2
) -> UnigramModel:
    """Re-estimate piece scores from all word counts by expectation maximisation, keeping the vocabulary fixed."""
    for _ in range(iterations if word_counts.words else 0):
        counts = (
            np.append(
                _compute_expected_counts(model, word_counts.table),
                word_counts.documents,
            )
            + _PSEUDO_COUNT
        )
        scores = np.log(counts / counts.sum())
        model = UnigramModel(model.pieces, scores[:-1], float(scores[-1]))
    return model


def with_lattice_score(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``score``, the log10 probability of the full text, which is always finite.

    Null and empty texts get the probability of the end symbol. Rows are scored independently.
    """
    return docs.withColumn(
        "score",
        make_text_udf(docs.sparkSession, _LatticeScorer(model), "double")(clean_text()),
    )


class _Lattice:
    """Segmentation lattice for a batch of words. Each n-byte word has its own n + 1 nodes."""

    def __init__(self, model: UnigramModel, words: pa.Array):
        data, offsets = to_byte_array(pc.utf8_replace_slice(words, 0, 0, " "))
        start, end, self.piece = model.occurrences(data)
        self.word = offsets_to_group_ids(offsets)[start]
        self._source, self._target, self._score = (
            start + self.word,
            end + self.word,
            model.scores[self.piece],
        )
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._nodes = len(data) + len(words)
        self._forward = self._path_sums(self._first, self._source, self._target)

    def log_probabilities(self) -> np.ndarray:
        return self._forward[self._last]

    def arc_probabilities(self) -> np.ndarray:
        """Return each arc's posterior probability given its word, using the forward-backward algorithm."""
        backward = self._path_sums(self._last, self._target, self._source)
        log_joint = self._forward[self._source] + self._score + backward[self._target]
        return np.exp(log_joint - self.log_probabilities()[self.word])

    def _path_sums(
        self, origins: np.ndarray, source: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total path weight from each word's origin to each of its nodes.

        All words are processed together, in order of increasing distance from the origin.
        """
        distance = np.abs(target - origins[self.word])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max(initial=0))), kind="stable"
        )
        source = source[order]
        target = target[order]
        score = self._score[order]
        log_sums = np.full(self._nodes, -np.inf)
        log_sums[origins] = 0.0
        for start, end in pairwise(lengths_to_offsets(np.bincount(distance)).tolist()):
            np.logaddexp.at(
                log_sums,
                target[start:end],
                log_sums[source[start:end]] + score[start:end],
            )
        return log_sums


class _LatticeScorer:
    def __init__(self, model: UnigramModel):
        self._model = model

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_lowercase_words(texts)
        return pa.array(
            (group_sums(self._memo(words).to_numpy(), offsets) + self._model.end_score)
            / np.log(10)
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words)

    def _score_words(self, words: pa.Array) -> pa.Array:
        block_scores = [
            _Lattice(self._model, words[block]).log_probabilities()
            for block in _split_word_blocks(words)
        ]
        return pa.array(np.concatenate(block_scores))


def _split_word_blocks(words: pa.Array) -> list[slice]:
    return split_into_blocks(pc.binary_length(words).to_numpy(), _BLOCK_BYTES)


def _compute_expected_counts(model: UnigramModel, word_counts: DataFrame) -> np.ndarray:
    """Return each piece's expected count in the corpus. Each task emits at most one partial count per piece."""
    prepare_workers(word_counts.sparkSession)
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.pieces))
        for batch in batches:
            for block in _split_word_blocks(batch["word"]):
                lattice = _Lattice(broadcast_model.value, batch["word"][block])
                weights = (
                    lattice.arc_probabilities()
                    * batch["count"][block].to_numpy()[lattice.word]
                )
                counts += np.bincount(lattice.piece, weights, len(counts))
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = word_counts.mapInArrow(count_pieces, "piece bigint, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )
