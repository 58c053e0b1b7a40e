"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. The script determines the word's candidate languages, which are scored
using character n-grams. The Viterbi algorithm then finds the highest-scoring label sequence for each text, with a
penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, struct, xxhash64

from fleetgauge.llm.arrays import (
    WordCache,
    to_byte_array,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    to_struct_array,
)
from fleetgauge.llm.relational import clean_text, with_struct_fields
from fleetgauge.llm.tasks import BATCH_BYTES, prepare_workers, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# Unicode scripts that the model distinguishes. Letters from all other scripts share one catch-all script.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana "
    "Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala Tamil Telugu Thai Tibetan"
).split()
_OTHER_SCRIPT, _MARK, _NO_LETTER = range(len(SCRIPTS), len(SCRIPTS) + 3)

# A language is a candidate for a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_LOG_PROB = -1e4
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + _OTHER_SCRIPT + 1
_SMOOTHING = 0.01

_RESULT_SCHEMA = "struct<lang_pred: string, lang_score: double, lang_spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, hashed n-gram log probabilities and a per-script candidate mask, with one column per language."""

    languages: list[str]
    priors: np.ndarray
    gram_scores: np.ndarray
    script_candidates: np.ndarray


def fit_language_model(docs: DataFrame, sample_size: int = 10_000) -> LanguageModel:
    """Fit a model on the rows that have both ``text`` and ``lang``.

    A language with more than ``sample_size`` rows is downsampled to about that many by text hash, and the sample is
    deduplicated. ``und`` and languages with no letters are excluded. The model uses 256 kB per language. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    prepare_workers(docs.sparkSession)
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        col("lang") != UNDETERMINED
    )
    row_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(row_counts)
    counts = np.zeros((_NUM_FEATURES, len(languages)))
    if languages:
        lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
        is_sampled = (
            pmod(
                xxhash64("text"),
                lit([row_counts[lang] for lang in languages])[lang_index],
            )
            < sample_size
        )
        sample_df = (
            labelled_df.filter(is_sampled)
            .select(lang_index.alias("language"), clean_text().alias("text"))
            .distinct()
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_features, "language bigint, feature bigint, count double"
        )
        totals = (
            partial_counts_df.groupBy("language", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()

    fitted_indices = np.flatnonzero(counts.any(axis=0))
    ngram_counts = counts[:_NUM_NGRAM_BUCKETS, fitted_indices]
    script_counts = counts[_NUM_NGRAM_BUCKETS:, fitted_indices]
    doc_counts = np.array(
        [row_counts[languages[index]] for index in fitted_indices], np.float64
    )
    return LanguageModel(
        languages=[languages[index] for index in fitted_indices],
        priors=np.log(doc_counts / doc_counts.sum()).astype(np.float32),
        gram_scores=np.log(
            (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(axis=0)
            + _SMOOTHING / _NUM_NGRAM_BUCKETS
        ).astype(np.float32),
        script_candidates=script_counts
        >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``lang_score``, computed from the full text and no other column.

    Spans run from the first letter of a word to the last letter of another, as end-exclusive code point offsets.
    ``lang_pred`` is the language whose spans cover the most letters, with ties broken alphabetically. ``lang_score``
    is the fraction of all letters it covers, weighting each span by its probability. ``switch_penalty`` is in
    natural-log units.

    Words in a script that no language uses are merged into the surrounding span and add nothing to the score. A text
    that is null or has no letters is labelled ``und`` with score 0 and no spans, as is every text if the model has no
    languages.
    """
    return with_struct_fields(docs, _predict_language(docs, model, switch_penalty))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return the documents whose predicted language scores at least ``min_score``.

    The default is a simple majority, so a foreign-language quotation or licence line does not disqualify a document.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(clean_text().rlike(r"\p{L}"))
    scored_df = docs.select(
        struct("*").alias("document"),
        _predict_language(docs, model, switch_penalty).alias("found"),
    )
    is_accepted = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.lang_score") >= min_score
    )
    return scored_df.filter(is_accepted).select("document.*")


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi labels for a batch of sequences. ``scores`` has one row per word and one column per label."""
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_group_ids(offsets)
    word_indices = np.arange(len(scores))
    steps = word_indices - offsets[sequence_ids]

    # Pack the words in time-major order, longest sequence first, so that each step works on two adjacent blocks.
    step_offsets = lengths_to_offsets(np.bincount(steps))
    word_to_packed = (
        step_offsets[steps] + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    packed_to_word = np.empty_like(word_to_packed)
    packed_to_word[word_to_packed] = word_indices
    relative_scores = np.ascontiguousarray(scores.take(packed_to_word, axis=0).T)
    previous = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, end in pairwise(step_offsets.tolist()):
        current = relative_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    relative_scores = relative_scores.take(word_to_packed, axis=1)

    # A label's best path switches into it when it trailed the top score by more than the penalty at the previous word.
    is_span_start = np.roll(relative_scores < -penalty, 1, axis=1) | (steps == 0)
    span_starts = np.maximum.accumulate(
        is_span_start * word_indices.astype(np.int32), axis=1
    )
    start_labels = np.full(len(scores), -1)
    ends = offsets[1:][lengths > 0] - 1
    while len(ends):
        labels = relative_scores[:, ends].argmax(axis=0)
        starts = span_starts[labels, ends]
        start_labels[starts] = labels
        ends = starts[steps[starts] > 0] - 1
    starts = np.flatnonzero(start_labels >= 0)
    return np.repeat(start_labels[starts], np.diff(starts, append=len(scores)))


def _predict_language(docs: DataFrame, model: LanguageModel, switch_penalty: float):
    if switch_penalty < 0:
        raise ValueError("switch_penalty must not be negative")
    block_bytes = 2 * BATCH_BYTES // max(len(model.languages), 4)
    return make_text_udf(
        docs.sparkSession,
        _LanguageLabeller(model, switch_penalty),
        _RESULT_SCHEMA,
        block_bytes,
    )(clean_text())


class _WordBatch:
    """The words in a batch of texts, with their positions and lowercase UTF-32 ``spellings``."""

    def __init__(self, texts: pa.Array):
        script_table, lowercase_table = _build_character_tables()
        code_points, text_offsets = to_code_points(
            pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        scripts = np.append(script_table[code_points], np.uint8(_NO_LETTER))
        mark_indices = np.flatnonzero(scripts == _MARK)
        base_indices = np.maximum.accumulate(
            np.where(np.diff(mark_indices, prepend=-1) > 1, mark_indices - 1, 0)
        )
        scripts[mark_indices] = scripts[base_indices]

        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_word = scripts[boundaries[:-1]] != _NO_LETTER
        starts = boundaries[:-1][is_word]
        self.lengths = np.diff(boundaries)[is_word]
        self.offsets = np.searchsorted(starts, text_offsets)
        self.owners = offsets_to_group_ids(self.offsets)
        self.starts = starts - text_offsets[self.owners] - 1
        self.scripts = scripts[starts]
        letters = lowercase_table[code_points[scripts[:-1] != _NO_LETTER]]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths) * letters.itemsize),
            pa.py_buffer(letters),
        ]
        self.spellings = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


class _LanguageLabeller:
    def __init__(self, model: LanguageModel, penalty: float):
        self._model, self._penalty = model, penalty

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        num_languages = len(self._model.languages)
        words = _WordBatch(texts)
        label_names = pa.array([*model.languages, UNDETERMINED])
        first_words, labels, probabilities = self._spans(words)
        last_words = np.append(first_words, len(words.starts))[1:] - 1
        text_ids = words.owners[first_words]

        supported_lengths = (
            words.lengths * model.script_candidates.any(axis=1)[words.scripts]
        )
        letters_per_span = np.add.reduceat(supported_lengths, first_words)
        # The last column represents "und", which is predicted only when no language has a span.
        letter_counts = np.full((len(texts), num_languages + 1), -1)
        weighted_counts = np.zeros((len(texts), num_languages + 1))
        letter_counts[text_ids, labels] = letter_counts[:, num_languages] = 0
        np.add.at(letter_counts, (text_ids, labels), letters_per_span)
        np.add.at(weighted_counts, (text_ids, labels), letters_per_span * probabilities)
        predictions = letter_counts.argmax(axis=1)
        total_letters = np.maximum(
            np.diff(lengths_to_offsets(words.lengths)[words.offsets]), 1
        )

        spans = to_struct_array(
            start=words.starts[first_words].astype(np.int32),
            end=(words.starts[last_words] + words.lengths[last_words]).astype(np.int32),
            lang=label_names.take(labels),
        )
        return to_struct_array(
            lang_pred=label_names.take(predictions),
            lang_score=np.minimum(
                weighted_counts[np.arange(len(texts)), predictions] / total_letters, 1.0
            ),
            lang_spans=to_list_array(
                spans, np.searchsorted(first_words, words.offsets)
            ),
        )

    def _spans(self, words: _WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's first word index, its language label and the posterior probability of that label."""
        model = self._model
        if not model.languages or not len(words.starts):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        scores = (
            self._memo(words.spellings)
            .values.to_numpy()
            .reshape(-1, len(model.languages))
        )
        is_excluded = ~model.script_candidates & model.script_candidates.any(
            axis=1, keepdims=True
        )
        scores = scores + (is_excluded * np.float32(_EXCLUDED_LOG_PROB)).take(
            words.scripts, axis=0
        )
        scores[~model.script_candidates.any(axis=1)[words.scripts]] = 0
        is_text_start = np.diff(words.owners, prepend=-1) > 0
        scores[is_text_start] += model.priors

        labels = viterbi_decode(scores, words.offsets, self._penalty)
        first_words = np.flatnonzero(is_text_start | (np.diff(labels, prepend=-1) != 0))
        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        exp_scores = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        return (
            first_words,
            labels[first_words],
            exp_scores[np.arange(len(first_words)), labels[first_words]]
            / exp_scores.sum(axis=1),
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_words)

    def _score_words(self, words: pa.Array) -> pa.Array:
        log_probs = self._model.gram_scores
        scores = sum(
            np.add.reduceat(log_probs.take(ngrams, axis=0), offsets[:-1])
            for ngrams, offsets in _hash_ngrams(words)
        )
        # Average over the n-gram lengths, since every letter was counted at each length.
        scores = (scores - scores.max(axis=1, keepdims=True)) / _MAX_NGRAM_LENGTH
        return pa.FixedSizeListArray.from_arrays(
            pa.array(scores.ravel()), log_probs.shape[1]
        )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashed n-grams ending at each letter and word end, with per-word offsets."""
    data, byte_offsets = to_byte_array(words)
    code_points = np.insert(data.view(np.uint32), byte_offsets[1:] // 4, ord(" "))
    offsets = byte_offsets // 4 + np.arange(len(byte_offsets))
    prefix_hashes = np.zeros(len(code_points), np.uint32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            prefix_hashes ^ (prefix_hashes >> np.uint32(15)) ^ code_points
        ) * np.uint32(0x9E3779B1)
        yield hashes >> np.uint32(32 - _NGRAM_HASH_BITS), offsets
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[offsets[:-1]] = length << 24


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram counts and per-script letter counts for each language."""
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            words = _WordBatch(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = counts_by_language.setdefault(language, np.zeros(_NUM_FEATURES))
            counts[_NUM_NGRAM_BUCKETS:] += np.bincount(
                words.scripts, words.lengths, _NUM_FEATURES - _NUM_NGRAM_BUCKETS
            )
            distinct_words, word_counts = words.spellings.value_counts().flatten()
            for ngrams, offsets in _hash_ngrams(distinct_words):
                counts[:_NUM_NGRAM_BUCKETS] += np.bincount(
                    ngrams,
                    np.repeat(word_counts.to_numpy(), np.diff(offsets)),
                    _NUM_NGRAM_BUCKETS,
                )
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(feature_ids), language),
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map every code point to its script and its lowercase form."""
    lowercase_table = np.arange(0x110000, dtype=np.uint32)
    all_chars = str(lowercase_table, "utf-32-le", "surrogatepass")
    script_table = np.full(len(all_chars), _NO_LETTER, np.uint8)
    char_classes = [
        *(rf"[\p{{L}}&&\p{{Script={script}}}]+" for script in SCRIPTS),
        r"\p{L}",
        r"\p{M}+",
    ]
    script_pattern = regex.compile(
        r"(?V1)(?=[\p{L}\p{M}])(?:"
        + "|".join(f"({char_class})" for char_class in char_classes)
        + ")"
    )
    for match in script_pattern.finditer(all_chars):
        script_table[match.start() : match.end()] = match.lastindex - 1
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase_table[ord(upper_char)] = ord(upper_char.lower()[0])
    return script_table, lowercase_table
