"""Detect credentials in text, including those under multiple layers of encoding.

A worklist is seeded with the passages of a text. Each layer is scanned, and anything the decoders extract from it
is enqueued, until no new layers appear. A match in any layer is mapped back to its span in the original text.
"""

import re
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from xxhash import xxh3_128_digest

from fleetgauge.llm.decoders import BASE64_RUN, DECODERS, UNICODE_ESCAPE, URL_ESCAPE
from fleetgauge.llm.relational import clean_text
from fleetgauge.llm.spans import replace_spans
from fleetgauge.llm.tasks import make_text_udf

_ASSIGNMENT = rb"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]"

# Maps each kind to its pattern and minimum capture group length. Shorter matches are dropped, not retried.
RULES = {
    "assign": (re.compile(_ASSIGNMENT + rb" *[\"']?([A-Za-z0-9+/_.=-]+)"), 6),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}
OPAQUE = "opaque"
KINDS = [*RULES, OPAQUE]

# Prefilter: no rule or decoder applies unless this matches. Access keys and hex strings also match as base64 runs.
_CANDIDATE_PATTERN = re.compile(
    b"|".join([_ASSIGNMENT, BASE64_RUN, URL_ESCAPE, UNICODE_ESCAPE, rb"\x00"])
)
# A space between two plain words. No secret crosses one in any layer: secrets have spaces only next to ":" or "=", and
# no escape for those ends in a letter after f. Two-byte UTF-8 sequences cover Greek, Cyrillic and similar letters.
_TWO_BYTE_LETTERS = rb"(?:[\xc3-\xdf][\x80-\xbf]){2}"
_PROSE_BREAK = re.compile(
    rb" (?<=(?:[a-z]{3}[g-z]|%b) )(?=[a-z]{4}|%b)"
    % (_TWO_BYTE_LETTERS, _TWO_BYTE_LETTERS)
)
_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, layers: array<string>>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "layers": pa.list_(pa.string()),
    }
)

MAX_LAYER_BYTES = 16 << 20
_WORK_PER_LAYER_BYTE = 8


def with_secrets(docs: DataFrame, max_layer_bytes: int = MAX_LAYER_BYTES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``layers`` of each finding, ordered by start, then kind.

    Offsets are in code points and end-exclusive. ``layers`` lists the encodings from outermost to innermost, and is
    empty for a plaintext secret. A secret detected in several layers is reported for the outermost one. Null and
    empty texts have no findings, and each row is scanned independently.

    Nesting depth is unlimited. To guard against decompression bombs, a layer may exceed the text's size by at most
    ``max_layer_bytes``, and all layers combined are capped at eight times the per-layer limit. Content over either
    limit is reported as a span of kind ``opaque``, never treated as clean.
    """
    return docs.withColumn("secrets", _build_secrets_column(docs, max_layer_bytes))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", max_layer_bytes: int = MAX_LAYER_BYTES
) -> DataFrame:
    """Replace each secret with ``marker``, merging overlapping spans. Clean texts and nulls are left unchanged."""
    redacted = replace_spans(
        col("text"), _build_secrets_column(docs, max_layer_bytes), lambda _: lit(marker)
    )
    return docs.withColumn("text", redacted)


def find_secrets(
    text: bytes, max_layer_bytes: int = MAX_LAYER_BYTES
) -> list[tuple[str, int, int, tuple[str, ...]]]:
    """Return the findings for a single UTF-8 text. See ``with_secrets`` for details."""
    findings: dict[tuple[int, int, int], tuple[str, ...]] = {}
    for layer, within_limits in _iter_layers(text, max_layer_bytes):
        for kind, span in (
            _iter_rule_matches(layer.data)
            if within_limits
            else [(OPAQUE, (0, len(layer.data)))]
        ):
            start, end = layer.text_span(*span)
            findings.setdefault((start, KINDS.index(kind), end), layer.encodings)

    byte_offsets = sorted(
        {0, *(offset for start, _, end in findings for offset in (start, end))}
    )
    lengths = (
        len(text[start:end].decode(errors="ignore"))
        for start, end in pairwise(byte_offsets)
    )
    char_offsets = dict(zip(byte_offsets, accumulate(lengths, initial=0)))
    ordered = sorted(findings.items())
    return [
        (KINDS[kind], char_offsets[start], char_offsets[end], layers)
        for (start, kind, end), layers in ordered
    ]


@dataclass(frozen=True)
class _Layer:
    """One decoding of the passage that starts at byte offset ``origin`` in the text."""

    data: bytes
    origin: int
    encodings: tuple[str, ...] = ()
    source_spans: tuple[Callable[[int, int], tuple[int, int]], ...] = ()

    def text_span(self, start: int, end: int) -> tuple[int, int]:
        for source_span in reversed(self.source_spans):
            start, end = source_span(start, end)
        return self.origin + start, self.origin + end


def _iter_layers(text: bytes, max_layer_bytes: int) -> Iterator[tuple[_Layer, bool]]:
    """Yield each layer, outermost first, with a flag for whether it is within the size limits."""
    max_size = len(text) + max_layer_bytes
    byte_budget = _WORK_PER_LAYER_BYTE * max_size
    worklist = deque(_split_passages(text))
    seen = set()
    while worklist:
        outer = worklist.popleft()
        yield outer, True
        for encoding, decoder in DECODERS.items():
            for data, source_span in decoder(
                outer.data, max(min(max_size, byte_budget), 0) + 1
            ):
                inner = _Layer(
                    data,
                    outer.origin,
                    (*outer.encodings, encoding),
                    (*outer.source_spans, source_span),
                )
                # Deduplicate by content and position to skip cycles and the same decodings in a different order.
                dedup_key = xxh3_128_digest(data), inner.text_span(0, len(data))
                if not data or dedup_key in seen:
                    continue
                seen.add(dedup_key)
                byte_budget -= len(data)
                if len(data) > max_size or byte_budget < 0:
                    yield inner, False
                else:
                    worklist.append(inner)


def _split_passages(text: bytes) -> Iterator[_Layer]:
    """Split the whole text into passages at the prose breaks on either side of each candidate match.

    This lets escapes in different passages be decoded independently. Decoding them together would produce a copy of
    the text for every combination of their nesting depths.
    """
    breaks = [0, *(space.start() for space in _PROSE_BREAK.finditer(text)), len(text)]
    next_break_indices = {
        bisect_right(breaks, candidate.start())
        for candidate in _CANDIDATE_PATTERN.finditer(text)
    }
    boundaries = {
        0,
        len(text),
        *(
            offset
            for index in next_break_indices
            for offset in breaks[index - 1 : index + 1]
        ),
    }
    for start, end in pairwise(sorted(boundaries)):
        yield _Layer(text[start:end], start)


def _iter_rule_matches(data: bytes) -> Iterator[tuple[str, tuple[int, int]]]:
    for kind, (pattern, min_length) in RULES.items():
        yield from (
            (kind, match.span())
            for match in pattern.finditer(data)
            if len(match[1]) >= min_length
        )


def _scan_batch(max_layer_bytes: int, texts: pa.Array) -> pa.Array:
    data = texts.cast(pa.binary())
    findings: list[list] = [[]] * len(data)
    for row in np.flatnonzero(
        pc.match_substring_regex(data, _CANDIDATE_PATTERN.pattern.decode())
    ).tolist():
        findings[row] = find_secrets(data[row].as_py(), max_layer_bytes)
    return pa.array(findings, pa.list_(_SECRET_ARROW_TYPE))


def _build_secrets_column(docs: DataFrame, max_layer_bytes: int) -> Column:
    return make_text_udf(
        docs.sparkSession, partial(_scan_batch, max_layer_bytes), _SECRETS_SCHEMA
    )(clean_text())
