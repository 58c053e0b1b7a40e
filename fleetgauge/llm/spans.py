"""Column expressions for text spans: arrays of structs with ``start`` and exclusive ``end`` code point offsets.

All use only built-in Spark functions, and none is quadratic in the text length or the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would otherwise recompute it per use."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, index: combine(value, _get_or_zero(acc, index - stride))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, scan)


def match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping match. Matches must be non-empty."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(
            size(values) > 0, prefix_scan(lengths, lambda a, b: a + b)
        ).otherwise(array())
        return zip_with(values, ends, build_span)

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Pass ``body`` a ``(start, end)`` slicing function that, unlike ``substring``, does not scan the text from 0."""

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        # Prepend a byte-order mark so the decoder does not strip a leading U+FEFF that belongs to the text.
        chunk = substring(encoded, start * 4 + 1, (end - start) * 4)
        return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: body(lambda start, end: slice_utf32(encoded, start, end)),
    )


def with_previous_max_end(
    spans: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Pass ``body`` a function that maps an index into ``spans`` to the maximum end of all preceding spans."""
    max_ends = prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    return let(max_ends, lambda ends: body(lambda index: _get_or_zero(ends, index - 1)))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the spans, which must be sorted by start. Overlapping spans merge and use the first one's replacement."""

    def rewrite(
        bound_spans: Column, slice_text: Callable, prev_end: Callable
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap = slice_text(prev_end(index), span["start"])
            return when(
                span["start"] >= prev_end(index), concat(gap, replacement(span))
            )

        return concat(
            array_join(transform(bound_spans, build_segment), ""),
            slice_text(prev_end(size(bound_spans)), length(valid_text)),
        )

    def rewrite_if_any(bound_spans: Column) -> Column:
        rewritten = with_slicer(
            valid_text,
            lambda slice_text: with_previous_max_end(
                bound_spans, lambda prev_end: rewrite(bound_spans, slice_text, prev_end)
            ),
        )
        return when(size(bound_spans) > 0, rewritten).otherwise(text)

    valid_text = make_valid_utf8(text)
    return let(spans, rewrite_if_any)


def format_spans(spans: Column, label: str = "kind") -> Column:
    """Format the spans as a comma-separated string of ``label:start:end``."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )


def _get_or_zero(numbers: Column, index: Column) -> Column:
    return coalesce(get(numbers, index), lit(0))
