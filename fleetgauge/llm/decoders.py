"""Decoders for encodings that can obfuscate a secret. Each yields every layer it can decode from the input bytes."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard


class DecodedLayer(NamedTuple):
    """Decoded bytes and a function that maps a decoded span back to its span in the encoded source."""

    data: bytes
    source_span: Callable[[int, int], tuple[int, int]]


URL_ESCAPE = rb"%[0-9A-Fa-f]{2}"
UNICODE_ESCAPE = (
    rb"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\[\\\"'/nrt]"
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    # UTF-8 sequences for full-width ASCII forms, zero-width spaces and joiners, and soft hyphens.
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad"
)
# 16 Base64 characters encode 12 bytes, the minimum secret length.
BASE64_RUN = rb"[A-Za-z0-9+/_-]{16,}"

_URL_ESCAPE, _UNICODE_ESCAPE, _BASE64_RUN = map(
    re.compile, (URL_ESCAPE, UNICODE_ESCAPE, BASE64_RUN)
)
_FORM_ESCAPE = re.compile(URL_ESCAPE + rb"|\+")
_BASE64_LINE_BREAK = re.compile(
    rb"\n(?<=[A-Za-z0-9+/]{60}\n)|\r\n(?<=[A-Za-z0-9+/]{60}\r\n)"
)
_URL_SAFE_ALPHABET = bytes.maketrans(b"-_", b"+/")
_CONTROL_LETTERS = bytes.maketrans(b"nrt", b"\n\r\t")
_UTF16_RUN = re.compile(rb"(?:[\t-~]\x00){12,}")
_COMPRESSED = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\A\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)


def url_layers(data: bytes, _limit: int) -> Iterator[DecodedLayer]:
    """Decode percent escapes, then decode again with ``+`` as a space, as in form encoding."""

    def unescape(escape: bytes) -> bytes:
        return b" " if escape == b"+" else binascii.unhexlify(escape[1:])

    for decoded in _decode_escapes(data, _URL_ESCAPE, unescape):
        yield decoded
        if b"+" in data:
            yield from _decode_escapes(data, _FORM_ESCAPE, unescape)


def unicode_layers(data: bytes, _limit: int) -> Iterator[DecodedLayer]:
    """Decode backslash escapes, HTML character references, full-width and invisible characters, and UTF-16."""
    yield from _decode_escapes(data, _UNICODE_ESCAPE, _unescape_character)
    for match in _UTF16_RUN.finditer(data) if b"\x00" in data else ():
        yield DecodedLayer(match[0][::2], partial(_scale_span, match.start(), 2, 1))


def base64_layers(data: bytes, _limit: int) -> Iterator[DecodedLayer]:
    """Decode standard and URL-safe Base64. A match may start with unrelated text, so all four alignments are tried."""
    yield from _decode_escapes(data, _BASE64_LINE_BREAK, lambda _: b"")
    for match in _BASE64_RUN.finditer(data):
        standard_b64 = match[0].translate(_URL_SAFE_ALPHABET)
        for offset in range(min(4, len(standard_b64) - 15)):
            aligned = standard_b64[offset:]
            trimmed = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            yield DecodedLayer(
                binascii.a2b_base64(trimmed + b"=="),
                partial(_scale_span, match.start() + offset, 4, 3),
            )


def compressed_layers(data: bytes, limit: int) -> Iterator[DecodedLayer]:
    """Decompress up to ``limit`` bytes of each stream detected by magic bytes. Any span maps to the whole stream."""
    for magic in _COMPRESSED.finditer(data):
        try:
            decompressed, num_trailing = _decompress(
                magic.lastgroup, memoryview(data)[magic.start() :], limit
            )
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            continue
        yield DecodedLayer(
            decompressed,
            lambda _start, _end, span=(magic.start(), len(data) - num_trailing): span,
        )


DECODERS = {
    "url": url_layers,
    "unicode": unicode_layers,
    "base64": base64_layers,
    "compressed": compressed_layers,
}


def _decompress(codec: str, stream: memoryview, limit: int) -> tuple[bytes, int]:
    """Return the decompressed data and the number of bytes known to follow the stream."""
    if codec == "zstd":
        return zstandard.ZstdDecompressor().stream_reader(stream).read(limit), 0
    if codec in ("gzip", "zlib"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    else:
        decompressor = (
            bz2.BZ2Decompressor()
            if codec == "bzip2"
            else lzma.LZMADecompressor(memlimit=128 << 20)
        )
    return decompressor.decompress(stream, limit), len(decompressor.unused_data)


def _unescape_character(escape: bytes) -> bytes:
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if not escape.isascii():
        return unicodedata.normalize("NFKC", escape.decode()).encode("ascii", "ignore")
    if len(escape) == 2:
        return escape[1:].translate(_CONTROL_LETTERS)
    code = int(escape[2:].strip(b"{}"), 16)
    return (
        bytes([code])
        if escape.startswith(b"\\x")
        else chr(min(code, 0x10FFFF)).encode(errors="replace")
    )


def _scale_span(
    origin: int, written: int, meant: int, start: int, end: int
) -> tuple[int, int]:
    """Map a decoded span to its source span, given ``written`` encoded characters per ``meant`` decoded bytes."""
    return (
        origin + start * written // meant,
        origin + (end * written + meant - 1) // meant,
    )


def _decode_escapes(
    data: bytes, pattern: re.Pattern, replace: Callable[[bytes], bytes]
) -> Iterator[DecodedLayer]:
    """Yield the data with every match replaced, unless the result is unchanged.

    The surrounding text is preserved because a secret may be only partially escaped.
    """
    starts, ends, source_spans = [0], [0], [(0, 0)]

    def replace_and_track(match: re.Match) -> bytes:
        replacement = replace(match[0])
        starts.append(ends[-1] + match.start() - source_spans[-1][1])
        ends.append(starts[-1] + len(replacement))
        source_spans.append(match.span())
        return replacement

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        first = bisect_right(starts, start) - 1
        last = max(bisect_left(starts, end) - 1, 0)
        source_start = (
            source_spans[first][0]
            if start < ends[first]
            else source_spans[first][1] + start - ends[first]
        )
        return source_start, source_spans[last][1] + max(end - ends[last], 0)

    if (decoded := pattern.sub(replace_and_track, data)) != data:
        yield DecodedLayer(decoded, to_source_span)
