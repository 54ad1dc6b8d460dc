"""Decode nested encodings in a text while tracking offsets into the original document."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import zstandard

INFLATE_BYTES = 16 * 2**20

# Decompress in steps no longer than a checksum, so a checksum failure does not lose any content.
_STEP_BYTES = 4

# The shortest payload of interest is 12 bytes. Lines of 60 or more characters may be wrapped.
_BASE64 = re.compile(
    r"(?<![\w+/-])[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII
)
_READABLE_TEXT = re.compile(
    rb"[\t\n\r\x20-\x7e]{12}|(?:[\x20-\x7e]\x00){11}|\xef[\xbc\xbd]|\xe2\x80"
)
_URLSAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")

_PERCENT_ESCAPE = re.compile(
    r"%(?:[c-fC-F][0-9a-fA-F](?:%[89abAB][0-9a-fA-F]){1,3}|[0-9a-fA-F]{2})"
)
_BACKSLASH_ESCAPE = re.compile(
    r"\\(?:u[0-9a-fA-F]{4}|U000[0-9a-fA-F]{5}|x[0-9a-fA-F]{2}|[\"'/\\])"
)
_HTML_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z]{2,8});")
# Zero-width characters, including the NUL bytes that pad ASCII in UTF-16. `_HOMOGLYPH` also matches
# non-ASCII spaces, full-width ASCII and mathematical letters and digits.
_INVISIBLE_CHARS = "\x00\u00ad\u200b\u200c\u200d\u2060\ufeff"
_HOMOGLYPH = re.compile(
    f"[{_INVISIBLE_CHARS}\u00a0\u3000\uff01-\uff5e\U0001d400-\U0001d7ff]"
)


@dataclass(frozen=True)
class Layer:
    """Decoded text, with each character mapped to its source span in the original document."""

    text: str
    encodings: tuple[str, ...] = ()
    sources: np.ndarray | None = None
    complete: bool = True

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in this layer to its source span in the original document."""
        if self.sources is None:
            return start, end
        return int(self.sources[start, 0]), int(self.sources[end - 1, 1])

    def decoded(
        self, encoding: str, text: str, first: np.ndarray, last: np.ndarray
    ) -> "Layer":
        """Create a child layer whose character i maps to `first[i]` through `last[i]` in this one."""
        if self.sources is None:
            sources = np.column_stack([first, last + 1])
        else:
            sources = np.column_stack([self.sources[first, 0], self.sources[last, 1]])
        return Layer(text, (*self.encodings, encoding), sources.astype(np.int32))


def decode_layers(text: str, inflate_bytes: int = INFLATE_BYTES) -> Iterator[Layer]:
    """Yield the original text and every layer decoded from it, in breadth-first order.

    Runs until no decoder yields anything new. Layers are deduplicated by content and source offset
    to prevent cycles. Once a document's decompressed size exceeds `inflate_bytes`, further
    compressed payloads are yielded as layers with `complete=False`.
    """
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        children = [*_unescape_layer(layer), *_decode_base64(layer)]
        if layer.encodings and (
            decompressed := _decompress_layer(layer, inflate_bytes)
        ):
            inflate_bytes = max(0, inflate_bytes - len(decompressed.text))
            children.append(decompressed)
        for child in children:
            if (
                child.text
                and (key := (hash(child.text), child.origin(0, 1)[0])) not in seen
            ):
                seen.add(key)
                worklist.append(child)


def _decode_utf8(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _decode_escape(escape: str) -> str:
    return chr(int(escape[2:], 16)) if len(escape) > 2 else escape[1]


def _normalize_character(character: str) -> str:
    return (
        ""
        if character in _INVISIBLE_CHARS
        else unicodedata.normalize("NFKC", character)
    )


_SUBSTITUTIONS = (
    (
        "url",
        _PERCENT_ESCAPE,
        lambda escapes: _decode_utf8(bytes.fromhex(escapes.replace("%", ""))),
    ),
    ("unicode", _BACKSLASH_ESCAPE, _decode_escape),
    ("unicode", _HTML_ENTITY, html.unescape),
    ("unicode", _HOMOGLYPH, _normalize_character),
)


def _unescape_layer(layer: Layer) -> Iterator[Layer]:
    """Apply the first substitution that changes the text. Later layers handle the rest."""
    for encoding, pattern, replace in _SUBSTITUTIONS:
        if any(replace(match[0]) != match[0] for match in pattern.finditer(layer.text)):
            yield _replace_matches(layer, encoding, pattern, replace)
            return


def _replace_matches(
    layer: Layer, encoding: str, pattern: re.Pattern, replace: Callable[[str], str]
) -> Layer:
    first = np.arange(len(layer.text), dtype=np.int32)
    last = first.copy()
    widths = np.ones(len(first), np.uint8)

    def replace_and_track(match: re.Match) -> str:
        replacement, (start, end) = replace(match[0]), match.span()
        widths[start:end] = 0
        widths[start], last[start] = len(replacement), end - 1
        return replacement

    text = pattern.sub(replace_and_track, layer.text)
    return layer.decoded(
        encoding, text, np.repeat(first, widths), np.repeat(last, widths)
    )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Yield a layer for each base64 payload that decodes to text or compressed data.

    A payload may start mid-word, so each alignment is tried.
    """
    for match in _BASE64.finditer(layer.text):
        encoded = match[0].encode("ascii")
        digits = encoded.translate(_URLSAFE_TO_STANDARD, b"\r\n=")
        for offset in range(min(4, len(digits) - 15)):
            aligned = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
            data = binascii.a2b_base64(aligned + b"==")
            if _READABLE_TEXT.search(data) or _detect_compression(data):
                text = _decode_utf8(data)
                positions = match.start() + np.flatnonzero(
                    np.frombuffer(encoded, np.uint8) > 0x20
                )
                ends = np.cumsum(_utf8_widths(text))
                first = np.r_[0, ends[:-1]] * 8 // 6
                last = (ends * 8 - 1) // 6
                yield layer.decoded(
                    "base64", text, positions[offset + first], positions[offset + last]
                )


def _utf8_widths(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    is_raw_byte = (code_points >= 0xDC80) & (code_points <= 0xDCFF)
    return np.where(
        is_raw_byte,
        1,
        1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right"),
    )


# Supported formats as (name, magic bytes, decompressor factory).
_COMPRESSIONS = (
    ("gzip", b"\x1f\x8b\x08", lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    ("zlib", (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    ("bzip2", b"BZh", bz2.BZ2Decompressor),
    ("xz", b"\xfd7zXZ\x00", lzma.LZMADecompressor),
    ("zstd", b"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()),
)


def _detect_compression(data: bytes, start: int = 0) -> tuple[str, Callable] | None:
    for name, magic, decompressor_factory in _COMPRESSIONS:
        if data.startswith(magic, start):
            return name, decompressor_factory
    return None


def _decompress(compressed: bytes, most: int) -> bytearray:
    """Decompress up to `most` bytes from one or more concatenated streams, stopping on corruption."""
    content, offset = bytearray(), 0
    with suppress(OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        while len(content) < most and (
            compression := _detect_compression(compressed, offset)
        ):
            name, decompressor = compression[0], compression[1]()
            while (
                len(content) < most
                and offset < len(compressed)
                and not decompressor.eof
            ):
                chunk = compressed[offset : offset + _STEP_BYTES]
                # zstd accepts no output limit, but one chunk completes at most two 128 KB blocks.
                limit_args = () if name == "zstd" else (most - len(content),)
                content += decompressor.decompress(chunk, *limit_args)
                offset += len(chunk) - len(decompressor.unused_data)
    return content[:most]


def _decompress_layer(layer: Layer, max_bytes: int) -> Layer | None:
    """Decompress a layer, or return None if it is not compressed.

    Every output character maps to the source span of the entire input layer.
    """
    with suppress(UnicodeEncodeError):
        compressed = layer.text.encode("utf-8", "surrogateescape")
        if compression := _detect_compression(compressed):
            data = _decompress(compressed, max_bytes + 1)
            text = _decode_utf8(data)
            sources = np.broadcast_to(layer.origin(0, len(layer.text)), (len(text), 2))
            return Layer(
                text,
                (*layer.encodings, compression[0]),
                sources,
                len(data) <= max_bytes,
            )
    return None
