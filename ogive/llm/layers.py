"""Decode nested encodings one layer at a time, mapping decoded bytes back to their source offsets."""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import zstandard

MAX_DECOMPRESSED_BYTES = 16 << 20
# Compressed input is read in chunks of this size. Zstandard has no output limit option, but one chunk yields at most 8 MB.
DECOMPRESS_CHUNK_BYTES = 256

# RE2 patterns. Any text that a decoder applies to matches at least one of them.
ENCODING_PREFILTERS = (
    r"%[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}",
    r"\\[uUx][0-9A-Fa-f]{2}|\\[\"'/]|&#?\w{2,8};",
    r"[\x{0}\x{AD}\x{200B}-\x{200D}\x{2060}\x{FEFF}-\x{FF7F}]",
    r"[A-Za-z0-9+/_-]{16}",
)

_PERCENT_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
# Form encoding writes spaces as plus signs. Only those next to an escaped colon or equals sign can hide an assignment.
_FORM_SEPARATOR = re.compile(rb"(?<!\+)\++%3[ADad]\+*|%3[ADad]\++")
_UNICODE_ESCAPE = re.compile(
    rb"""[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\["'/\\]|&#?\w{2,8};"""
)
# UTF-8 sequences for the soft hyphen, zero-width characters and full-width ASCII forms.
_OBFUSCATED_CHAR = re.compile(
    rb"\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xef[\xbc\xbd][\x80-\xbf]"
)
# ASCII text encoded as UTF-16 in either byte order, starting at the first non-zero byte.
_UTF16 = re.compile(rb"(?:[\t-\r -~]\x00){11,}[\t-\r -~]?")
# Standard or URL-safe base64, optionally line-wrapped as in MIME messages and key files.
_BASE64 = re.compile(
    rb"(?<![\w+/-])(?=[\w+/-]{16})(?:[\w+/-]{60,76}\r?\n)*[\w+/-]+={0,2}"
)
_WORD = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+")
_PRINTABLE = re.compile(rb"[\x20-\x7e]{12}")
_URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")

ByteRange = tuple[int, int]


class DecompressionLimitError(Exception):
    """Raised when decompressed data exceeds :data:`MAX_DECOMPRESSED_BYTES`."""


@dataclass(frozen=True)
class Layer:
    """The bytes produced by applying ``decoder`` to ``parent``. The root layer has no parent and holds the original text."""

    data: bytes
    decoder: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], ByteRange] | None = None

    def locate(self, start: int, end: int) -> ByteRange:
        """Map a byte range in this layer to its source range in the original text."""
        for layer in self.lineage():
            start, end = layer.to_parent(start, end)
        return start, end

    def lineage(self) -> Iterator["Layer"]:
        """Yield this layer and its ancestors, innermost first, excluding the root."""
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent

    @property
    def path(self) -> str:
        """The decoder chain that produced this layer, outermost first, such as ``url>base64>gzip``."""
        return ">".join(reversed([layer.decoder for layer in self.lineage()]))


def unwrap(layer: Layer) -> Iterator[Layer]:
    """Yield every layer produced by applying a single decoding step to ``layer``."""
    if b"%" in layer.data:
        yield from _decode_escaped_lines(
            layer,
            "url",
            _PERCENT_ESCAPE,
            lambda escape: bytes.fromhex(escape[1:].decode()),
        )
        yield from _decode_escaped_lines(
            layer,
            "form",
            _FORM_SEPARATOR,
            lambda separator: separator.replace(b"+", b" "),
        )
    yield from _decode_escaped_lines(layer, "unicode", _UNICODE_ESCAPE, _decode_escape)
    yield from _decode_escaped_lines(
        layer, "unicode", _OBFUSCATED_CHAR, _normalize_character
    )
    if b"\x00" in layer.data:
        yield from (
            _decode_utf16(layer, match) for match in _UTF16.finditer(layer.data)
        )
    yield from _decode_base64(layer)
    yield from _decompress_layer(layer)


def _decode_escape(escape: bytes) -> bytes:
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if len(escape) == 2:
        return escape[1:]
    code_point = int(escape[2:], 16)
    return (
        bytes([code_point])
        if escape.startswith(b"\\x")
        else chr(code_point).encode(errors="replace")
    )


def _normalize_character(disguised: bytes) -> bytes:
    return unicodedata.normalize("NFKC", disguised.decode()).encode(
        "ascii", errors="ignore"
    )


def _decode_escaped_lines(
    layer: Layer, decoder: str, pattern: re.Pattern, decode_fn: Callable[[bytes], bytes]
) -> Iterator[Layer]:
    """Yield one layer per line with escapes. It holds the whole line, because a secret may be only partly escaped."""
    data, end = layer.data, 0
    while first_match := pattern.search(data, end):
        start = data.rfind(b"\n", 0, first_match.start()) + 1
        end = data.find(b"\n", first_match.end()) + 1 or len(data)
        parts = []
        escape_spans = [(0, 0, start, start)]
        read_pos = start
        write_pos = 0
        for match in pattern.finditer(data, start, end):
            plain = data[read_pos : match.start()]
            decoded = decode_fn(match[0])
            parts += [plain, decoded]
            read_pos = match.end()
            write_pos = write_pos + len(plain) + len(decoded)
            escape_spans.append((write_pos - len(decoded), write_pos, *match.span()))
        yield Layer(
            b"".join([*parts, data[read_pos:end]]),
            decoder,
            layer,
            _make_escape_offset_mapper(escape_spans),
        )


def _make_escape_offset_mapper(
    escape_spans: list[tuple[int, int, int, int]],
) -> Callable[[int, int], ByteRange]:
    """Return a function that maps decoded ranges to source ranges, given each escape's decoded and source span."""

    def to_source_range(position: int) -> ByteRange:
        _, decoded_end, start, end = escape_spans[
            bisect_right(escape_spans, position, key=lambda escape: escape[0]) - 1
        ]
        offset = position - decoded_end
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    return lambda start, end: (to_source_range(start)[0], to_source_range(end - 1)[1])


def _decode_utf16(layer: Layer, match: re.Match) -> Layer:
    match_start, match_end = match.span()
    return Layer(
        match[0][::2],
        "utf16",
        layer,
        lambda start, end: (
            match_start + 2 * start,
            min(match_start + 2 * end, match_end),
        ),
    )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run and yield the results that look like text or compressed data.

    A run may start with characters that are not part of the payload, as in a URL path, so all four alignments are tried.
    """
    for match in _BASE64.finditer(layer.data):
        if _WORD.fullmatch(match[0]):
            continue
        encoded = match[0].translate(_URLSAFE_TO_STANDARD_BASE64, b"\r\n=")
        for alignment in range(4):
            usable_end = len(encoded) - ((len(encoded) - alignment) % 4 == 1)
            data = base64.b64decode(encoded[alignment:usable_end] + b"==")
            if (
                _PRINTABLE.search(_OBFUSCATED_CHAR.sub(b"?", data))
                or _UTF16.search(data)
                or _detect_compression(data)
            ):
                yield Layer(
                    data,
                    "base64",
                    layer,
                    _make_base64_offset_mapper(match, alignment, len(data)),
                )


def _make_base64_offset_mapper(
    match: re.Match, alignment: int, decoded_length: int
) -> Callable[[int, int], ByteRange]:
    """Return a function that maps decoded ranges to the base64 characters that encode them."""
    line_breaks = [
        newline.start() - i
        for i, newline in enumerate(re.finditer(rb"[\r\n]", match[0]))
    ]

    def to_source_offset(char_index: int) -> int:
        return (
            match.start()
            + alignment
            + char_index
            + bisect_right(line_breaks, alignment + char_index)
        )

    return lambda start, end: (
        to_source_offset(4 * start // 3),
        (
            to_source_offset((4 * end - 1) // 3) + 1
            if end < decoded_length
            else match.end()
        ),
    )


def _detect_compression(data: bytes, start: int = 0) -> str | None:
    return next(
        (
            codec
            for codec, (signatures, _) in _COMPRESSION_FORMATS.items()
            if data.startswith(signatures, start)
        ),
        None,
    )


def _decompress_layer(layer: Layer) -> Iterator[Layer]:
    """Decompress and concatenate the members at the start of ``layer``. Every output range maps to the whole layer."""
    content, position = bytearray(), 0
    while codec := _detect_compression(layer.data, position):
        member, position = _decompress_member(
            codec, layer.data, position, MAX_DECOMPRESSED_BYTES - len(content)
        )
        content += member
    if content:
        yield Layer(
            bytes(content),
            _detect_compression(layer.data),
            layer,
            lambda *_: (0, len(layer.data)),
        )


def _decompress_member(
    codec: str,
    data: bytes,
    start: int,
    max_bytes: int,
    chunk_size: int = DECOMPRESS_CHUNK_BYTES,
) -> tuple[bytes, int]:
    """Return the content and end offset of the member at ``start``. A corrupt member is decompressed up to the error."""
    decompressor = _COMPRESSION_FORMATS[codec][1]()
    content = bytearray()
    limit_args = () if codec == "zstd" else (max_bytes + 1,)
    for position in range(start, len(data), chunk_size):
        chunk = data[position : position + chunk_size]
        try:
            content += decompressor.decompress(chunk, *limit_args)
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            # A failed chunk produces no output, so retry byte by byte to recover more data.
            return (
                _decompress_member(codec, data, start, max_bytes, 1)
                if chunk_size > 1
                else (content, len(data))
            )
        if len(content) > max_bytes:
            raise DecompressionLimitError(codec)
        if decompressor.eof:
            return content, position + len(chunk) - len(decompressor.unused_data)
    return content, len(data)


# Magic bytes and decompressor factory for each format.
_COMPRESSION_FORMATS = {
    "gzip": ((b"\x1f\x8b\x08",), partial(zlib.decompressobj, 31)),
    "zlib": ((b"x\x01", b"x^", b"x\x9c", b"x\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ\x00",), lzma.LZMADecompressor),
    "zstd": (
        (b"\x28\xb5\x2f\xfd",),
        lambda: zstandard.ZstdDecompressor().decompressobj(),
    ),
}
