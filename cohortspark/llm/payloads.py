"""Incrementally decode HTTP response bodies to text.

Decoding is best-effort: each step emits what it can read and records failures in an ``errors`` set.
"""

import codecs
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain

GZIP_MAGIC = b"\x1f\x8b\x08"
CONTENT_CODINGS = ("identity", "gzip", "x-gzip", "deflate")

_CHUNK_SIZE_RE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_RE = re.compile(rb"\r?\n")
_TRAILERS_RE = re.compile(rb"(?:[\w-]+:[^\n]*+\n)*+\s*+")
_PADDING = b"\0\r\n"
_INPUT_BYTES = 64 << 10

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Charset labels that browsers resolve differently from Python, usually to a superset encoding.
_WEB_ENCODING_ALIASES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "x-user-defined": "cp1252",
    "iso-8859-8-i": "iso8859-8",
    "iso8859-9": "cp1254",
    "iso8859-11": "cp874",
    "tis-620": "cp874",
    "windows-874": "cp874",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
    "x-sjis": "cp932",
    "utf-16": "utf-16-le",
}
_WEB_ENCODING_RE = re.compile(
    r"utf-8|utf-16-.e|cp\d+|(iso8859|iso2022|koi8|mac|euc|gb|big5).+"
)


def decode_chunked_body(body: bytes, errors: set[str]) -> bytes:
    """Decode chunked transfer encoding. A body the crawler already de-chunked is returned as is."""
    chunks, position = [], 0
    while header := _CHUNK_SIZE_RE.match(body, position):
        size = int(header[1], 16)
        if not size:
            if _TRAILERS_RE.fullmatch(body, header.end()):
                return b"".join(chunks)
            break
        end = min(header.end() + size, len(body))
        terminator = _LINE_END_RE.match(body, end)
        if not terminator and end < len(body) - 1:
            break
        chunks.append(body[header.end() : end])
        position = terminator.end() if terminator else len(body)
    if not chunks:
        return body
    errors.add("the chunked body is cut short or damaged")
    remainder = body[position:]
    return b"".join(chunks) + (
        b"" if _CHUNK_SIZE_RE.fullmatch(remainder + b"\n") else remainder
    )


def unpacked(
    payload: bytes, codings: list[str], chunk_size: int, errors: set[str]
) -> Iterator[bytes]:
    """Decode ``CONTENT_CODINGS`` into chunks of ``chunk_size`` bytes; the last may be shorter."""
    chunks = _cut([payload], _INPUT_BYTES)
    for coding in reversed(codings):
        if coding != "identity":
            chunks = _decompress_stream(chunks, coding, errors)
    return _cut(chunks, chunk_size)


def detect_bom_encoding(prefix: bytes) -> str | None:
    """Return the encoding indicated by a leading byte-order mark, if any."""
    return next(
        (name for bom, name in _BYTE_ORDER_MARKS.items() if prefix.startswith(bom)),
        None,
    )


def web_encoding(label: str) -> str | None:
    """Resolve a charset label to the encoding a browser would use, or None if unsupported."""
    with suppress(LookupError, ValueError):
        name = _WEB_ENCODING_ALIASES.get(label.lower()) or codecs.lookup(label).name
        name = _WEB_ENCODING_ALIASES.get(name, name)
        if _WEB_ENCODING_RE.fullmatch(name):
            return name
    return None


def decode_text_stream(
    chunks: Iterable[bytes], encoding: str, errors: set[str]
) -> Iterator[tuple[str, bool]]:
    """Yield ``(text, is_last)`` for each chunk. Invalid bytes are replaced with U+FFFD."""
    decoder = codecs.getincrementaldecoder(encoding)()
    chunks = iter(chunks)
    chunk = next(chunks, b"")
    for next_chunk in chain(chunks, [None]):
        state = decoder.getstate()
        is_last = next_chunk is None
        try:
            text = decoder.decode(chunk, is_last)
        except UnicodeError:
            errors.add(f"some bytes are not {encoding}")
            decoder.errors = "replace"
            decoder.setstate(state)
            text = decoder.decode(chunk, is_last)
        yield text, is_last
        chunk = next_chunk


def _cut(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= size:
            yield bytes(buffer[:size])
            del buffer[:size]
    if buffer:
        yield bytes(buffer)


def _decompress_stream(
    chunks: Iterator[bytes], coding: str, errors: set[str]
) -> Iterator[bytes]:
    """Decompress a gzip, zlib or raw deflate stream, which may have multiple members.

    Servers mislabel these formats, so the format is detected from the leading bytes.
    """
    wbits, stream = None, None
    try:
        for data in chunks:
            while data:
                if stream is None or stream.eof:
                    wbits = wbits or _detect_zlib_wbits(data)
                    stream = zlib.decompressobj(wbits)
                yield stream.decompress(data, _INPUT_BYTES)
                data = (
                    stream.unused_data.lstrip(_PADDING)
                    if stream.eof
                    else stream.unconsumed_tail
                )
        if stream is not None and not stream.eof:
            yield stream.flush()
        if stream is None or stream.eof:
            return
    except zlib.error:
        pass
    errors.add(f"broken {coding} payload")


def _detect_zlib_wbits(prefix: bytes) -> int:
    has_zlib_header = prefix[0] % 16 == 8 and int.from_bytes(prefix[:2]) % 31 == 0
    has_header = has_zlib_header or prefix.startswith(GZIP_MAGIC)
    return 32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
