"""WARC records (ISO 28500): parsing, serialisation, digests and file I/O."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple, Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.payloads import GZIP_MAGIC
from cohortspark.sources.files import Folder

WARC_VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_RE = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})\s*$")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BATCH_BYTES = 4 << 20
_PACKED_BYTES = 16 << 10

# Prefix of the placeholder record emitted for bytes that could not be decompressed.
_CORRUPT_GZIP_PREFIX = b"damaged gzip data: "


class Message(NamedTuple):
    """A WARC record or HTTP response, split into its first line, header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Self:
        """Parse a message, unfolding headers and preserving their order, case and duplicates."""
        header, *body = _BLANK_LINE_RE.split(raw, maxsplit=1)
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        first_line, *lines = unfolded.replace("\r", "").split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line, fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lower-cased name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raise ValueError if corrupt."""
    if raw.startswith(_CORRUPT_GZIP_PREFIX):
        raise ValueError(raw.decode(errors="replace"))
    record = Message.parse(raw)
    length = record.by_name().get("content-length", "")
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        raise ValueError("not a WARC record")
    if len(record.body) < int(length):
        raise ValueError("the record is cut short")
    return record._replace(body=record.body[: int(length)])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, adding Content-Length and omitting fields set to None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([WARC_VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with an algorithm label."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def matches_digest(labelled_digest: str | None, content: bytes) -> bool | None:
    """Verify a hex or base32 digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def split_records(file: BinaryIO) -> Iterator[bytes]:
    """Yield the raw records of a plain or gzipped WARC file, which must be seekable.

    Corrupt data is yielded as records that fail to parse. A corrupt gzip member yields a
    placeholder with the number of bytes skipped, and reading resumes at the next member that
    starts a record.
    """
    if not _is_gzipped(file):
        yield from _iter_records(io.BufferedReader(file, _BATCH_BYTES))
        return
    while True:
        reader = _GzipMemberReader(file)
        try:
            yield from _iter_records(io.BufferedReader(reader, _BATCH_BYTES))
            return
        except (EOFError, zlib.error):
            skipped = _seek_member(file, reader.start + 1) - reader.start
            yield _CORRUPT_GZIP_PREFIX + b"%d bytes skipped at offset %d" % (
                skipped,
                reader.start,
            )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members. ``start`` is the current member's file offset.

    A member that fits in one read is returned only after its checksum has been verified.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._packed = b""
        self._member = None
        self.start = file.tell()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        bytes_read = 0
        while bytes_read < len(buffer):
            self._packed = self._packed or self._file.read(_PACKED_BYTES)
            if self._member is None or self._member.eof:
                if bytes_read or not self._packed:
                    break
                # Skip any zero padding between or after members.
                if not (compressed := self._packed.lstrip(b"\0")):
                    self._packed = b""
                    continue
                self._packed, self.start = compressed, self._file.tell() - len(
                    compressed
                )
                self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)
            content = self._member.decompress(self._packed, len(buffer) - bytes_read)
            if not content and not self._packed and not self._member.eof:
                raise EOFError
            self._packed = self._member.unused_data or self._member.unconsumed_tail
            buffer[bytes_read : bytes_read + len(content)] = content
            bytes_read += len(content)
        return bytes_read


def _is_gzipped(file: BinaryIO) -> bool:
    """Detect gzip by magic bytes or, if the header is unknown, by a member that starts a record."""
    prefix = file.read(len(WARC_VERSION))
    if not prefix.startswith((GZIP_MAGIC, b"WARC/")):
        _seek_member(file, 0)
        prefix = file.read(len(GZIP_MAGIC))
    file.seek(0)
    return prefix.startswith(GZIP_MAGIC)


def _seek_member(file: BinaryIO, offset: int) -> int:
    """Seek from ``offset`` to the next gzip member that starts a record, or to EOF."""
    while True:
        file.seek(offset)
        chunk = file.read(_PACKED_BYTES)
        if chunk.startswith(GZIP_MAGIC):
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(chunk, 5)
                    == b"WARC/"
                ):
                    return file.seek(offset)
        if len(chunk) < len(GZIP_MAGIC):
            return file.tell()
        magic_index = chunk.find(GZIP_MAGIC, 1)
        offset += magic_index if magic_index > 0 else len(chunk) - len(GZIP_MAGIC) + 1


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header = bytearray()
    for line in stream:
        if header and line.startswith(b"WARC/"):
            yield bytes(header)
            header.clear()
        if line.strip():
            header += line
        elif header:
            length_match = header.startswith(b"WARC/") and _CONTENT_LENGTH_RE.search(
                bytes(header)
            )
            block = _read_up_to(stream, int(length_match[1])) if length_match else b""
            is_complete = length_match and len(block) == int(length_match[1])
            yield b"".join([header, line, block, RECORD_END if is_complete else b""])
            header.clear()
    if header:
        yield bytes(header)


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while size and (chunk := stream.read(min(size, _BATCH_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def read_warc(spark: SparkSession, path: str, *, streamed: bool = False) -> DataFrame:
    """Read WARC files under a path or glob as rows of ``file``, ``position`` and raw ``record``.

    Each file is read by one task. By default Spark loads the whole file, which works on any file
    system for files up to 2 GB as stored. With ``streamed``, files can be any size and memory use
    depends on the record size. Tasks then open files through PyArrow, which must be able to reach
    the file system from the executors.
    """

    def split_files(batches):
        for batch in batches:
            for row, name in enumerate(batch["path"].to_pylist()):
                with (
                    _opened(name) if streamed else _open_buffer(batch["content"][row])
                ) as file:
                    yield from _iter_record_batches(name, file)

    files = spark.read.format("binaryFile").load(path)
    files = files.select("path") if streamed else files.select("path", "content")
    return files.mapInArrow(split_files, "file string, position long, record binary")


def _opened(uri: str) -> BinaryIO:
    """Open a Hadoop path with PyArrow, URL-encoding it and mapping s3a/s3n schemes to s3."""
    file_system, path = FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=":/@"))
    )
    return file_system.open_input_file(path)


def _open_buffer(content: pa.Scalar) -> BinaryIO:
    return pa.BufferReader(content.as_buffer())


def _iter_record_batches(path: str, file: BinaryIO) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for position, record in enumerate(split_records(file)):
        rows.append({"file": path, "position": position, "record": record})
        batch_bytes += len(record)
        if batch_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def write_warc(records: DataFrame, path: str, *, compressed: bool = True) -> None:
    """Write the non-null values of ``record`` to a new directory, one WARC file per partition.

    With ``compressed``, each record is gzipped separately, as the standard recommends, so it can
    be indexed by offset. Output goes through Spark's text writer, which preserves the bytes and
    commits each file exactly once even if tasks are retried. The writer appends a separator to
    every row, so the trailing bytes common to all rows are stripped and passed as ``lineSep``.
    """

    @F.arrow_udf("binary")
    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_gzip_member(record.as_py()) for record in batch], pa.binary()
        )

    df = records.filter(F.isnotnull("record"))
    line_sep = RECORD_END.decode()
    suffix = ".warc"
    if compressed:
        df = df.select(compress("record").alias("record"))
        line_sep = "\0"
        suffix = ".warc.gz"
    unterminated = F.substr("record", F.lit(1), F.length("record") - len(line_sep))
    df.select(unterminated.cast("string")).write.text(path, "none", lineSep=line_sep)
    output_dir = Folder(records.sparkSession, path)
    for name in output_dir.names("."):
        if name.endswith(".txt"):
            output_dir.move(name, name.removesuffix(".txt") + suffix)


def _compress_gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The last byte is the high byte of the uncompressed size, which is zero below 16 MB. If it is
    non-zero, an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member
