"""Derive metadata and plain-text records from WARC responses, without a shuffle.

Both derivatives reference their response in ``WARC-Refers-To``, and the metadata record references
the text record in ``WARC-Concurrent-To``. IDs and dates are derived deterministically from the
response, so reruns and task retries produce identical bytes.
"""

import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.llm import payloads
from cohortspark.llm.arrays import slice_by_bytes
from cohortspark.llm.warc import (
    Message,
    digest,
    format_record,
    matches_digest,
    parse_record,
)
from cohortspark.llm.web_pages import (
    ParsedPage,
    PageParser,
    detect_markup_encoding,
    get_header_encoding,
)

# Payloads are decompressed and converted in segments of this size.
SEGMENT_BYTES = 16 << 20

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_SLICE_BYTES = 2 << 20
_CHARSET_SEARCH_STEP = 4096
_DERIVATIVES_SCHEMA = """
    record_type string, record_id string, refers_to string, target_uri string, block_digest string,
    source_block_digest string, source_payload_digest string, source_intact boolean,
    problem string, record binary
"""


def build_derivatives(
    records: DataFrame, keep: Sequence[str] = (), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a ``metadata`` row for each response in the ``record`` column, plus a ``conversion``
    row if the payload is HTML or plain text of any length, including empty.

    Each row has the passthrough columns in ``keep``, the serialised new ``record``, and its
    ``record_type``, ``record_id``, ``refers_to``, ``target_uri`` and ``block_digest``. The
    response's digests are copied, or computed if missing; ``source_intact`` indicates whether the
    declared digests match. The metadata is JSON containing all WARC and HTTP headers in order,
    plus the title, links and meta tags.

    If a decompressed payload exceeds ``segment_bytes``, both derivatives are split into
    ``continuation`` records, as defined by the standard. Concatenating their blocks gives the full
    text and one JSON line per segment, respectively.

    Other record types are skipped, and records are not deduplicated. A null or corrupt record
    produces one row with only ``problem`` set. A corrupt payload is converted as far as possible,
    with the error reported in ``problem``. A missing response ID is derived from the record's
    bytes. Passthrough columns that collide with an output column are prefixed with ``input_``.
    """
    schema = StructType.fromDDL(_DERIVATIVES_SCHEMA)
    keep_names = _resolve_passthrough_columns(keep, schema.names)
    arrow_schema = to_arrow_schema(schema)

    def derive_batches(batches):
        for batch in batches:
            for source_indices, rows in _iter_derivative_batches(
                batch["record"], segment_bytes
            ):
                passthrough = [
                    column.take(source_indices) for column in batch.columns[:-1]
                ]
                derived = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.record_batch(
                    passthrough + derived.columns,
                    names=[*keep_names, *arrow_schema.names],
                )

    record_col = F.coalesce(F.col("record").cast("binary"), F.lit(b"")).alias("record")
    df = records.select(*keep, record_col).toDF(*keep_names, "record")
    return df.mapInArrow(
        derive_batches, StructType(df.schema.fields[:-1] + schema.fields)
    )


def _resolve_passthrough_columns(
    keep: Sequence[str], reserved_names: Sequence[str]
) -> list[str]:
    names = []
    used_names = {*reserved_names, *(name.lower() for name in keep)}
    for name in keep:
        if name.lower() in reserved_names:
            while name.lower() in used_names:
                name = f"input_{name}"
        names.append(name)
    return names


def _iter_derivative_batches(
    records: pa.Array, segment_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield (source indices, rows) in size-bounded batches, regardless of decompressed size."""
    source_indices, rows, batch_bytes = [], [], 0
    for row_slice in slice_by_bytes(records, _SLICE_BYTES):
        for source_index, raw in enumerate(
            records[row_slice].to_pylist(), row_slice.start
        ):
            for row in derive_rows(raw, segment_bytes):
                source_indices.append(source_index)
                rows.append(row)
                batch_bytes += len(row.get("record", b""))
                if batch_bytes > _SLICE_BYTES:
                    yield source_indices, rows
                    source_indices, rows, batch_bytes = [], [], 0
    if rows:
        yield source_indices, rows


def derive_rows(raw: bytes, segment_bytes: int = SEGMENT_BYTES) -> Iterator[dict]:
    """Yield the ``build_derivatives`` output rows for a single record."""
    try:
        record = parse_record(raw)
    except ValueError as error:
        yield {"problem": str(error)}
        return
    if record.by_name().get("warc-type", "").lower() != "response":
        return
    response = _Response(record, raw)
    conversion = _Derivative(response, "conversion", "text/plain; charset=utf-8")
    metadata = _Derivative(response, "metadata", "application/json")
    fields = response.headers()
    for page, is_last in response.pages(segment_bytes):
        fields["page"] = page and {
            "title": page.title,
            "metas": page.metas,
            "links": page.links,
        }
        line = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
        yield metadata.segment(
            line if is_last else f"{line}\n", is_last, page and conversion.id
        )
        if page:
            yield conversion.segment(page.text, is_last)
        fields = {}


class _Response:
    """A WARC response record and the HTTP message in its content block, if any."""

    def __init__(self, record: Message, raw: bytes):
        self._record = record
        self.warc = record.by_name()
        self.problems = set()
        self.id = self.warc.get("warc-record-id") or _make_record_id(digest(raw))
        if record.body.startswith(b"HTTP/"):
            self._http = Message.parse(record.body)
            self._headers = self._http.by_name()
        else:
            self._http = Message("", [], record.body)
            self._headers = {"content-type": self.warc.get("content-type", "")}
        self._payload = self._http.body
        if "chunked" in self._headers.get("transfer-encoding", "").lower():
            self._payload = payloads.decode_chunked_body(self._payload, self.problems)
        self._codings = (
            self._headers.get("content-encoding", "").lower().replace(",", " ").split()
        )
        self.digests = self._source_digests()

    def headers(self) -> dict:
        return {
            "warc_headers": self._record.fields,
            "http_status": self._http.first_line,
            "http_headers": self._http.fields,
            "payload_bytes": len(self._payload),
            **self.digests,
        }

    def pages(self, segment_bytes: int) -> Iterator[tuple[ParsedPage | None, bool]]:
        """Yield (page, is_last) per segment, or just (None, True) if text cannot be extracted."""
        content_type = self._headers.get("content-type", "")
        media_type = content_type.partition(";")[0].strip().lower()
        is_html = media_type in _HTML_TYPES
        encoding = (is_html or media_type == "text/plain") and self._encoding(
            content_type, is_html
        )
        if not encoding:
            yield None, True
            return
        parser = PageParser()
        chunks = self._content(segment_bytes)
        for text, is_last in payloads.decode_text_stream(
            chunks, encoding, self.problems
        ):
            yield parser.read(text, is_last) if is_html else ParsedPage(text), is_last

    def _content(self, chunk_bytes: int) -> Iterator[bytes]:
        return payloads.unpacked(
            self._payload, self._codings, chunk_bytes, self.problems
        )

    def _encoding(self, content_type: str, is_html: bool) -> str | None:
        """Detect the encoding from the BOM, header or markup, in that order, defaulting to UTF-8.

        Return None if the payload is unreadable.
        """
        if unknown := [
            name for name in self._codings if name not in payloads.CONTENT_CODINGS
        ]:
            self.problems.add(f"unknown content coding {unknown[0]}")
            return None
        first_chunk = next(self._content(_CHARSET_SEARCH_STEP), b"")
        if not first_chunk and self.problems:
            return None
        encoding = payloads.detect_bom_encoding(first_chunk) or get_header_encoding(
            content_type
        )
        if not encoding and is_html:
            encoding = detect_markup_encoding(self._content(_CHARSET_SEARCH_STEP))
        return encoding or "utf-8"

    def _source_digests(self) -> dict:
        block_hash, payload_hash = map(
            self.warc.get, ("warc-block-digest", "warc-payload-digest")
        )
        # Crawlers differ on whether the payload is hashed before or after transfer decoding.
        checks = {
            matches_digest(block_hash, self._record.body),
            matches_digest(payload_hash, self._payload)
            or matches_digest(payload_hash, self._http.body),
        }
        return {
            "source_block_digest": block_hash or digest(self._record.body),
            "source_payload_digest": payload_hash or digest(self._payload),
            "source_intact": None if checks == {None} else False not in checks,
        }


class _Derivative:
    """A logical record derived from a response, which may span multiple segments."""

    def __init__(self, response: _Response, kind: str, media_type: str):
        self._response = response
        self._kind = kind
        self._media_type = media_type
        self.id = _make_record_id(f"{kind} {response.id}")
        self._segments = self._length = 0

    def segment(
        self, text: str, is_last: bool, concurrent_id: str | None = None
    ) -> dict:
        """Build the row for the next segment. Single-segment records omit the segment headers."""
        response = self._response
        block = text.encode(errors="replace")
        self._segments, self._length = self._segments + 1, self._length + len(block)
        is_first = self._segments == 1
        row = {
            "record_type": self._kind if is_first else "continuation",
            "record_id": (
                self.id if is_first else _make_record_id(f"{self._segments} {self.id}")
            ),
            "refers_to": response.id,
            "target_uri": response.warc.get("warc-target-uri"),
            "block_digest": digest(block),
            "problem": "; ".join(sorted(response.problems)) or None,
        }
        fields = {
            "WARC-Type": row["record_type"],
            "WARC-Record-ID": row["record_id"],
            "WARC-Date": response.warc.get("warc-date"),
            "WARC-Target-URI": row["target_uri"],
            "WARC-Block-Digest": row["block_digest"],
            "WARC-Segment-Number": None if is_first and is_last else self._segments,
        }
        if is_first:
            fields["WARC-Refers-To"], fields["WARC-Concurrent-To"] = (
                response.id,
                concurrent_id,
            )
            fields["Content-Type"] = self._media_type
        else:
            fields["WARC-Segment-Origin-ID"] = self.id
            fields["WARC-Segment-Total-Length"] = self._length if is_last else None
        return row | response.digests | {"record": format_record(fields, block)}


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
