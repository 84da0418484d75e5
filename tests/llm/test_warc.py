"""Tests for WARC I/O and derivatives. All pages and records, even corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import tracemalloc
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from cohortspark.llm.queries import archive_derivatives
from cohortspark.llm.warc import (
    format_record,
    parse_record,
    read_warc,
    split_records,
    write_warc,
)
from cohortspark.llm.warc_derivatives import build_derivatives, derive_rows
from cohortspark.llm.web_pages import (
    BLOCK_TAGS,
    LINK_ATTRIBUTES,
    PageParser,
    parse_html,
)
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows, get_physical_plan

PAGE = """<!DOCTYPE html><html><head><title> A &amp; B </title><meta name=author content='N. N.'>
<style>p {}</style><script>var end = "</p>";</script></head><body><!-- <p>hidden</p> -->
<h1>Caf&eacute;</h1><P>One <b>bo</b>ld   word, 1 < 2<br>and <a title="a>b" HREF="/x?a=1&amp;b">a
<i>link</i></a> after<p>unclosed"""
TEXT = "Café\nOne bold word, 1 < 2\nand a link after\nunclosed"
HTML_CONTENT_TYPE = "Content-Type: text/html"
GZIP = "Content-Encoding: gzip"
CHUNKED = "Transfer-Encoding: chunked"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(body: bytes, *headers: str, **fields: str | None) -> bytes:
    headers = headers or (
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
    )
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    defaults = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2020-02-02T00:00:00Z",
        "WARC-Target-URI": "https://example.com/é",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(body),
    }
    return format_record(
        defaults | {name.replace("_", "-"): v for name, v in fields.items()}, block
    )


def split_warc_bytes(content: bytes) -> list[bytes]:
    return list(split_records(io.BytesIO(content)))


def convert_to_text(raw_record: bytes) -> str:
    _, conversion = derive_rows(raw_record)
    return parse_record(conversion["record"]).body.decode()


def test_derivatives_are_linked_and_preserve_source_headers_and_digests():
    source = response(PAGE.encode())
    metadata, conversion = (parse_record(row["record"]) for row in derive_rows(source))
    for record in (metadata, conversion):
        fields = dict(record.fields)
        assert fields["WARC-Refers-To"] == "<urn:test:1>"
        assert fields["WARC-Target-URI"] == "https://example.com/é"
        assert fields["WARC-Date"] == "2020-02-02T00:00:00Z"
        assert fields["WARC-Block-Digest"] == sha1(record.body)
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )
    assert conversion.body.decode() == TEXT

    metadata_json = json.loads(metadata.body)
    assert (
        list(map(tuple, metadata_json["warc_headers"])) == parse_record(source).fields
    )
    assert metadata_json["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]
    assert metadata_json["source_payload_digest"] == sha1(PAGE.encode())
    assert metadata_json["page"] == {
        "title": "A & B",
        "metas": [{"name": "author", "content": "N. N."}],
        "links": [{"tag": "a", "url": "/x?a=1&b", "text": "a link"}],
    }


def test_declared_digests_are_verified_and_missing_digests_computed():
    minimal = response(
        b"page", WARC_Block_Digest=None, WARC_Payload_Digest=None, WARC_Record_ID=None
    )
    sources = [response(b"page"), response(b"page").replace(b"page", b"edit"), minimal]
    rows = [next(derive_rows(source)) for source in sources]
    assert [row["source_intact"] for row in rows] == [True, False, None]
    assert {row["source_payload_digest"] for row in rows} == {sha1(b"page")}
    assert rows[2]["refers_to"].startswith("<urn:uuid:")


def test_decodes_http_encodings_and_charsets():
    gzipped = gzip.compress("<p>café".encode("latin-1"))
    chunks = b"".join(
        b"%x\r\n%b\r\n" % (len(c), c) for c in (gzipped[:9], gzipped[9:], b"")
    )
    encoding_headers = ("Transfer-Encoding: chunked", "content-encoding: GZIP")
    folded_header = "Content-Type: text/html;\r\n charset=iso-8859-1"
    assert convert_to_text(response(chunks, folded_header, *encoding_headers)) == "café"
    assert convert_to_text(response('<meta charset="cp1252">€'.encode("cp1252"))) == "€"
    assert convert_to_text(response("é".encode("utf-16"))) == "é"
    assert (
        convert_to_text(response(b"<b> \xff", "Content-Type: text/plain; charset=hex"))
        == "<b> �"
    )


@pytest.mark.parametrize(("coding", "problem"), [("gzip", "broken"), ("br", "unknown")])
def test_emits_metadata_when_decompression_fails(coding, problem):
    (row,) = derive_rows(
        response(b"\xffjunk", HTML_CONTENT_TYPE, f"Content-Encoding: {coding}")
    )
    assert row["record_type"] == "metadata" and problem in row["problem"]


@pytest.mark.parametrize(
    ("body", "header", "text", "problem"),
    [
        (
            b"<!--%b--><meta charset=cp1251>\xcf\xf0\xe8" % (b"x" * 99_999),
            HTML_CONTENT_TYPE,
            "При",
            None,
        ),
        (
            b"<!-- <meta charset=cp1251> --><p>charset=gbk \xc3\xa9",
            HTML_CONTENT_TYPE,
            "charset=gbk é",
            None,
        ),
        (
            b'<meta http-equiv=Content-Type content="text/html;charset=latin1">\x80',
            HTML_CONTENT_TYPE,
            "€",
            None,
        ),
        (b'<?xml version="1.0" encoding="koi8-r"?>\xf0', HTML_CONTENT_TYPE, "П", None),
        (b'<meta charset="utf-16">plain', HTML_CONTENT_TYPE, "plain", None),
        (b"caf\xe9!", HTML_CONTENT_TYPE, "caf\ufffd!", "not utf-8"),
        (
            b'<head><script src="a.js"/><title/></head><p>shown',
            HTML_CONTENT_TYPE,
            "shown",
            None,
        ),
        (
            b"a<pre>if x:\n    <b>y</b>  = 1</pre>b  c",
            HTML_CONTENT_TYPE,
            "a\nif x:\n    y  = 1\nb c",
            None,
        ),
        (
            b"&#%b;&#%b65;" % (b"9" * 5000, b"0" * 5000),
            HTML_CONTENT_TYPE,
            "\ufffdA",
            None,
        ),
        (gzip.compress(b"one ") + gzip.compress(b"two"), GZIP, "one two", None),
        (
            gzip.compress(b"all but the checksum")[:-8],
            GZIP,
            "all but the checksum",
            "broken",
        ),
        (zlib.compress(b"framed"), "Content-Encoding: deflate", "framed", None),
        (zlib.compress(b"bare", wbits=-15), "Content-Encoding: deflate", "bare", None),
        (gzip.compress(gzip.compress(b"twice")), f"{GZIP}, gzip", "twice", None),
        (b"0 results were found\nat all", CHUNKED, "0 results were found at all", None),
        (b"0\nresults", CHUNKED, "0 results", None),
        (b"3;x=y\r\none\r\n0\r\nExpires: never\r\n\r\n", CHUNKED, "one", None),
        (b"4\r\none \r\n1f\r\ntw", CHUNKED, "one tw", "cut short"),
        (b"3\r\none\r\n1f", CHUNKED, "one", "cut short"),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_edge_case_responses_preserve_text_and_report_errors(
    body, header, text, problem
):
    source = response(body, HTML_CONTENT_TYPE, header)
    assert convert_to_text(source) == text
    for row in derive_rows(source):
        assert problem in row["problem"] if problem else row["problem"] is None


def test_incremental_parsing_is_independent_of_chunk_boundaries():
    rng = random.Random(3)
    tokens = [
        *PAGE.split(" "),
        *"< > / ' \" = - ! & # ; <pre> </pre> <!-- --> <title>".split(),
        " ",
    ]
    for _ in range(2000):
        markup, chunk_size = "".join(rng.choices(tokens, k=30)), rng.randint(1, 20)
        parser, offsets = PageParser(), range(0, len(markup), chunk_size)
        chunks = [
            parser.read(markup[i : i + chunk_size], i == offsets[-1]) for i in offsets
        ]
        expected = parse_html(markup)
        assert "".join(chunk.text for chunk in chunks) == expected.text
        assert [link for chunk in chunks for link in chunk.links] == expected.links
        assert [meta for chunk in chunks for meta in chunk.metas] == expected.metas
        assert {chunk.title for chunk in chunks} | {None} == {expected.title, None}


def test_highly_compressed_payload_is_fully_converted_in_segments():
    line = f"<p>{'é' * 5000} <a href=/next>more</a>"
    line_count = 4000
    source = response(
        gzip.compress(line.encode() * line_count, 1), HTML_CONTENT_TYPE, GZIP
    )
    block_hashes, origin_ids, link_count = {}, [], 0
    tracemalloc.start()
    for index, row in enumerate(derive_rows(source, segment_bytes=1 << 20)):
        record = parse_record(row["record"])
        fields = record.by_name()
        origin_ids.append(fields.get("warc-segment-origin-id", row["record_id"]))
        assert (
            int(fields["warc-segment-number"]) == index // 2 + 1
            and row["problem"] is None
        )
        assert (row["record_type"] == "continuation") == (index > 1)
        block_hashes.setdefault(origin_ids[-1], hashlib.sha256()).update(record.body)
        link_count += 0 if index % 2 else len(json.loads(record.body)["page"]["links"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected_text = "\n".join([f"{'é' * 5000} more"] * line_count).encode()
    assert peak_bytes < 20 << 20 and len(block_hashes) == 2 and link_count == line_count
    assert (
        block_hashes[origin_ids[1]].digest() == hashlib.sha256(expected_text).digest()
    )
    assert int(fields["warc-segment-total-length"]) == len(expected_text)


def test_corrupt_gzip_member_affects_only_one_record():
    records = [response(b"page %d" % i) for i in range(30)]
    members = [gzip.compress(record) for record in records]
    for corrupt_index in (0, 10, 29):
        start = sum(map(len, members[:corrupt_index]))
        size = len(members[corrupt_index])
        # Skip gzip header bytes 4 to 9 (MTIME, XFL and OS), which do not affect decompression.
        for offset in (*range(4), *range(10, size)):
            corrupted = bytearray(b"".join(members))
            corrupted[start + offset] ^= 0xFF
            actual = split_warc_bytes(bytes(corrupted))
            (row,) = derive_rows(actual.pop(corrupt_index))
            assert actual == records[:corrupt_index] + records[corrupt_index + 1 :]
            assert row["problem"].endswith(f" {size} bytes skipped at offset {start}")


class ReferenceParser(HTMLParser):
    """Extract a page's text and link URLs using the standard library's HTML parser."""

    def __init__(self, markup: str):
        super().__init__()
        self.blocks = [""]
        self.urls = []
        self.hidden = None
        self.feed(markup)
        self.close()
        self.text = "\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        self.hidden = (
            tag if tag in ("script", "style", "template", "title") else self.hidden
        )
        self.urls += filter(None, [dict(attributes).get(LINK_ATTRIBUTES.get(tag))])

    def handle_endtag(self, tag):
        self.hidden = None if tag == self.hidden else self.hidden
        self.blocks += [""] * (tag in BLOCK_TAGS)

    def handle_data(self, data):
        self.blocks[-1] += "" if self.hidden else data


def test_archive_derivatives_match_reference_parser(spark, small_data, tmp_path):
    pages = (
        pq.read_table(f"{small_data}/pages.parquet")["html"].fill_null("").to_pylist()
    )
    records = [
        response(
            page.encode(),
            f"{HTML_CONTENT_TYPE}; charset=utf-8",
            WARC_Record_ID=f"<urn:test:{i}>",
        )
        for i, page in enumerate(pages)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = archive_derivatives(spark, str(tmp_path)).collect()
    assert (
        len({(row.position, row.record_type) for row in rows})
        == len(rows)
        == 2 * len(pages)
    )
    for row in rows:
        page, block = pages[row.position], parse_record(bytes(row.record)).body
        assert (row.refers_to, row.problem) == (f"<urn:test:{row.position}>", None)
        assert (row.source_payload_digest, row.block_digest) == (
            sha1(page.encode()),
            sha1(block),
        )
        if row.record_type == "conversion":
            assert block.decode() == ReferenceParser(page).text
        else:
            links = json.loads(block)["page"]["links"]
            assert [link["url"] for link in links] == ReferenceParser(page).urls


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<a b= ", "</"]
)
def test_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_html("text" + opening * 200_000).text == "text"


def test_splits_uncompressed_gzipped_and_corrupt_files():
    records = [
        response(b"a\r\n\r\nWARC/1.1\r\n"),
        response(b""),
        response(bytes(range(256))),
    ]
    uncompressed = b"".join(records)
    per_record_gzip = b"".join(map(gzip.compress, records))
    for content in (uncompressed, gzip.compress(uncompressed), per_record_gzip):
        assert split_warc_bytes(content) == records
    assert split_warc_bytes(b"junk\r\n" + uncompressed) == [b"junk\r\n", *records]
    for truncated in (uncompressed[:-6], per_record_gzip[:-30]):
        *complete_records, remainder = split_warc_bytes(truncated)
        assert (
            complete_records == records[:2] and next(derive_rows(remainder))["problem"]
        )


def test_build_derivatives_handles_edge_case_rows(spark):
    long_page = response(b"<p>word " * 400_000)
    rows = [
        (1, long_page),
        (1, long_page),
        (2, None),
        (3, b"junk"),
        (None, response(b"")),
    ]
    rows += [
        (5, response(b"", WARC_Type="request")),
        (6, response(b"", "Content-Type: image/png")),
    ]
    df = create_small_dataframe(spark, rows, "page long, record binary").selectExpr(
        "*", "1 AS problem"
    )
    result_df = build_derivatives(df, keep=["page"])
    html_rows = [
        (page, kind, None)
        for page in (1, 1, None)
        for kind in ("metadata", "conversion")
    ]
    invalid_rows = [(page, None, "not a WARC record") for page in (2, 3)]
    expected = [*html_rows, *invalid_rows, (6, "metadata", None)]
    assert_rows(result_df.select("page", "record_type", "problem"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
    assert build_derivatives(df.limit(0)).collect() == []
    assert build_derivatives(df.filter("page = 5")).collect() == []


def test_builds_derivative_archive_end_to_end(spark, tmp_path):
    sources = [
        response(b"<p>\xff page %d" % i, WARC_Record_ID=f"<urn:test:{i}>")
        for i in range(9)
    ]
    write_warc(
        create_small_dataframe(spark, zip(sources), "record binary"),
        str(tmp_path / "crawl"),
    )
    write_warc(
        build_derivatives(read_warc(spark, str(tmp_path / "crawl"))),
        str(tmp_path / "new"),
    )
    expected = [(row["record"],) for source in sources for row in derive_rows(source)]
    assert_rows(read_warc(spark, str(tmp_path / "new")).select("record"), expected)


def test_passthrough_columns_are_prefixed_on_name_collision(spark):
    source = response(b"", "Content-Type: image/png")
    schema = "Problem int, input_problem int, record binary"
    df = create_small_dataframe(spark, [(1, 2, source)], schema)
    (row,) = build_derivatives(df, keep=df.columns).collect()
    assert (row.input_input_Problem, row.input_problem, row.input_record) == (
        1,
        2,
        source,
    )
    assert row.problem is None and row.record_type == "metadata"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_split_records_uses_bounded_memory_with_overstated_content_length(
    tmp_path, pack
):
    overstated = b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort"
    (tmp_path / "crawl").write_bytes(
        pack(response(bytes(100_000))) * 400 + pack(overstated)
    )
    tracemalloc.start()
    with open(tmp_path / "crawl", "rb") as file:
        count = sum(1 for _ in split_records(file))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 401 and peak_bytes < 16 << 20


@pytest.mark.parametrize("streamed", [False, True])
def test_reads_files_regardless_of_name_and_compression(spark, tmp_path, streamed):
    records = [response(b"one"), response(b"two")]
    contents = {
        "é 100%.warc": b"".join(records),
        "b.gz": gzip.compress(records[0]),
        "empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result_df = read_warc(spark, str(tmp_path), streamed=streamed).drop("file")
    assert_rows(result_df, [(0, records[0]), (0, records[0]), (1, records[1])])


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [response(bytes(range(256))), response(bytes(1 << 24)), response(b"last")]
    df = create_small_dataframe(spark, zip([*records, None]), "record binary").coalesce(
        1
    )
    write_warc(df, str(tmp_path / "packed"))
    (compressed_path,) = (tmp_path / "packed").glob("*.warc.gz")
    remaining = compressed_path.read_bytes()
    members = []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert members == [*records[:2], b"", records[2]]

    write_warc(df, str(tmp_path / "plain"), compressed=False)
    (uncompressed_path,) = (tmp_path / "plain").glob("*.warc")
    assert uncompressed_path.read_bytes() == b"".join(records)
