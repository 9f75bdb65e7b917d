"""Tests that derived WARC records are valid and link to and match their source (synthetic data)."""

import base64
import gzip
import hashlib
import json
import time

import pytest

from ledgerloom.llm.html_pages import parse_page
from ledgerloom.llm.warc import build_derivatives, read_records, write_records
from ledgerloom.llm.warc_records import (
    Message,
    UnreadableRecordError,
    decode_payload,
    parse_record,
)
from tests.builders import rows_of
from tests.llm.samples import documents, sort_rows

PAGE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute; news</title><meta name="robots" content=all>
<style>p {}</style><script src='a.js'>var t = "</p>";</script></head><body><!-- <p>hidden -->
<p>One <b>bo</b>ld
line<br>1 < 2 &amp; <A HREF="/x?a=1&amp;b=>">a <i>link</i></a><table><tr><td>a<td>b""".encode()
EXPECTED_TEXT = "Café news\nOne bold line\n1 < 2 & a link\na b"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    name: str,
    payload: bytes = PAGE_HTML,
    http: str = "Content-Type: text/html",
    **overrides,
) -> bytes:
    block = f"HTTP/1.1 200 All right\r\n{http}\r\n\r\n".encode() + payload
    fields = {
        "Type": "response",
        "Record-ID": f"<urn:test:{name}>",
        "Date": "2024-01-02T03:04:05Z",
        "Target-URI": f"https://example.org/{name}",
        "Block-Digest": sha1(block),
        "Payload-Digest": sha1(payload),
    }
    headers = "".join(
        f"WARC-{field}: {value}\r\n" for field, value in (fields | overrides).items()
    )
    return (
        f"WARC/1.0\r\n{headers}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def build_derivatives_from_records(spark, *records: bytes | None):
    return build_derivatives(
        documents(spark, [(record,) for record in records], "record binary")
    )


def test_response_yields_linked_conversion_and_metadata_records(spark):
    source = make_response_record(
        "a", http="Content-Type: text/html\r\nVia: one\r\nVia: two,\r\n  folded"
    )
    rows = {
        row.warc_type: row
        for row in build_derivatives_from_records(spark, source).collect()
    }
    records = {warc_type: parse_record(row.record) for warc_type, row in rows.items()}
    for warc_type, record in records.items():
        assert rows[warc_type].record.endswith(record.body + b"\r\n\r\n")
        assert record.get("WARC-Type") == warc_type
        assert record.get("WARC-Record-ID") == rows[warc_type].record_id
        assert (
            record.get("WARC-Refers-To") == rows[warc_type].refers_to == "<urn:test:a>"
        )
        assert record.get("WARC-Target-URI") == "https://example.org/a"
        assert record.get("WARC-Date") == "2024-01-02T03:04:05Z"
        assert (
            record.get("WARC-Block-Digest")
            == rows[warc_type].block_digest
            == sha1(record.body)
        )
        assert record.get("WARC-Refers-To-Payload-Digest") == sha1(PAGE_HTML)
    assert records["conversion"].body.decode() == EXPECTED_TEXT
    assert records["metadata"].get("WARC-Concurrent-To") == rows["conversion"].record_id

    envelope = json.loads(records["metadata"].body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(source).fields)
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert list(http_metadata["Response-Message"].values()) == [
        "HTTP/1.1",
        "200",
        "All right",
    ]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Via": ["one", "two, folded"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café news", "Metas": [{"name": "robots", "content": "all"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "a.js"},
            {"path": "A@/href", "url": "/x?a=1&b=>", "text": "a link"},
        ],
    }


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        *(
            None,
            b"",
            b"WARC/1.1\r\n\r\n",
            make_response_record("cut")[:-9],
            make_response_record("request", Type="request"),
        ),
        *(
            make_response_record("twice"),
            make_response_record("twice"),
            make_response_record("empty", b""),
        ),
        make_response_record("long", b"<p>word</p>" * 100_000),
        make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        make_response_record("altered", **{"Payload-Digest": sha1(b"other")}),
        make_response_record(
            "in-hex",
            **{"Payload-Digest": "sha256:" + hashlib.sha256(PAGE_HTML).hexdigest()},
        ),
        make_response_record("damaged", b"\xff\xff", "Content-Encoding: gzip"),
    ]
    problems_by_page = {
        "twice": None,
        "empty": None,
        "long": None,
        "altered": "digest_mismatch",
        "in-hex": None,
    }
    expected = [
        (None, None, p)
        for p in ("not_a_record", "not_a_record", "missing_header", "truncated")
    ]
    for name, problem in [*problems_by_page.items(), ("twice", None)]:
        expected += [
            (f"<urn:test:{name}>", warc_type, problem)
            for warc_type in ("metadata", "conversion")
        ]
    expected += [("<urn:test:image>", "metadata", None)]
    expected += [("<urn:test:damaged>", "metadata", "damaged_payload")]
    derived_rows = build_derivatives_from_records(spark, *records).collect()
    actual = [(row.refers_to, row.warc_type, row.problem) for row in derived_rows]
    assert sort_rows(actual) == sort_rows(expected)
    texts = {
        r.refers_to: parse_record(r.record).body
        for r in derived_rows
        if r.warc_type == "conversion"
    }
    assert (texts["<urn:test:empty>"], texts["<urn:test:long>"].count(b"word")) == (
        b"",
        100_000,
    )
    assert build_derivatives_from_records(spark).isEmpty()


def encode_chunked(data: bytes) -> bytes:
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (data[:5], data[5:], b"")
    )


@pytest.mark.parametrize(
    "fields, payload",
    [
        ({"Content-Type": "text/html; charset=ISO-8859-1"}, "né".encode("latin-1")),
        ({"Content-Type": "text/html; charset=nonsense"}, "né".encode()),
        ({}, '<meta charset="windows-1252">né'.encode("cp1252")),
        ({}, "né".encode("utf-16")),
        ({"Transfer-Encoding": "chunked"}, "né".encode()),
        (
            {"Transfer-Encoding": "chunked", "Content-Encoding": "gzip"},
            encode_chunked(gzip.compress("né".encode())),
        ),
    ],
    ids=[
        "declared",
        "unknown",
        "in the page",
        "marked",
        "already joined",
        "chunked and compressed",
    ],
)
def test_payloads_are_decoded(fields, payload):
    assert (
        parse_page(decode_payload(Message("", list(fields.items()), payload))).text
        == "né"
    )


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.warc_records.MAX_PAYLOAD_BYTES", 1000)
    with pytest.raises(UnreadableRecordError, match="bomb"):
        decode_payload(
            Message("", [("Content-Encoding", "gzip")], gzip.compress(b" " * 1001))
        )


@pytest.mark.parametrize(
    "opening", ["<!--", "<a ", '<a b="', "<script>", "<title x", "<", "<a b= "]
)
def test_parses_unterminated_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert parse_page("start" + opening * 100_000).text.startswith("start")
    assert time.process_time() - start_time < 5


def test_parses_numeric_character_references_of_any_length():
    assert parse_page(f"&#65;&#{'9' * 5000};").text == "A\ufffd"


def test_reads_complete_files_and_round_trips_records(spark, tmp_path):
    nested_record = make_response_record(
        "outer",
        b"\r\n\r\n" + make_response_record("inner") * 2,
        "Content-Type: text/plain",
    )
    sources = [
        make_response_record("a"),
        nested_record,
        make_response_record("binary", bytes(range(256))),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(sources))
    (tmp_path / "in/members.warc.gz").write_bytes(b"".join(map(gzip.compress, sources)))

    def collect_bodies(df) -> list[bytes]:
        return sorted(parse_record(record).body for (record,) in rows_of(df, "record"))

    records_df = read_records(spark, f"{tmp_path}/in")
    assert collect_bodies(records_df) == sorted(
        parse_record(source).body for source in sources * 2
    )
    derived_df = build_derivatives(records_df)
    write_records(derived_df, f"{tmp_path}/out")
    assert collect_bodies(read_records(spark, f"{tmp_path}/out")) == collect_bodies(
        derived_df
    )
    uncompressed_size = sum(
        len(gzip.decompress(file.read_bytes())) for file in tmp_path.glob("out/*/*.gz")
    )
    assert uncompressed_size == sum(
        len(record) for (record,) in rows_of(derived_df, "record")
    )
