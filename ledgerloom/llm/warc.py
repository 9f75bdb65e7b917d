"""Derive metadata and plain-text records from WARC response records.

These are the records stored in WAT and WET files. Each references its source response in
``WARC-Refers-To`` and has an ID derived from that response's, so task retries write identical bytes.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, input_file_name, length, lit, substring
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.html_pages import ParsedPage, parse_page
from ledgerloom.llm.tasks import SMALL_BATCH_BYTES, map_batches
from ledgerloom.llm.warc_records import (
    RECORD_END,
    Message,
    UnreadableRecordError,
    is_digest_mismatch,
    decode_payload,
    compute_digest,
    format_record,
    parse_record,
    dechunk_body,
)

_TEXT_COLUMNS = (
    "warc_type record_id refers_to target_uri warc_date source_block_digest source_payload_digest"
    " block_digest problem"
).split()
DERIVED_SCHEMA = pa.schema(
    dict.fromkeys(_TEXT_COLUMNS, pa.string()) | {"record": pa.binary()}
)

_RECORD_START = b"WARC/1."
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build ``metadata`` and ``conversion`` records for responses in the binary ``record`` column.

    The metadata record is JSON containing the source's WARC and HTTP headers, its digests, and the
    page's title, meta tags and links. The conversion record is the full page text. Each output row
    holds the new ``record``, with its references and digests in the other ``DERIVED_SCHEMA`` columns.

    Non-response records are skipped, and only HTML and plain-text payloads get a conversion.
    ``problem`` reports a digest mismatch or an unreadable payload. A null or malformed record
    produces one row with only ``problem`` set. An empty page produces an empty conversion, and
    records are not deduplicated. Other input columns are ignored, and empty input returns an empty
    DataFrame.
    """

    def derive_batch(batch: pa.Array) -> pa.RecordBatch:
        rows = [row for record in batch.to_pylist() for row in _derive_records(record)]
        return pa.RecordBatch.from_pylist(rows, DERIVED_SCHEMA)

    sources = records.select(coalesce("record", lit(b"")))
    return map_batches(
        sources,
        derive_batch,
        from_arrow_schema(DERIVED_SCHEMA).toDDL(),
        4 * SMALL_BATCH_BYTES,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` incrementally, one ``record`` per row.

    Spark splits uncompressed files across tasks. If a split boundary falls inside a block that
    contains nested WARC records, the outer record is truncated. Gzipped files are never split.
    """

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_bytes = [], 0
        for _, file_rows in groupby(rows, key=lambda row: row["file"]):
            for record in _reassemble_records(row["piece"] for row in file_rows):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes > SMALL_BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    text = spark.read.text(path, lineSep=(RECORD_END + _RECORD_START).decode())
    fragments = text.select(input_file_name(), col("value").cast("binary")).toDF(
        "file", "piece"
    )
    return fragments.mapInArrow(reassemble_partition, "record binary")


def write_records(derived: DataFrame, path: str) -> None:
    """Write the output of ``build_derivatives`` as gzipped WARC files, partitioned by record type."""
    unterminated_record = substring(
        "record", 1, length("record") - len(RECORD_END)
    ).cast("string")
    writer = (
        derived.dropna(subset="record").select("warc_type", unterminated_record).write
    )
    writer.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _reassemble_records(fragments: Iterable[bytes]) -> Iterator[bytes]:
    """Reassemble one file's records, rejoining any that were split inside their content block."""
    record = b""
    for fragment in fragments:
        is_file_start = not record and fragment.startswith(_RECORD_START)
        record += fragment if is_file_start else _RECORD_START + fragment
        try:
            parse_record(record)
        except UnreadableRecordError as error:
            if str(error) == "truncated":
                record += RECORD_END
                continue
        yield record
        record = b""
    if record:
        yield record.removesuffix(RECORD_END)


def _derive_records(data: bytes) -> list[dict]:
    try:
        source = parse_record(data)
    except UnreadableRecordError as error:
        return [{"problem": str(error)}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    # For non-HTTP responses, such as DNS, the content block is the payload.
    non_http_response = Message(
        "", [("Content-Type", source.get("Content-Type") or "unknown")], source.body
    )
    response = (
        Message.parse(source.body)
        if source.body.startswith(b"HTTP/")
        else non_http_response
    )
    error_code = "digest_mismatch" if _has_digest_mismatch(source, response) else None
    try:
        page = _parse_page(response)
    except UnreadableRecordError as error:
        page, error_code = None, str(error)

    payload_digest = source.get("WARC-Payload-Digest") or compute_digest(
        dechunk_body(response)
    )
    provenance = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": source.get("WARC-Block-Digest")
        or compute_digest(source.body),
        "source_payload_digest": payload_digest,
        "problem": error_code,
    }
    envelope = json.dumps(
        _build_wat_envelope(source, response, page, provenance), ensure_ascii=False
    )
    if page is None:
        return [
            _build_derived_record("metadata", "application/json", envelope, provenance)
        ]
    conversion = _build_derived_record(
        "conversion", "text/plain; charset=utf-8", page.text, provenance
    )
    metadata = _build_derived_record(
        "metadata", "application/json", envelope, provenance, conversion["record_id"]
    )
    return [metadata, conversion]


def _has_digest_mismatch(source: Message, response: Message) -> bool:
    # Crawlers may compute the payload digest before or after dechunking, so accept either.
    payloads = {response.body, dechunk_body(response)}
    return is_digest_mismatch(source.get("WARC-Block-Digest"), source.body) or all(
        is_digest_mismatch(source.get("WARC-Payload-Digest"), payload)
        for payload in payloads
    )


def _parse_page(response: Message) -> ParsedPage | None:
    media_type = (response.get("Content-Type") or "").partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES:
        return parse_page(decode_payload(response))
    return ParsedPage(decode_payload(response)) if media_type == "text/plain" else None


def _build_wat_envelope(
    source: Message, response: Message, page: ParsedPage | None, provenance: dict
) -> dict:
    """Build the source record's metadata envelope, using the keys that WAT readers expect."""
    status_line = dict(
        zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
    )
    response_metadata = {
        "Response-Message": status_line,
        "Headers": _headers_to_dict(response),
        "Entity-Length": len(response.body),
        "Entity-Digest": provenance["source_payload_digest"],
    }
    if page is not None:
        head = {"Title": page.title, "Metas": page.metas}
        response_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    payload = {
        "Block-Digest": provenance["source_block_digest"],
        "HTTP-Response-Metadata": response_metadata,
    }
    header = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source),
    }
    return {"Envelope": header | {"Payload-Metadata": payload}}


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Return a message's headers as a dict. Repeated headers map to a list of values."""
    headers: dict[str, list[str]] = {}
    for name, value in message.fields:
        headers.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in headers.items()
    }


def _build_derived_record(
    warc_type: str,
    content_type: str,
    content: str,
    provenance: dict,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    uuid_name = (
        f"{warc_type} {provenance['refers_to']} {provenance['source_block_digest']}"
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    block_digest = compute_digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["warc_date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Refers-To-Block-Digest": provenance["source_block_digest"],
        "WARC-Refers-To-Payload-Digest": provenance["source_payload_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    record_metadata = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
    }
    return provenance | record_metadata | {"record": format_record(fields, block)}
