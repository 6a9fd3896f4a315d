"""Write pages to WARC archives and assemble archive records into captures.

A *capture* is one fetch: a response (or a revisit, if its payload is stored elsewhere) plus the
request and metadata records linked to it by ``WARC-Concurrent-To``.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isohyet.joins import lookup_join
from isohyet.llm import warc_format
from isohyet.llm.batches import (
    BATCH_BYTES,
    compute_batch_columns,
    map_batches,
    to_utf8_bytes,
)
from isohyet.sources import filesystem
from isohyet.workspace import ScratchSpace

CAPTURES_PER_FILE = 5000
PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_URI_PARTS = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_CAPTURE_TYPES = ("response", "revisit", "resource")
_RECORD_TYPE_COLUMN = "record.record_type"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    captures_per_file: int = CAPTURES_PER_FILE,
    compression_level: int = 1,
) -> None:
    """Write one capture per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (then
    the largest URL) is written as a response and the rest as revisits. Null html becomes an empty
    payload, a null URL becomes ``about:blank``, and null ids sort lowest. Duplicate rows produce
    duplicate records. Payloads are never truncated. Other columns are ignored, and an empty input
    produces no records.

    Spark's own writer commits the ``.warc.gz`` files, so task retries leave no partial output.
    """
    rows = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page = F.struct("page_id", "url")
    originals = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchSpace() as scratch:
        with_originals = rows.join(scratch.hold(originals), "content", "left")
        inputs = [F.col("payload"), page, F.coalesce("original", page)]
        encode = partial(_encode_captures, date, compression_level)
        members = compute_batch_columns(
            with_originals, [], inputs, encode, "members binary"
        )
        writer = members.select(F.col("members").cast("string")).write
        writer.option("maxRecordsPerFile", captures_per_file).text(
            output_dir, "none", lineSep="\0"
        )
    _rename_archives(pages.sparkSession, output_dir)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the archives under ``path`` as one row per record, regardless of file name.

    Payload size and digest are computed from the data, not copied from the header. If ``payloads``
    is false, they are kept but the payload is dropped. A corrupt file yields its valid records, then
    one row with an ``error``. Each task holds a whole compressed file, which Spark limits to 2 GB.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    decode = partial(_decode_files, payloads)
    return map_batches(
        files.select("path", "content"), decode, from_arrow_schema(_RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture.

    The output columns are ``capture_id``, ``response``, ``requests``, ``metadata`` and ``original``.

    A capture's records may span files. A request or metadata record belongs to a response if either
    references the other, and metadata may also reference the request. Orphaned records form a
    capture with a null response. ``original`` is the response that a revisit refers to, with its
    ``metadata``, or null if it is missing from the archives.

    Records with the same id are duplicates. Each duplicate response produces a capture, but other
    records are deduplicated to their first occurrence, so output size is linear in input size. A
    missing record id defaults to ``archive#position``. ``records`` is scanned several times, so it
    should be materialized first.
    """
    record_id = F.coalesce("record_id", F.concat_ws("#", "archive", "position"))
    record = F.struct(*(name for name in records.columns if name != "error"))
    rows = records.select(record_id.alias("id"), record.alias("record"))
    record_type = F.col(_RECORD_TYPE_COLUMN)
    responses = rows.where(record_type.isin(*_CAPTURE_TYPES))
    grouped_records = _group_by_capture(
        rows.where(record_type.isin("request", "metadata")), responses
    )

    # Unlike a full join, a left join and an anti join can each handle skew from duplicate responses.
    keyed_responses = responses.toDF("capture_id", "response")
    with_response = lookup_join(
        keyed_responses, grouped_records, "capture_id"
    ).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )
    orphaned = grouped_records.join(
        keyed_responses.select("capture_id").distinct(), "capture_id", "anti"
    )
    captures = _join_originals(
        with_response, _find_originals(responses, grouped_records)
    )
    return captures.unionByName(orphaned, allowMissingColumns=True)


def _group_by_capture(related_records: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate rows of ``id`` and ``record`` into ``requests`` and ``metadata`` per capture."""
    target = F.get("record.concurrent_to", 0)
    response_links = responses.select(F.explode("record.concurrent_to"), "id").toDF(
        "id", "by"
    )
    request_links = related_records.where(
        F.col(_RECORD_TYPE_COLUMN) == "request"
    ).select("id", target)
    owners = (
        response_links.union(request_links)
        .groupBy("id")
        .agg(F.min("by").alias("owner"))
    )

    linked = _deduplicate_records(related_records).join(owners, "id", "left")
    # Records without a target join on their own id to avoid skew from null join keys.
    linked = linked.withColumn("target", F.coalesce(target, "id"))
    linked = lookup_join(linked, owners.toDF("target", "target_owner"), "target")
    return linked.groupBy(
        F.coalesce("owner", "target_owner", "target").alias("capture_id")
    ).agg(
        _collect_records_of_type("request").alias("requests"),
        _collect_records_of_type("metadata").alias("metadata"),
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    sort_key = F.struct("record.archive", "record.position")
    return records.groupBy("id").agg(F.min_by("record", sort_key).alias("record"))


def _collect_records_of_type(record_type: str) -> Column:
    """Build an aggregate that collects records of one type, sorted by archive and position."""

    def compare(left: Column, right: Column) -> Column:
        left_key, right_key = (
            F.struct(record.archive, record.position) for record in (left, right)
        )
        return (
            F.when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)
        )

    matching_record = F.when(F.col(_RECORD_TYPE_COLUMN) == record_type, F.col("record"))
    return F.array_sort(F.collect_list(matching_record), compare)


def _find_originals(responses: DataFrame, grouped_records: DataFrame) -> DataFrame:
    """Return each response referenced by a revisit, with its id as the ``source`` join key."""
    references = (
        responses.where(F.col(_RECORD_TYPE_COLUMN) == "revisit")
        .select("record.refers_to")
        .distinct()
    )
    original = F.struct(
        F.col("record").alias("response"),
        F.coalesce("metadata", F.array()).alias("metadata"),
    )
    return (
        _deduplicate_records(responses)
        .join(references.toDF("id"), "id", "semi")
        .join(grouped_records.withColumnRenamed("capture_id", "id"), "id", "left")
        .select(F.col("id").alias("source"), original.alias("original"))
    )


def _join_originals(captures: DataFrame, originals: DataFrame) -> DataFrame:
    # Captures without a reference join on their own id to avoid skew from null join keys.
    is_revisit = F.col("response.record_type") == "revisit"
    join_key = F.coalesce(F.when(is_revisit, F.col("response.refers_to")), "capture_id")
    return lookup_join(
        captures.withColumn("source", join_key), originals, "source"
    ).select(*captures.columns, F.when(is_revisit, F.col("original")).alias("original"))


def _encode_captures(
    date: str, level: int, payloads: pa.Array, pages: pa.Array, originals: pa.Array
) -> tuple:
    """Encode each capture as gzip members, omitting the final zero byte that the writer appends.

    A member ends with its uncompressed size in little-endian, so the last byte is zero below 16 MiB.
    """
    rows = zip(payloads.to_pylist(), pages.to_pylist(), originals.to_pylist())
    captures = (_encode_capture(date, level, *row) for row in rows)
    empty_member = zlib.compress(b"", wbits=31)
    return ([(data + empty_member if data[-1] else data)[:-1] for data in captures],)


def _encode_capture(
    date: str, level: int, payload: bytes, page: dict, original: dict
) -> bytes:
    digest = warc_format.payload_digest(payload)
    uri = _encode_uri(page["url"])
    response_id = _record_id("response", page, digest)
    host, target = _URI_PARTS.match(uri).groups("")

    def encode_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return warc_format.compress_record(fields | extra_fields, block, level)

    def encode_related_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        link = {"WARC-Concurrent-To": response_id}
        return encode_record(
            record_type,
            _record_id(record_type, page, digest),
            content_type,
            block,
            link,
        )

    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head += b"Content-Length: %d\r\n\r\n" % len(payload)
    record_type, block, extra_fields = (
        "response",
        http_head + payload,
        {"WARC-Payload-Digest": f"sha1:{digest}"},
    )
    if original != page:
        record_type, block = "revisit", http_head
        extra_fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", original, digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    request = f"GET {target or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = warc_format.format_fields({PAGE_ID_FIELD: page["page_id"]})
    return (
        encode_related_record("request", "application/http; msgtype=request", request)
        + encode_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            block,
            extra_fields,
        )
        + encode_related_record("metadata", "application/warc-fields", metadata)
    )


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_PUNCTUATION)


def _record_id(record_type: str, page: dict, digest: str) -> str:
    """Build a deterministic UUID so that a revisit can reference its response without a lookup."""
    h = hashlib.sha256(
        f"{record_type} {page['page_id']} {page['url']!r} {digest}".encode()
    ).hexdigest()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15:18]}-{h[18:30]}>"


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    for name in filesystem.list_child_names(spark, output_dir):
        if name.endswith(".txt"):
            archive_name = name.removesuffix(".txt") + ".warc.gz"
            filesystem.rename(
                spark, f"{output_dir}/{name}", f"{output_dir}/{archive_name}"
            )


def _decode_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for row in _decode_file(path.as_py(), content.as_py()):
                buffered_bytes += row.get("payload_bytes", 0) + 512
                rows.append(row if payloads else row | {"payload": None})
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _decode_file(path: str, content: bytes) -> Iterator[dict]:
    position = 0
    try:
        for fields, block in warc_format.iter_records(content):
            yield {
                "archive": path,
                "position": position,
                **_parse_record(fields, block),
            }
            position += 1
    except ValueError as error:
        yield {"archive": path, "position": position, "error": str(error)}


def _parse_record(fields: warc_format.Fields, block: bytes) -> dict:
    headers = {name: values[0] for name, values in fields.items()}
    content_type = headers.get("content-type", "").lower()
    http_head = metadata = None
    if content_type.startswith("application/http"):
        http_head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_head, block = http_head.decode(errors="replace"), b"".join(body)
    elif content_type.startswith("application/warc-fields"):
        metadata = [
            (k, "\n".join(values))
            for k, values in warc_format.parse_fields(block).items()
        ]
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "declared_digest": headers.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": metadata,
        "payload_bytes": len(block),
        "payload_digest": warc_format.payload_digest(block),
        "payload": block,
    }
