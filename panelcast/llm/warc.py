"""Write pages to WARC 1.1 archives and read archives sequentially.

Each record is a separate gzip member. Tasks write or stream whole files one record at a time, so
memory use does not depend on file size.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.functions.expressions import to_agg_columns, as_column
from panelcast.llm.shared_files import create_file, open_file
from panelcast.llm.tasks import Batches, batch_by_size, map_batches, sanitize_text
from panelcast.operators.lookup import LookupTable
from panelcast.sources import filesystem

# Extension headers for the page ID and, in revisit records, the original page's ID.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_HEADER = "WARC-Refers-To-Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)

# Standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decompressed, parsed or verified."""


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row to a new or empty folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID
    (nulls last) becomes a response record and the rest become revisit records. Rows with the same
    ID and URL as the response are also written as responses. Null HTML is treated as empty, a null
    URL becomes ``about:blank``, and characters invalid in headers are percent-encoded. Other
    columns are not read.

    Each non-empty partition produces one file, which is fully overwritten on task retry. A
    ``_SUCCESS`` file marks the archive as complete.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    columns = as_column(page_id), sanitize_text(url), sanitize_text(html).cast("binary")
    records_df = pages.select(*columns).toDF("id", "url", "payload")

    # Deduplicate on SHA-256, since anyone can publish pages with colliding SHA-1 digests.
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    payload_groups = records_df.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy(content_hash)
    originals_df = payload_groups.agg(
        *to_agg_columns(first="min(struct(id IS NULL, id, url))", n="count(*)")
    )
    originals_df = originals_df.filter("n > 1").selectExpr(
        "content", "struct(first.id, first.url) AS page"
    )
    records_df = LookupTable.store(originals_df, ["content"]).attach(
        records_df, [content_hash], {"original": "page"}
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts_df = map_batches(
        records_df, partial(_write_file, folder=folder, date=date), "n long"
    )
    n_records = counts_df.agg(F.sum("n")).first()[0] or 0
    filesystem.write_json(spark, f"{folder}/_SUCCESS", {"records": n_records})
    return n_records


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read a folder's ``.warc.gz`` files as one ``RECORD_SCHEMA`` row per record, one task per file.

    Header names are lowercased. ``payload`` is the body for HTTP blocks, otherwise the whole block.
    The gzip checksum, Content-Length, block digest and (except for revisits) payload digest are
    verified. A record that is invalid or decompresses to more than ``max_record_bytes`` fails the
    job. With ``strict=False`` it yields a row with ``fault`` set, and reading resumes at the next
    gzip member. Empty files and folders without archives yield no rows.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    names = [
        name
        for name in filesystem.list_names(spark, folder)
        if name.endswith(".warc.gz")
    ]
    paths = pa.array([f"{folder}/{name}" for name in names], pa.string())
    file_table = pa.table(
        {"task": pa.array(range(len(paths)), pa.int32()), "path": paths}
    )
    files_df = spark.createDataFrame(file_table).repartitionById(
        max(len(paths), 1), "task"
    )

    def read_files(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            records = _read_file(path, strict, max_record_bytes)
            for chunk in batch_by_size(
                records, lambda r: 1024 + len(r.get("payload", "")), _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    return map_batches(files_df, read_files, from_arrow_schema(RECORD_SCHEMA))


def _write_file(batches: Batches, folder: str, date: str) -> Batches:
    chunks = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    n_records = 0
    with create_file(
        f"{folder}/part-{TaskContext.get().partitionId():06}.warc.gz"
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(zlib.compress(_format_record(page, date), wbits=_GZIP_WBITS))
            n_records += 1
    yield pa.record_batch({"n": [n_records]})


def _format_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original not in (None, {"id": page["id"], "url": page["url"]})
    digest = _sha1(payload)

    def make_record_id(target: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((target['url'], target['id'], digest, date))).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode(page["url"] or "about:blank"),
        PAGE_ID_HEADER: _percent_encode(page["id"]),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": _percent_encode(
                original["url"] or "about:blank"
            ),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_HEADER: _percent_encode(original["id"]),
        }
    return _format_head("WARC/1.1", headers) + block + _BLANK_LINE


def _format_head(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _percent_encode(value: object) -> str | None:
    return None if value is None else quote(str(value), safe=string.punctuation)


def _sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_file(path: str, strict: bool, max_record_bytes: int) -> Iterator[dict]:
    with open_file(path) as source:
        offset, buffer = 0, b""
        while buffer := buffer or source.read(_READ_BYTES):
            member = None
            try:
                member, buffer = _inflate(source, buffer, max_record_bytes)
                record = _parse_record(member)
            except CorruptRecordError as error:
                if strict:
                    raise CorruptRecordError(
                        f"{path}, byte {offset}: {error}"
                    ) from error
                record = {"fault": str(error)}
                if member is None:
                    buffer = _skip_to_member(source, offset + 1)
            yield {"file": path, "offset": offset, **record}
            offset = source.tell() - len(buffer)


def _inflate(
    source: pa.NativeFile, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress the gzip member starting at ``buffer``; return it and any unconsumed bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    member = bytearray()
    while buffer:
        try:
            member += decompressor.decompress(buffer)
        except zlib.error as error:
            raise CorruptRecordError(f"bad gzip data: {error}") from error
        if len(member) > max_bytes:
            raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
        if decompressor.eof:
            return bytes(member), decompressor.unused_data
        buffer = source.read(_READ_BYTES)
    raise CorruptRecordError("the file ends inside a record")


def _skip_to_member(source: pa.NativeFile, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header; return the buffered bytes starting there."""
    source.seek(offset)
    buffer = b""
    while chunk := source.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(member: bytes) -> dict:
    if not member.startswith(b"WARC/"):
        raise CorruptRecordError("not a WARC record")
    headers, body = _parse_head(member)
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("no valid Content-Length")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError(
            "the member does not end where the Content-Length says"
        )
    block = body[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = _parse_head(block) if is_http else (None, block)
    _verify_digest("block", headers, block)
    if headers.get("warc-type") != "revisit":
        _verify_digest("payload", headers, payload)
    return {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into headers and body, skipping the start line and joining repeated headers."""
    head, _, body = message.partition(_BLANK_LINE)
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
        1:
    ]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers, body


def _verify_digest(part: str, headers: dict[str, str], content: bytes) -> None:
    """Verify the block or payload digest (base32 or hex), if the record declares one."""
    if (digest_header := headers.get(f"warc-{part}-digest")) is None:
        return
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"the {part} digest uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
    if expected.rstrip("=") not in encoded_digests:
        raise CorruptRecordError(f"the {part} digest does not match")
