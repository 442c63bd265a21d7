"""Tests for WARC round trips and reading hand-built archives. All test data is synthetic."""

import base64
import gzip
import hashlib

import pytest

from panelcast.llm import queries
from panelcast.llm.shared_files import create_file
from panelcast.llm.warc import read_warc, write_warc
from tests.helpers import create_df, read_stored_table
from tests.llm.corpus import generate_text, collect_sorted, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def sha1_base32(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_gzip_member(block, *headers, length=None):
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"content-length: {length or len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, as_if_huge):
    adversarial_html = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "http://b/\r\nX: é", ""),
        (3, "http://c/", adversarial_html),
    ]
    rows += [
        (4, "http://d/", generate_text(1, 400_000)),
        *[(5, "http://e/", "twice")] * 2,
    ]
    rows += [(n, f"http://hot/{n}", "hot") for n in (None, *range(10, 300))]
    pages_df = with_clashing_columns(
        create_df(spark, PAGE_SCHEMA, rows), "payload", "original", "content"
    )
    assert write_warc(pages_df, str(tmp_path)) == len(rows)

    records = read_warc(spark, str(tmp_path)).collect()
    responses = {
        r.headers["warc-record-id"]: r for r in records if r.record_type == "response"
    }
    assert sorted(int(r.headers["warc-page-id"]) for r in responses.values()) == [
        1,
        3,
        4,
        5,
        10,
    ]
    restored = []
    for record in records:
        payload = responses.get(record.headers.get("warc-refers-to"), record).payload
        assert record.headers["warc-payload-digest"] == f"sha1:{sha1_base32(payload)}"
        assert record.payload == (payload if record.record_type == "response" else b"")
        restored.append((record.headers.get("warc-page-id", "None"), payload.decode()))
    assert sorted(restored) == sorted(
        (str(page_id), html or "") for page_id, _, html in rows
    )
    assert {"about:blank", "http://b/%0D%0AX:%20%C3%A9"} <= {
        record.url for record in records
    }

    sample_record = records[len(records) // 2]
    with open(sample_record.file, "rb") as archive:
        assert gzip.decompress(archive.read()[sample_record.offset :]).startswith(
            b"WARC/1.1\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(n, "http://a/", html) for n, html in enumerate(["ab", "ab", "éb", "éb"])]
    write_warc(create_df(spark, PAGE_SCHEMA, rows), str(tmp_path), min_revisit_bytes=3)
    revisits = (
        read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'").collect()
    )
    assert [record.headers["warc-refers-to-page-id"] for record in revisits] == ["2"]


def test_corrupt_records_are_reported_in_lenient_mode_and_raise_in_strict_mode(
    spark, tmp_path
):
    hex_digest_header = (
        f"WARC-Block-Digest: sha-256:{hashlib.sha256(b'good').hexdigest()}"
    )
    valid_member = make_gzip_member(
        b"good", hex_digest_header, "X-Note: folded\r\n over two lines"
    )
    corrupt_members = {
        "block digest": make_gzip_member(b"changed", hex_digest_header),
        "payload digest": make_gzip_member(
            b"changed", f"WARC-Payload-Digest: sha1:{sha1_base32(b'good')}"
        ),
        "unknown algorithm": make_gzip_member(b"good", "WARC-Block-Digest: other:00"),
        "Content-Length says": make_gzip_member(b"too long", length=3),
        "valid Content-Length": make_gzip_member(b"x", length="-1"),
        "not a WARC": gzip.compress(b"other data"),
        "bad gzip": valid_member[:-8] + bytes(8),
        "larger than": make_gzip_member(bytes(100_000)),
        "ends inside": valid_member[:-20],
    }
    (tmp_path / "mixed.warc.gz").write_bytes(
        b"".join(valid_member + member for member in corrupt_members.values())
    )
    lenient_df = read_warc(spark, str(tmp_path), strict=False, max_record_bytes=50_000)
    records = collect_sorted(lenient_df, "offset")
    assert [record["payload"] for record in records[::2]] == [b"good"] * len(
        corrupt_members
    )
    assert ("x-note", "folded over two lines") in records[0]["headers"]
    for record, expected_fault in zip(records[1::2], corrupt_members, strict=True):
        assert expected_fault in record["fault"]
    with pytest.raises(Exception, match=f"byte {len(valid_member)}: the block digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_empty_files_and_failed_writes_yield_no_records(spark, tmp_path):
    assert write_warc(create_df(spark, PAGE_SCHEMA, []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []
    (tmp_path / "empty.warc.gz").touch()
    with pytest.raises(TimeoutError), create_file(f"{tmp_path}/lost.warc.gz") as stream:
        stream.write(make_gzip_member(b"half written"))
        raise TimeoutError
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_archived_pages_reports_full_payload_size_and_digest(
    spark, small_market, tmp_path
):
    pages = [
        tuple(page.values())
        for page in read_stored_table(small_market, "pages").to_pylist()
    ]
    pages += [(10**6 + n, url, html) for n, url, html in pages[:5]] + [
        (-1, "", ""),
        (-2, "", None),
    ]
    create_df(spark, PAGE_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), sha1_base32(payload), *type_and_ref))
    assert (
        sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )
