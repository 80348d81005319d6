"""Tests for reading WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from auditloom.llm.revisits import resolve_revisits
from auditloom.llm.warc import canonicalize_url, parse_records, read_warc
from tests.llm.corpus import create_df, collect_records, with_extra_columns


def make_warc_record(record_type, record_id, url, minute, block, fields):
    timestamp = datetime(2025, 3, 9) + timedelta(minutes=minute or 0)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        *fields,
        f"content-length: {len(block)}",
    ]
    lines += [f"WARC-Record-ID: {record_id}"] * bool(record_id) + [
        f"WARC-Target-URI: {url}"
    ] * bool(url)
    lines += [f"WARC-Date: {'soon' if minute is None else timestamp.isoformat() + 'Z'}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id, url, minute, *headers, payload=b"page", status=200, fields=()
):
    header_block = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode(
        "latin-1"
    )
    return make_warc_record(
        "response", record_id, url, minute, header_block + payload, fields
    )


def make_revisit_record(record_id, url, minute, *headers, fields=()):
    header_block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record("revisit", record_id, url, minute, header_block, fields)


def run_resolve_revisits(spark, records):
    captures_df = parse_records(create_df(spark, zip(records), record=pa.binary()))
    return collect_records(
        resolve_revisits(with_extra_columns(captures_df, "serial", "stored", "outcome"))
    )


def test_read_warc_preserves_records_and_reports_corrupt_files(spark, tmp_path):
    nested_record = make_response_record(
        "<1>",
        "http://a/é",
        1,
        payload=b"\xff\r\n\r\n" + make_revisit_record("<x>", "u", 1),
    )
    records = [
        nested_record,
        make_revisit_record("<2>", "http://a/é", 2),
        make_warc_record("warcinfo", "<3>", None, 3, b"", []),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    # Simulate corruption by truncating both files partway through the second record.
    (tmp_path / "cut.warc").write_bytes(records[0] + records[1][:-9])
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:2]))[:-30]
    )
    with pytest.raises(Exception, match="is damaged"):
        collect_records(read_warc(spark, str(tmp_path)))
    rows = collect_records(read_warc(spark, str(tmp_path), allow_damage=True))
    assert sorted(filter(None, (row["record"] for row in rows))) == sorted(
        (records + [nested_record]) * 2
    )
    corrupt_files = sorted(
        row["file"].rpartition("/")[2] for row in rows if row["error"]
    )
    assert corrupt_files == ["cut.warc", "cut.warc.gz"]


def test_canonicalize_url(spark):
    expected = {
        "HTTP://User@Example.COM:80": "http://example.com/",
        "https://a.test:443/A/./b/../c/..?b=2&utm_source=x&a=1#top": "https://a.test/A/?a=1&b=2",
        "https://example.com:80/%7e%2fx%zz/../../y?": "https://example.com:80/y",
        "http://example.com/%7e%2fx%41//é": "http://example.com/~%2FxA//é",
        "example.com/path": None,
        "": None,
        None: None,
    }
    urls_df = create_df(spark, zip(expected), url=pa.string())
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_resolved_originals_match_brute_force_search(spark):
    rng = random.Random(0)
    hosts = rng.choices("aaabcdefg", k=500)
    captures = [
        (f"<{n:03}>", host, rng.randrange(60) * 9) for n, host in enumerate(hosts)
    ]
    responses, revisits = captures[:80], captures[80:]
    records = [
        make_response_record(
            response_id, f"http://{h}/", ts, payload=response_id.encode()
        )
        for response_id, h, ts in responses
    ]
    records += [
        make_revisit_record(revisit_id, f"HTTP://{host}#x", minute)
        for revisit_id, host, minute in revisits
    ]
    expected = {}
    for revisit_id, host, minute in revisits:
        earlier_responses = [
            (ts, response_id.encode())
            for response_id, h, ts in responses
            if h == host and ts < minute
        ]
        expected[revisit_id] = max(earlier_responses, default=(None, None))[1]
    assert {
        row["record_id"]: row["payload"] for row in run_resolve_revisits(spark, records)
    } == expected


def test_cache_validators_determine_outcome(spark):
    modified_monday = "Last-Modified: Monday"
    modified_tuesday = "Last-Modified: Tuesday"
    cases = [
        (['ETag: "1"', modified_monday], ['etag:"1"', modified_tuesday], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "conflict"),
        (['ETag: "1"', modified_monday], ['ETag: "2"', modified_monday], "conflict"),
        (['ETag: "1"', modified_monday], [modified_monday], "resolved"),
        ([modified_monday], [modified_tuesday], "conflict"),
        ([modified_monday], ['ETag: "1"'], "unvalidated"),
    ]
    records = [
        make_response_record(
            "", "http://d/", 0, 'ETag: "1"', fields=["WARC-Payload-Digest: sha1:A"]
        )
    ]
    records += [
        make_revisit_record(
            "d", "http://d/", 1, 'ETag: "1"', fields=["WARC-Payload-Digest: sha1:B"]
        )
    ]
    for n, (original_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://{n}/"
        records += [
            make_response_record("", url, 0, *original_headers),
            make_revisit_record(str(n), url, 1, *revisit_headers),
        ]
    actual = run_resolve_revisits(spark, records)
    expected = {str(n): outcome for n, (*_, outcome) in enumerate(cases)} | {
        "d": "conflict"
    }
    assert {row["record_id"]: row["outcome"] for row in actual} == expected
    assert all(
        (row["payload"] is None) == (row["outcome"] == "conflict") for row in actual
    )


def test_merges_only_allowed_headers(spark):
    original_headers = [
        "Content-Length: 9",
        "Set-Cookie: a",
        "X-Name: café,\r\n  folded",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Set-Cookie: b",
        "Set-Cookie: c",
        "Connection: close, X-Hop",
    ]
    payload = bytes(range(256)) * 8000 + b"\r\n\r\n"
    records = [
        make_response_record("<1>", "http://a/é", 0, *original_headers, payload=payload)
    ]
    (row,) = run_resolve_revisits(
        spark,
        [
            *records,
            make_revisit_record("<2>", "http://a/é", 1, *revisit_headers, "X-Hop: new"),
        ],
    )
    assert (row["status"], row["payload"], row["original_id"]) == (200, payload, "<1>")
    assert [tuple(header.values()) for header in row["headers"]] == [
        ("content-length", "9"),
        ("x-name", "café, folded"),
        ("x-hop", "old"),
        ("set-cookie", "b"),
        ("set-cookie", "c"),
    ]


def test_handles_edge_case_records(spark):
    url = "http://a/"
    records = [
        None,
        b"",
        b"\xff\xfe junk",
        *[make_response_record("", url, 0, payload=b"")] * 2,
    ]
    records += [
        make_response_record("<e>", url, 1, status=404),
        make_response_record("<u>", url, None),
    ]
    records += [make_response_record("<t>", url, 2, fields=["WARC-Truncated: length"])]
    records += [
        *[make_revisit_record("", url, 5)] * 2,
        make_revisit_record("<1>", None, 5),
        make_revisit_record("<2>", url, None),
    ]
    actual = sorted(
        (row["outcome"], row["payload"]) for row in run_resolve_revisits(spark, records)
    )
    assert actual == [("no_original", None)] * 2 + [("unvalidated", b"")] * 2
    assert run_resolve_revisits(spark, []) == []
