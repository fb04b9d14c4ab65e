"""Tests for WARC parsing and revisit resolution. Records are synthetic, some deliberately malformed."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from airlag.llm.revisits import canonical_url, resolve_revisits
from airlag.llm.warc import read_warc, split_records
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents
from tests.support.session import configured


def make_warc_record(
    record_type, record_id, url, seconds, status, http=(), warc=(), body=b""
):
    date = (
        seconds
        if isinstance(seconds, str)
        else datetime(2024, 1, 1) + timedelta(seconds=seconds)
    )
    block = "\r\n".join([f"HTTP/1.1 {status} Made Up", *http, "", ""]).encode() + body
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *warc,
    ]
    fields += [
        f"WARC-Date: {str(date).replace(' ', 'T')}Z",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def make_response(record_id, url, seconds, *http, status=200, warc=()):
    return make_warc_record(
        "response", record_id, url, seconds, status, http, warc, record_id.encode()
    )


def make_revisit(record_id, url, seconds, *http, warc=()):
    return make_warc_record("revisit", record_id, url, seconds, 304, http, warc)


def collect_resolved_records(spark, records):
    parsed_df = split_records(
        documents(spark, [(record,) for record in records], "content binary")
    )
    rows = resolve_revisits(
        parsed_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0)))
    ).collect()
    assert len({row.record_id for row in rows}) == len(rows)
    return {row.record_id: row for row in rows}


def test_read_warc_parses_plain_and_gzipped_files(spark, tmp_path):
    bodies = [
        b"",
        b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        b"x" * 9_000_000,
    ]
    http = ["Vary: a", "VARY: b", "X-Long: one", "\ttwo"]
    records = [
        make_warc_record("response", "r", "http://a/", 0, 200, http, body=body)
        for body in bodies
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"junk\r\n".join(records) + records[2][:-5000]
    )
    gzip_members = list(map(gzip.compress, records))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[1][:20]
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    complete_rows = [row for row in rows if "warc-truncated" not in row.warc_headers]
    assert len(rows) == 7 and sorted(row.payload for row in complete_rows) == sorted(
        bodies * 2
    )
    assert all(
        row.http_headers == {"vary": "a, b", "x-long": "one two"} for row in rows
    )


def test_canonical_urls(spark):
    cases = {
        "HTTP://Example.COM:80": "http://example.com/",
        "<https://example.com:443/A/b#top>": "https://example.com/A/b",
        "https://example.com:80?b=2&utm_source=x&a=/1": "https://example.com:80/?a=/1&b=2",
        "http://example.com/?gclid=1&": "http://example.com/",
        " ": None,
        None: None,
    }
    urls_df = documents(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_revisits_match_validators_and_merge_headers(spark):
    url = "http://a.example/"
    etag = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    original_headers = [
        etag,
        last_modified,
        "Content-Length: 3",
        "Cache-Control: old",
        "Server: s",
    ]
    revisit_headers = [
        "Cache-Control: new",
        "Content-Length: 0",
        "Connection: X-Hop",
        "X-Hop: 1",
        "Age: 5",
    ]
    rows = collect_resolved_records(
        spark,
        [
            None,
            b"",
            make_response("old", url, 10, 'ETag: "1"'),
            make_response("aaa", url, 20, 'ETag: "simultaneous"'),
            *[
                make_response(
                    "new",
                    url,
                    20,
                    *original_headers,
                    warc=["WARC-Payload-Digest: sha1:A"],
                )
            ]
            * 2,
            make_response("error", url, 21, etag, status=503),
            make_response("cut", url, 22, etag, warc=["WARC-Truncated: length"]),
            make_response("undated", url, "soon", etag),
            *[
                make_revisit(
                    "weak tag",
                    "HTTP://A.example#x",
                    30,
                    'ETag: W/"2"',
                    *revisit_headers,
                )
            ]
            * 2,
            make_revisit("tag over date", url, 30, etag, "Last-Modified: Friday"),
            make_revisit("date", url, 30, last_modified),
            make_revisit("same instant", url, 20, 'ETag: "1"'),
            make_revisit("stale tag", url, 30, 'ETag: "1"', last_modified),
            make_revisit(
                "other digest", url, 30, etag, warc=["WARC-Payload-Digest: sha1:B"]
            ),
            make_revisit("other record", url, 30, etag, warc=["WARC-Refers-To: old"]),
            make_revisit("bare", url, 30),
            make_revisit("too early", url, 5, etag),
            make_revisit("no date", url, "later", etag),
            make_revisit("no url", "", 30, etag),
        ],
    )
    assert {
        record_id: (row.outcome, row.original_id, row.payload)
        for record_id, row in rows.items()
    } == {
        **dict.fromkeys(
            ["weak tag", "tag over date", "date"], ("resolved", "new", b"new")
        ),
        "same instant": ("resolved", "old", b"old"),
        **dict.fromkeys(
            ["stale tag", "other digest", "other record"], ("mismatch", "new", None)
        ),
        "bare": ("unverified", "new", None),
        **dict.fromkeys(
            ["too early", "no date", "no url"], ("no_original", None, None)
        ),
    }
    assert rows["weak tag"].http_headers == {
        "etag": 'W/"2"',
        "last-modified": "Monday",
        "content-length": "3",
        "cache-control": "new",
        "server": "s",
        "age": "5",
    }


def test_skewed_url_resolves_to_latest_prior_response_across_partitions(spark):
    rng = random.Random(0)
    urls = ["http://hot/"] * 5 + [f"http://cold/{n}" for n in range(5)]
    responses, revisits = (
        [(rng.randrange(300), f"{prefix}{n}", rng.choice(urls)) for n in range(count)]
        for prefix, count in (("f", 30), ("v", 500))
    )
    records = [
        make_response(record_id, url, seconds, "ETag: x")
        for seconds, record_id, url in responses
    ]
    records += [
        make_revisit(record_id, url, seconds, "ETag: x")
        for seconds, record_id, url in revisits
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_resolved_records(spark, records)
    for seconds, record_id, url in revisits:
        earlier = [
            response
            for response in responses
            if response[2] == url and response[0] < seconds
        ]
        assert rows[record_id].payload == (
            max(earlier)[1].encode() if earlier else None
        )


def test_empty_input(spark):
    assert collect_resolved_records(spark, []) == {}
