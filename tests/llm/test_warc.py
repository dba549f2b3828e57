"""Tests for WARC parsing and revisit resolution. All records, valid or corrupt, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import values
from vanehouse.llm import warc
from vanehouse.llm.revisits import canonical_url, resolve_revisits
from vanehouse.llm.warc import parse_warc, read_warc
from vanehouse.operators import series

START = datetime(2026, 3, 29, 2)
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(record_id, record_type, url, minute, block, *fields):
    date = (
        "never"
        if minute is None
        else f"{(START + timedelta(minutes=minute)).isoformat()}Z"
    )
    lines = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"WARC-Date: {date}", f"Content-Length: {len(block)}"]
    )
    return warc_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id, url, minute, *headers, status=200, fields=(), body=None):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode()
    return make_warc_record(
        record_id,
        "response",
        url,
        minute,
        http_header + (body or record_id.encode()),
        *fields,
    )


def revisit(record_id, url, minute, *headers):
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        record_id,
        "revisit",
        url,
        minute,
        http_header,
        f"WARC-Profile: {REVISIT_PROFILE_PREFIX}server-not-modified",
    )


def parse_archives(spark, *contents):
    return parse_warc(
        spark.createDataFrame([(content,) for content in contents], "content binary")
    )


def test_plain_and_gzipped_files_yield_same_records(spark, tmp_path):
    body = b"\xff\x00\r\n\r\n" + response("nested", "http://a.example", 0)
    records = [
        make_warc_record("info", "warcinfo", "", 0, b"software: none"),
        response(
            "page",
            "http://a.example",
            30,
            "X-Long: one",
            "\ttwo",
            "x-long:3",
            body=body,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    columns = ("record_id", "fetched_at", "status", "headers", "payload", "error")
    headers = [("x-long", "one two"), ("x-long", "3")]
    info = ("info", START, None, None, b"software: none", None)
    page = ("page", START + timedelta(minutes=30), 200, headers, body, None)
    assert values(read_warc(spark, str(tmp_path)), *columns) == [info, info, page, page]


def test_corrupt_data_yields_error_row_and_parsing_continues(spark):
    valid = response("good", "http://a.example", 0)
    invalid_length = response("bad", "http://a.example", 0).replace(
        b"Length: ", b"Length: x"
    )
    contents = [
        None,
        b"",
        b"junk\nmore\n" + valid,
        invalid_length + valid,
        valid[:-6],
        b"\x1f\x8bnot gzip",
    ]
    assert values(parse_archives(spark, *contents), "error", "record_id") == [
        *[(None, "good")] * 2,
        ("cut off", "good"),
        ("damaged compression", None),
        ("data outside a record", None),
        ("no valid length", "bad"),
    ]


@pytest.mark.parametrize("batch_bytes", [1_000, 8 << 20])
def test_streams_files_exceeding_binary_file_max_length(
    spark, tmp_path, settings, monkeypatch, batch_bytes
):
    monkeypatch.setattr(warc, "_BATCH_BYTES", batch_bytes)
    settings("spark.sql.sources.binaryFile.maxLength", "5000")
    settings("spark.sql.files.maxPartitionBytes", "5000")
    rng = random.Random(0)
    nested = response("nested", "http://a.example", 0)
    bodies = [
        rng.randbytes(n * 300) + nested * 20 + gzip.compress(nested) for n in range(30)
    ]
    records = [
        response(f"{n:02}", "http://a.example", 0, body=b) for n, b in enumerate(bodies)
    ]
    files = {
        "plain.warc": b"".join(records),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "stored.warc.gz": b"".join(gzip.compress(record, 0) for record in records)
        + bytes(9),
        "whole.gz": gzip.compress(b"".join(records)),
        "misnamed.warc": b"".join(gzip.compress(record, 0) for record in records),
    }
    for filename, content in (
        files | {"small": records[0], "empty.warc.gz": b""}
    ).items():
        (tmp_path / filename).write_bytes(content)
    expected = [(f"{n:02}", body, None) for n, body in enumerate(bodies) for _ in files]
    actual = values(read_warc(spark, str(tmp_path)), "record_id", "payload", "error")
    assert actual == [expected[0], *expected]


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    rng, record_ids = random.Random(0), "abcdefgh"
    members = {
        record_id: gzip.compress(
            response(record_id, "http://a.example", 0, body=rng.randbytes(size)), 0
        )
        for record_id, size in zip(
            record_ids, [9, 400, 9, 4_000, 9, 9, 9, 400], strict=True
        )
    }
    members["b"] = members["b"][:300] + b"flipped" + members["b"][307:]
    members["d"], members["h"] = members["d"][:300], members["h"][:300]
    members["f"] = b"?" + members["f"][1:]
    content = b"".join(members.values())
    (tmp_path / "a.warc.gz").write_bytes(content)
    expected = [
        *((None, record_id) for record_id in "aceg"),
        *[("damaged compression", None)] * 4,
    ]
    for records_df in (
        parse_archives(spark, content),
        read_warc(spark, f"{tmp_path}/*.warc.gz"),
    ):
        assert values(records_df, "error", "record_id") == expected


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "<HTTP://User@A.Example:80?b=2&utm_source=x&a=1#top>": "http://a.example/?a=1&b=2",
        "https://a.example:443/Path/?gclid=1": "https://a.example/Path/",
        "https://www.a.example:80/#a?b": "https://www.a.example:80/",
        "/relative": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(uri,) for uri in expected], "uri string")
    assert dict(df.select("uri", canonical_url(col("uri"))).collect()) == expected


def test_cache_validators_determine_whether_revisit_matches_latest_response(spark):
    strong = 'ETag: "1"'
    weak = 'ETag: W/"1"'
    other = 'ETag: "2"'
    monday = "Last-Modified: Monday"
    friday = "Last-Modified: Friday"
    cases = [
        ([strong], [strong], "resolved"),
        ([strong], [weak], "resolved"),
        ([weak], [weak], "resolved"),
        ([weak], [strong], "mismatch"),
        ([strong, monday], [other, monday], "mismatch"),
        ([strong, monday], [monday], "resolved"),
        ([monday], [friday], "mismatch"),
        ([monday], [strong], "unvalidated"),
        ([], [], "unvalidated"),
    ]
    records = []
    for i, (stored_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://a.example/{i}"
        records += [
            response(f"r{i}", url, 0, *stored_headers),
            revisit(f"v{i}", f"{url}#x", 1, *revisit_headers),
        ]
    result_df = resolve_revisits(
        with_conflicting_columns(parse_archives(spark, *records))
    )
    assert values(result_df, "record_id", "outcome", "original_id", "payload") == [
        (f"v{i}", outcome, f"r{i}", None if outcome == "mismatch" else f"r{i}".encode())
        for i, (*_, outcome) in enumerate(cases)
    ]


def test_revisits_match_only_complete_earlier_responses_and_merge_allowed_headers(
    spark,
):
    url = "http://a.example/"
    stored_headers = [
        "Content-Length: 2",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Set-Cookie: c",
        "Connection: X-Hop, close",
        "X-Hop: 1",
        "Age: 9",
    ]
    records = [
        *(
            response(record_id, url, 1, *stored_headers)
            for record_id in ("r1", "r2", "r2")
        ),
        response("gone", url, 2, status=404),
        response("short", url, 3, fields=["WARC-Truncated: length"]),
        response("undated", url, None),
        response("nowhere", "junk", 0),
        make_warc_record(
            "same",
            "revisit",
            url,
            4,
            b"",
            f"WARC-Profile: {REVISIT_PROFILE_PREFIX}identical-payload-digest",
        ),
        *[revisit("late", url, 5, *revisit_headers)] * 2,
        *(
            revisit("lost", *args)
            for args in [(url, 0), (url, 1), (url, None), ("junk", 5)]
        ),
    ]
    merged_headers = [
        ("content-length", "2"),
        ("server", "old"),
        ("set-cookie", "c"),
        ("age", "9"),
    ]
    result_df = resolve_revisits(parse_archives(spark, *records))
    assert values(result_df, "record_id", "outcome", "original_id", "headers") == [
        *[("late", "unvalidated", "r2", merged_headers)] * 2,
        *[("lost", "no_original", None, None)] * 4,
    ]
    assert resolve_revisits(parse_archives(spark)).collect() == []


def test_resolution_over_sliced_history_matches_brute_force(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(series, "MIN_SLICE_ROWS", 40)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    records = []
    latest_by_url = {}
    expected = []
    for minute in range(2_000):
        url = f"http://a.example/{rng.choice([0, 0, 0, 1, 2])}"
        record_id = f"{minute:04}"
        if rng.random() < 0.01:
            records.append(response(record_id, url, minute))
            latest_by_url[url] = record_id
        else:
            records.append(revisit(record_id, url, minute))
            expected.append((record_id, latest_by_url.get(url)))
    rng.shuffle(records)
    assert (
        values(
            resolve_revisits(parse_archives(spark, *records)),
            "record_id",
            "original_id",
        )
        == expected
    )
