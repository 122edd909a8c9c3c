"""Tests that WARC revisits resolve to the correct response body and headers. All records are synthetic."""

import gzip

import pytest

from doctriage.llm.revisits import resolve_revisits
from doctriage.llm.warc import canonical_url, parse_records, read_warc
from tests.llm.support import with_clashing_columns
from tests.support import rows

BINARY_PAYLOAD = bytes(range(256)) * 4000 + b"\r\n\r\n"


def record(record_id, warc_type, url, day, status, headers, body=b"", extra_fields=""):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    fields = f"WARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n{extra_fields}"
    date = f"WARC-Date: 2024-01-{day:02}T00:00:00Z"
    warc_header = f"WARC/1.1\r\n{fields}{date}\r\ncontent-length: {len(block)}"
    return warc_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_revisit_record(record_id, url, day, *headers):
    return record(record_id, "revisit", url, day, 304, headers)


ORIGINAL_HEADERS = [
    "Content-Type: a/b",
    'ETag: "1"',
    "Set-Cookie: a",
    "set-cookie: b",
    "X-Note: caf\xe9",
]
RECORDS = [
    *[
        record(
            "old",
            "response",
            "http://a.example/ü?x=1&y=2",
            2,
            200,
            ORIGINAL_HEADERS,
            BINARY_PAYLOAD,
        )
    ]
    * 2,
    record("error", "response", "http://a.example/ü?x=1&y=2", 3, 500, [], b"oops"),
    record(
        "cut",
        "response",
        "http://a.example/ü?x=1&y=2",
        3,
        200,
        [],
        b"c",
        "WARC-Truncated: time\r\n",
    ),
    record(
        "new",
        "response",
        "http://a.example/ü?x=1&y=2",
        5,
        200,
        ['ETag: "2"', "Last-Modified: May"],
        b"two",
    ),
    record("tie1", "response", "http://b.example", 1, 200, [], b"first"),
    record("tie2", "response", "http://b.example", 1, 200, []),
    make_revisit_record("early", "http://a.example/ü?x=1&y=2", 1, 'ETag: "1"'),
    make_revisit_record(
        "merged",
        "HTTPS://www.A.example:443/ü?y=2&utm_source=z&x=1#top",
        4,
        *(
            'etag: W/"1"',
            "Content-Length: 0",
            "Set-Cookie: c;\r\n d",
            "Connection: x-hop",
            "X-Hop: 1",
        ),
    ),
    make_revisit_record("same time", "http://a.example/ü?x=1&y=2", 5, 'ETag: "2"'),
    make_revisit_record(
        "by date", "http://a.example/ü?x=1&y=2", 6, "Last-Modified: May"
    ),
    make_revisit_record(
        "tag first", "http://a.example/ü?x=1&y=2", 7, 'ETag: "1"', "Last-Modified: May"
    ),
    *[make_revisit_record("bare", "<http://b.example/>", 2)] * 2,
    make_revisit_record("no time", "http://b.example/", 99),
    make_revisit_record("no address", "", 9),
]
EXPECTED = [
    ("early", None, "no_response", None),
    ("merged", "old", "resolved", BINARY_PAYLOAD),
    ("same time", "old", "changed", None),
    ("by date", "new", "resolved", b"two"),
    ("tag first", "new", "changed", None),
    *[("bare", "tie2", "unverified", b"")] * 2,
    ("no time", None, "no_response", None),
    ("no address", None, "no_response", None),
]


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_resolves_revisits_in_plain_and_gzip_files(
    spark, tmp_path, set_option, broadcast_bytes
):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    set_option("spark.sql.files.maxPartitionBytes", "700k")
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS[1::2])))
    records_df = parse_records(read_warc(spark, str(tmp_path)))
    actual = rows.to_dicts(
        resolve_revisits(with_clashing_columns(records_df, "outcome", "identity"))
    )
    columns = ("record_id", "original_id", "outcome", "payload")
    rows.assert_same_rows([tuple(map(row.get, columns)) for row in actual], EXPECTED)
    (headers,) = (row["headers"] for row in actual if row["record_id"] == "merged")
    assert headers.split("\r\n") == [
        ORIGINAL_HEADERS[0],
        ORIGINAL_HEADERS[-1],
        'etag: W/"1"',
        "Set-Cookie: c; d",
    ]


def test_marks_malformed_records_incomplete(spark):
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        RECORDS[0][:400],
        b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n",
    ]
    parsed_df = parse_records(
        spark.createDataFrame([(raw,) for raw in malformed], "record binary")
    )
    assert [row.complete for row in parsed_df.collect()] == [False] * len(malformed)
    assert (
        resolve_revisits(parsed_df).collect()
        == resolve_revisits(parsed_df.limit(0)).collect()
        == []
    )


def test_canonical_url_preserves_path_case_port_and_query(spark):
    urls = [
        "http://a.example/P",
        "http://a.example/p",
        "http://a.example:8080/p",
        "http://a.example/p?q",
        None,
    ]
    canonical_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        canonical_url("url")
    )
    expected = ["a.example/P", "a.example/p", "a.example:8080/p", "a.example/p?q", None]
    assert [key for (key,) in canonical_df.collect()] == expected
