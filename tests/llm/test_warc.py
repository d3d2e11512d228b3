"""Tests for reading and writing WARC files. All URLs, headers and archives are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from patronage.llm import jobs
from patronage.llm.warc_captures import assemble_captures
from patronage.llm.warc_files import read_records, write_archives
from tests.llm.corpora import create_corpus_df

FETCH_SCHEMA = """fetch_id long, url string, fetched_at timestamp, request_head string, response_head string,
    payload binary, metadata map<string, string>"""
FETCH_TIME = datetime(2018, 11, 4, 0, 30, tzinfo=UTC)


def record(record_type, record_id, *concurrent_ids, block=b"body"):
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *[f"WARC-Record-ID: <{record_id}>"] * bool(record_id),
    ]
    headers += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ] + [f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_fetches_round_trip_with_deduplicated_payloads(spark, tmp_path):
    nested_warc_payload = b"\r\n\r\n" + record("response", "inner") + bytes(range(256))
    payloads = [
        nested_warc_payload,
        b"x" * 3_000_000,
        None,
        b"",
        b"ab",
        b"ab",
        *[b"popular"] * 30,
    ]
    rows = [
        (
            i,
            f"http://a.test/{i}",
            FETCH_TIME,
            f"GET /{i} HTTP/1.1\nHost: a.test",
            "HTTP/1.1 200 OK",
            payload,
            {"n": f"é{i}"},
        )
        for i, payload in enumerate(payloads)
    ]
    edge_cases = [
        rows[0],
        (None, None, None, None, None, b"bare", None),
        (99, "http://a\r\nX: y", FETCH_TIME, "", "", b"sly", {}),
    ]
    fetches = create_corpus_df(spark, rows + edge_cases, FETCH_SCHEMA)
    manifest = write_archives(
        fetches, tmp_path, min_revisit_bytes=3, archive_bytes=1_100_000
    ).collect()
    assert (
        len(manifest) == 3 and sum(file.n_fetches for file in manifest) == len(rows) + 2
    )

    captures = {
        row.response.url: row
        for row in jobs.archive_captures(spark, f"{tmp_path}/*.warc.gz").collect()
    }
    payload_only = captures.pop(None)
    crlf_injection = captures.pop("http://a%0D%0AX: y")
    assert (
        payload_only.response.payload,
        payload_only.requests,
        payload_only.metadata,
        crlf_injection.response.payload,
    ) == (b"bare", [], [], b"sly")
    assert len(captures) == len(rows)
    for i, url, _, request_head, _, payload, _ in rows:
        capture = captures[url]
        stored = (capture.original or capture).response
        expected = ("revisit", "http://a.test/35") if 6 <= i < 35 else ("response", url)
        assert (capture.response.record_type, stored.url) == expected
        assert (
            stored.payload == (payload or b"")
            and stored.payload_digest == capture.response.stated_digest
        )
        assert capture.response.date.astimezone(UTC) == FETCH_TIME
        assert [request.http_head for request in capture.requests] == [
            request_head.replace("\n", "\r\n")
        ]
        assert [metadata.fields for metadata in capture.metadata] == [[("n", f"é{i}")]]
    assert (
        captures["http://a.test/2"].response.payload_digest
        == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )

    first_member = zlib.decompressobj(31).decompress(
        next(tmp_path.glob("*.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and first_member.count(b"WARC/1.1") == 1
    )


def test_concurrent_to_links_resolve_in_both_directions_and_across_archives(
    spark, tmp_path
):
    forward = [
        record("request", "q1", "r1"),
        record("metadata", "m1", "r1"),
        record("metadata", "m1b", "gone", "r1"),
    ]
    backward = [
        record("request", "q2"),
        record("response", "r2", "q2"),
        record("metadata", "m2", "q2"),
    ]
    edge_cases = [
        record("request", "q3", "gone"),
        record("warcinfo", "about"),
        record("metadata", "shared", "r2", "r1"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*forward, *backward, *edge_cases, record("resource", None)])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join([record("response", "r1"), *backward]))
    )
    (tmp_path / "empty.warc").write_bytes(b"")

    captures = assemble_captures(read_records(spark, f"{tmp_path}/*"))
    select_exprs = (
        "left(capture_id, 4)",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    )
    assert sorted(map(tuple, captures.selectExpr(*select_exprs).collect())) == [
        ("<q3>", None, ["<q3>"], []),
        ("<r1>", "response", ["<q1>"], ["<m1>", "<m1b>", "<shared>"]),
        ("<r2>", "response", ["<q2>"], ["<m2>"]),
        ("md5:", "resource", [], []),
    ]


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(record("response", "r1")[:-6])
    with pytest.raises(PythonException, match="short.warc: A record"):
        read_records(spark, f"{tmp_path}/*").collect()
