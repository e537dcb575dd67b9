"""Tests for WARC archives of synthetic pages: lossless round trips, independent parsing and the merged index."""

import gzip
import hashlib
import json
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import timestamp_seconds

from countrymart.llm import queries
from countrymart.llm.capture_index import (
    CAPTURE_ORDER,
    loser_tree_merge,
    merge_index,
    url_key,
    write_index,
)
from countrymart.llm.warc import read_captures, write_archives
from tests.llm.made_up import LARGE_CORPUS_SETTINGS, documents, in_order
from tests.support import read_rows, collect_sorted_rows, settings

SCHEMA = "page_id bigint, url string, html string, second bigint"
DIGEST_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
PAGES = [
    *((i, "http://hot.test/", "é" * 500, 1_700_000_000 - i // 2) for i in range(60)),
    *(
        (100 + i, f"https://www.site{i % 7}.test/{i % 3}", f"<p>{i}</p>" * 200, i)
        for i in range(100)
    ),
    (201, "http://a.test/small", "x" * 999, 0),
    (202, "http://a.test/small", "x" * 999, 0),
    (203, None, None, None),
    (204, "", "", 0),
    (205, "http://a.test/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\x00🌟", 0),
    *[(206, "http://a.test/twice", "y" * 2000, 0)] * 2,
    (None, "http://a.test/anonymous", "y" * 2000, 0),
    (207, "http://a.test/long", "z" * 17_000_000, 0),
]


def compute_expected_digests(pages):
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    canonical_ids = {payload: page_id for page_id, payload in in_order(payloads)}
    for page_id, payload in payloads:
        dedup_fields = (
            ("revisit", canonical_ids[payload])
            if len(payload) >= 1000 and page_id != canonical_ids[payload]
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_fields


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "archives"
    with settings(
        spark, LARGE_CORPUS_SETTINGS | {"spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        write_archives(
            documents(spark, PAGES, SCHEMA),
            str(path),
            timestamp_seconds("second"),
            archive_bytes=4000,
        )
    return path


def test_payloads_round_trip_through_response_records(spark, folder):
    captures = read_captures(spark, str(folder), payloads=True).collect()
    assert in_order(capture[:5] for capture in captures) == in_order(
        compute_expected_digests(PAGES)
    )
    response_payloads = {
        capture.page_id: capture.payload
        for capture in captures
        if capture.record_type == "response"
    }
    assert {
        capture.page_id: response_payloads[capture.refers_to or capture.page_id]
        for capture in captures
    } == {page[0]: (page[2] or "").encode() for page in PAGES}
    timestamps = {capture.page_id: capture.timestamp for capture in captures}
    assert (timestamps[0], timestamps[203]) == (
        "2023-11-14T22:13:20Z",
        "1970-01-01T00:00:00Z",
    )


def test_archives_are_standard_gzip_and_offsets_point_to_single_records(spark, folder):
    captures = read_captures(spark, str(folder)).collect()
    archives = {path.name: path.read_bytes() for path in folder.glob("*.warc.gz")}
    assert len(archives) > 8 and sum(map(len, archives.values())) == sum(
        capture.length for capture in captures
    )
    for capture in captures:
        record = gzip.decompress(
            archives[capture.archive][capture.offset :][: capture.length]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {capture.record_type}\r\n".encode()
        )
        assert (
            body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_index_is_globally_sorted_and_numbers_captures_across_tasks(spark, folder):
    merged = merge_index(
        read_captures(spark, str(folder)), captures_per_task=15
    ).collect()
    index = sorted(
        merged, key=lambda capture: [capture[name] for name in CAPTURE_ORDER]
    )
    assert [capture.position for capture in index] == list(range(len(PAGES)))
    capture_counts = Counter()
    for capture in index:
        capture_counts[capture.url_key] += 1
        assert capture.capture_no == capture_counts[capture.url_key]
    assert capture_counts["test,hot)/"] == 60


def test_written_index_is_sorted_and_each_line_points_to_its_record(
    spark, folder, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_index(
            merge_index(read_captures(spark, str(folder))),
            str(tmp_path / "index"),
            lines_per_file=9,
        )
    files = sorted((tmp_path / "index").glob("part-*"))
    lines = [
        line.split(" ", 2) for path in files for line in path.read_text().splitlines()
    ]
    assert len(files) > 8 and len(lines) == len(PAGES)
    assert [line[:2] for line in lines] == sorted(line[:2] for line in lines)
    for _, timestamp, entry_json in lines:
        entry = json.loads(entry_json)
        record = gzip.decompress(
            (folder / entry["filename"]).read_bytes()[entry["offset"] :][
                : entry["length"]
            ]
        )
        assert (
            len(timestamp) == 14
            and f"WARC-Target-URI: {entry['url']}\r\n".encode() in record
        )


def build_third_party_record(record_type, block, *extra_headers):
    """Build a synthetic WARC record that mimics a third-party crawler's output."""
    header_lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:{len(block)}>",
        "WARC-Date: 2020-01-02T03:04:05Z",
    ]
    return (
        "\r\n".join(
            [*header_lines, *extra_headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_reads_third_party_archives(spark, tmp_path):
    target_header = "WARC-Target-URI: <http://other.test/>"
    digest = hashlib.sha1(b"body").hexdigest()
    records = [
        build_third_party_record("warcinfo", b"software: other"),
        build_third_party_record("request", b"GET / HTTP/1.1\r\n\r\n", target_header),
        build_third_party_record(
            "response",
            b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\nno colon\r\n\r\nbody",
            target_header,
        ),
        build_third_party_record(
            "revisit", b"", target_header, f"WARC-Payload-Digest: SHA1:{digest}"
        ),
        build_third_party_record(
            "response",
            b"body",
            "WARC-Target-URI: dns:other.test",
            "WARC-Payload-Digest: md5:00",
        ),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert collect_sorted_rows(
        read_captures(spark, str(tmp_path)), *DIGEST_COLUMNS, "url"
    ) == [
        (None, None, digest, "revisit", None, "http://other.test/"),
        (None, 4, digest, "response", None, "dns:other.test"),
        (None, 4, digest, "response", None, "http://other.test/"),
    ]


def test_rejects_archive_without_per_record_compression(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(build_third_party_record("warcinfo", b"") * 2)
    )
    with pytest.raises(PythonException, match="one by one"):
        read_captures(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(12))) for _ in range(count)]
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_equivalent_urls_normalize_to_same_key():
    assert url_key("HTTPS://me@WWW.Shop.Test:443/A?y=2&x=1#top") == url_key(
        "shop.test/a?x=1&y=2"
    )
    assert url_key("http://m.shop.test") == "test,shop,m)/"


def test_rejects_truncated_archive(spark, folder, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        max(path.read_bytes() for path in folder.glob("*.warc.gz"))[:-9]
    )
    with pytest.raises(PythonException, match="ends within a record"):
        read_captures(spark, str(tmp_path)).collect()


def test_empty_input_returns_empty_index(spark, tmp_path):
    write_archives(
        documents(spark, [], SCHEMA),
        str(tmp_path / "none"),
        timestamp_seconds("second"),
    )
    assert merge_index(read_captures(spark, str(tmp_path / "none"))).collect() == []


def test_query_round_trips_every_page(spark, medium_data):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(medium_data, "pages")
    ]
    assert collect_sorted_rows(
        queries.archive_pages(spark, medium_data), *DIGEST_COLUMNS
    ) == in_order(compute_expected_digests(pages))
