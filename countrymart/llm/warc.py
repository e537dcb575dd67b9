"""Write web pages to WARC 1.1 archives and read them back as sorted runs of captures.

Each record is a separate gzip member, so an index can point into an archive. Duplicate payloads are stored
once, and the other pages get revisit records. I/O goes through Spark's own writer and reader, so any file
system Spark supports works, and failed or repeated task attempts leave no orphaned files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    replace,
    sha1,
    struct,
    substring_index,
    timestamp_add,
    unhex,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countrymart.llm.batches import split_text_batches
from countrymart.llm.capture_index import CAPTURE_ORDER, url_key
from countrymart.llm.documents import broadcast_or_salted_join
from countrymart.sources.locations import Location
from countrymart.sources.scratch import materialize

SUFFIX = ".warc.gz"
CAPTURE_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, url_key string, timestamp string, record_id string, "
    "archive string, offset bigint, length bigint, run_place int"
)

# The revisit profile defined by the WARC standard, and the target URI for pages without a URL.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"

_CAPTURE_TYPES = ("response", "revisit")

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 4 << 20
_READ_BYTES = 8 << 10
_MAX_CONCURRENT_RENAMES = 32

# A gzip member ends with its little-endian uncompressed size, so members up to this size end with a zero byte.
_MAX_MEMBER_BYTES = (1 << 24) - 1


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    compression_level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` and exact duplicates of its row are written as responses,
    and the rest as revisits. Null ids sort lowest. A null or empty URL is written as ``about:blank``, whitespace
    and control characters in URLs are percent-encoded, and a null timestamp becomes the Unix epoch.
    An archive rolls over once it reaches ``archive_bytes``; long pages are never truncated or split across archives.
    """
    utc = timestamp_add(
        "SECOND",
        zeroifnull(unix_seconds(fetched_at)),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    date = concat(replace(utc.cast("string"), lit(" "), lit("T")), lit("Z"))
    capture = struct(
        col("page_id").cast("bigint").alias("page_id"), "url", date.alias("date")
    )
    captures = pages.select(
        capture.alias("capture"), coalesce("html", lit("")).cast("binary").alias("text")
    )
    captures = captures.withColumn("digest", unhex(sha1("text")))
    by_digest = captures.where(F.length("text") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    records = broadcast_or_salted_join(
        captures, materialize(originals.drop("copies"), "originals"), ["digest"], "left"
    )

    def build_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in split_text_batches(batches, _CHUNK_BYTES)
            for row in chunk.to_pylist()
        )
        members = (_compress(_format_record(**row), compression_level) for row in rows)
        for archive in _concat_gzip_members(members, archive_bytes):
            yield pa.record_batch({"archive": pa.array([archive[:-1]], pa.binary())})

    # The text writer appends a line separator to each row, which restores the archive's trailing zero byte.
    archives = records.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\0"
    )
    _rename_part_files(Location(pages.sparkSession, folder))


def read_captures(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Return one row per response or revisit in the archives in ``folder``, optionally with its ``payload``.

    The captures of each ``archive`` form a sorted run in index order, numbered by ``run_place``. ``offset`` and
    ``length`` locate the compressed record. A response's size and SHA-1 are computed from the bytes read, and
    corrupt data raises an error. A revisit has no payload, but reports the size and digest of the payload it
    refers to, or null if its headers omit them.

    Archives from other crawlers are supported if each record is compressed separately. Other record types
    are skipped, and their captures have no ``page_id``. A task holds one archive in memory at a time.
    """
    schema = StructType.fromDDL(CAPTURE_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                captures = [
                    _parse_capture(headers, block, payloads)
                    | {"archive": name, "offset": offset, "length": length}
                    for offset, length, headers, block in _iter_records(
                        memoryview(content.as_buffer())
                    )
                    if headers["warc-type"] in _CAPTURE_TYPES
                ]
                captures.sort(
                    key=lambda capture: [capture[column] for column in CAPTURE_ORDER]
                )
                for position, capture in enumerate(captures):
                    capture["run_place"] = position
                yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select(
        substring_index("path", "/", -1).alias("name"), "content"
    ).mapInArrow(parse_archives, schema)


def _rename_part_files(folder: Location) -> None:
    """Give Spark's part files the WARC suffix. Renames run concurrently, as each is a request on an object store."""

    def rename(name: str) -> None:
        (folder / name).rename(folder / f"{name.removesuffix('.txt')}{SUFFIX}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(rename, (name for name in folder.names() if name.endswith(".txt")))
        )


def _format_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
    )


def _record_id(capture: Mapping, digest: bytes) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest.hex()} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_record(
    digest: bytes, capture: Mapping, text: bytes, original: Mapping | None
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(text)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": capture["page_id"],
    }
    if original in (None, capture):
        block += text
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _compress(record: bytes, level: int) -> bytes:
    starts = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[start : start + _MAX_MEMBER_BYTES], level, _GZIP_WBITS)
        for start in starts
    )


def _concat_gzip_members(
    members: Iterable[bytes], archive_bytes: int
) -> Iterator[bytearray]:
    archive = bytearray()
    for member in members:
        archive += member
        if len(archive) >= archive_bytes:
            yield archive
            archive = bytearray()
    if archive:
        yield archive


def _decompress_member(content: memoryview, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return it with its end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        if not (chunk := content[offset : offset + _READ_BYTES]):
            raise ValueError("An archive ends within a record.")
        parts.append(decompressor.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decompressor.unused_data)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _iter_records(
    content: memoryview,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield the offset, compressed length, headers and content block of each record."""
    offset = 0
    while offset < len(content):
        member, end = _decompress_member(content, offset)
        headers, block = _split_header(member)
        size = int(headers["content-length"])
        while len(block) < size + len(_BLANK_LINE):
            member, end = _decompress_member(content, end)
            block += member
        if block[size:].strip():
            raise ValueError("The records of an archive must be compressed one by one.")
        yield offset, end - offset, headers, block[:size]
        offset = end


def _parse_payload_digest(headers: Mapping[str, str]) -> str | None:
    """Return a record's declared payload SHA-1 (Base32 or Base16) as a hex string, or None if it has none."""
    algorithm, _, encoded = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha1":
        return None
    return (
        encoded
        if len(encoded) == 40
        else base64.b32decode(encoded, casefold=True).hex()
    )


def _parse_capture(
    headers: Mapping[str, str], block: bytes, keep_payload: bool
) -> dict:
    http_headers, payload = (
        _split_header(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    declared_digest = _parse_payload_digest(headers)
    if headers["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"The payload of {headers['warc-record-id']} does not match its digest."
            )
    else:
        size = _parse_int(http_headers.get("content-length"))
        digest = declared_digest
        payload = None
    # WARC 1.0 may wrap the URI in angle brackets.
    url = re.sub(r"\A<(.+)>\Z", r"\1", headers["warc-target-uri"])
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if keep_payload else None,
        "record_type": headers["warc-type"],
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "url": url,
        "url_key": url_key(url),
        "timestamp": headers["warc-date"],
        "record_id": headers["warc-record-id"],
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
