"""Store web pages as WARC 1.1 archives, compressed per record with a Zstandard dictionary.

The files follow the ``.warc.zst`` layout: a skippable frame that holds the dictionary, then one
frame per record. This allows random access to any record by offset, while the dictionary recovers
most of the compression ratio lost by compressing small records independently.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegrid.llm.batches import BATCH_BYTES, Batches, map_arrow_batches, split_batches
from ridegrid.llm.corpus import bounded_sample, coalesce_to_empty
from ridegrid.llm.shard_files import (
    commit_index,
    create_file,
    resolve_uri,
    open_file,
    read_index,
    shard_name,
)
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint
from ridegrid.session import get_shuffle_partition_count

# Constants defined by the WARC standard and its Zstandard annex.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MAX_SAMPLE_BYTES = 32 << 10

_FRAME_HEADER_FORMAT = "<II"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_INDEX_SCHEMA = "page_id bigint, file string, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_records: int = 1000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response record and the others as revisit records that refer to it. The dictionary
    is trained on at most ``sample_records`` records of pages up to ``MAX_SAMPLE_BYTES``, since
    larger pages benefit little from it. ``captured_at`` sets ``WARC-Date`` and defaults to now.

    Null html becomes an empty payload. A null or empty url becomes ``urn:page:<id>``, and
    characters that are invalid in a URI are percent-encoded. Duplicate rows produce duplicate
    records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint").alias("page_id"),
        coalesce_to_empty("url").alias("url"),
        coalesce_to_empty("html").cast("binary").alias("payload"),
    )
    small_payloads = payloads.where(F.length("payload") <= MAX_SAMPLE_BYTES)
    sample = bounded_sample(small_payloads, sample_records, "page_id").collect()
    dictionary = _train_dictionary(
        [_build_page_record(date, *page) for page in sample], dictionary_bytes, level
    )
    records = _mark_duplicate_payloads(
        payloads, min_revisit_bytes
    ).sortWithinPartitions(*payloads.columns)
    write_partition = partial(
        _write_archive, resolve_uri(pages.sparkSession, folder), date, dictionary, level
    )
    commit_index(map_arrow_batches(records, write_partition, _INDEX_SCHEMA), folder)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location of each page's record: ``page_id``, ``file``, ``offset`` and ``length``."""
    return read_index(spark, folder, _INDEX_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records, failing if a payload does not match its digest.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1) and ``payload``. A revisit record has a null ``payload``, but
    carries the size and digest of the full payload and the page id of its response record.
    """
    files_df = (
        read_archive_index(spark, folder)
        .select("file")
        .distinct()
        .repartition(get_shuffle_partition_count(spark))
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return map_arrow_batches(
        files_df,
        partial(_read_archive_batches, resolve_uri(spark, folder), schema),
        _RECORD_SCHEMA,
    )


def read_record(folder: str, file: str, offset: int, length: int) -> dict[str, Any]:
    """Read one record by its ``read_archive_index`` entry, without scanning the archive."""
    with open_file(folder, file) as source:
        record = _load_decompressor(source).decompress(source.read_at(length, offset))
    return next(_iter_page_records(io.BytesIO(record)))


def _mark_duplicate_payloads(payloads: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: the id of the page that stores a duplicate's payload, otherwise null."""
    hashed_df = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    responses = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("lowest"))
        .where(F.col("lowest") < F.col("response"))
        .drop("lowest")
    )
    refers_to = F.nullif(F.col("response"), F.col("page_id")).alias("refers_to")
    return skew_safe_join(hashed_df, checkpoint(responses), ["content"], "left").select(
        *payloads.columns, refers_to
    )


def _train_dictionary(records: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, records, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few records to train on. Fall back to a raw-content dictionary, which can be any bytes.
        return b"".join([_serialize_headers(WARC_VERSION, {}), *records])[
            :dictionary_bytes
        ]


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return b"".join(
        [
            _serialize_headers(WARC_VERSION, {**headers, "Content-Length": len(block)}),
            block,
            b"\r\n\r\n",
        ]
    )


def _build_info_record(date: str, file_name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: ridegrid\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str, page_id: int, url: str, payload: bytes, refers_to: int | None = None
) -> bytes:
    digest = _compute_digest(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URL_PUNCTUATION) or f"urn:page:{page_id}",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_bytes = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        return _serialize_record(headers, http_header_bytes + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = _make_record_id(date, refers_to, digest)
    headers["WARC-Refers-To-Page-ID"] = refers_to
    return _serialize_record(headers, http_header_bytes)


def _write_archive(
    base_uri: str, date: str, dictionary: bytes, level: int, batches: Batches
) -> Batches:
    batches = split_batches(batches, "payload")
    if (first_batch := next(batches, None)) is None:
        return
    file_name = shard_name("pages", "warc.zst")
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    dictionary_payload = zstandard.compress(dictionary, level)
    frame_header = struct.pack(
        _FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary_payload)
    )
    with create_file(base_uri, file_name) as sink:
        offset = sink.write(frame_header + dictionary_payload)
        offset += sink.write(compress(_build_info_record(date, file_name)))
        for batch in chain([first_batch], batches):
            index_entries = []
            for page in batch.to_pylist():
                length = sink.write(compress(_build_page_record(date, **page)))
                index_entries.append(
                    {
                        "page_id": page["page_id"],
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
            yield pa.RecordBatch.from_pylist(index_entries)


def _read_archive_batches(
    base_uri: str, schema: pa.Schema, batches: Batches
) -> Batches:
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with open_file(base_uri, file_name) as source:
            reader = _load_decompressor(source).stream_reader(
                source, read_across_frames=True
            )
            buffer, buffered_bytes = [], 0
            for page in _iter_page_records(io.BufferedReader(reader)):
                buffer.append(page)
                buffered_bytes += page["payload_bytes"] + len(page["url"])
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)


def _load_decompressor(source: pa.NativeFile) -> zstandard.ZstdDecompressor:
    magic, frame_size = struct.unpack(
        _FRAME_HEADER_FORMAT, source.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.decompress(source.read(frame_size))
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Skip the start line and parse headers up to the next blank line. Return ``{}`` at EOF."""
    stream.readline()
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    return headers


def _iter_page_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    while headers := _read_headers(stream):
        block = io.BytesIO(stream.read(int(headers["Content-Length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} is cut short")
        if headers["WARC-Type"] == "warcinfo":
            continue
        payload_size = int(_read_headers(block)["Content-Length"])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = block.read() if headers["WARC-Type"] == "response" else None
        if payload is not None and (len(payload), _compute_digest(payload)) != (
            payload_size,
            digest,
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "page_id": int(headers["WARC-Page-ID"]),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": (
                int(headers["WARC-Refers-To-Page-ID"]) if payload is None else None
            ),
            "payload_bytes": payload_size,
            "payload_digest": digest,
            "payload": payload,
        }
