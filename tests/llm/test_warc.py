"""Round-trip synthetic pages through WARC archives using our reader and plain Zstandard."""

from __future__ import annotations

import base64
import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from ridegrid.llm import queries
from ridegrid.llm.corpus import SCHEMAS, read_corpus_table
from ridegrid.llm.warc import (
    read_archive_index,
    read_archives,
    read_record,
    write_archives,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.making import generate_text, with_conflicting_columns

FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    *[(n, f"http://example.org/{n}", "<p>same é</p>") for n in (3, 40, 7, 7)],
    (1, None, None),
    (2, "", ""),
    (5, "http://example.org/a b\r\nWARC-Type: é", FAKE_WARC_HEADER),
    (6, "http://example.org/long", generate_text(1, 700_000)),
    (None, "http://example.org/none", "no id"),
]
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages, min_revisit_bytes=0):
    payloads = [(i, (html or "").encode()) for i, _, html in pages if i is not None]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        is_revisit = (
            page_id != max_id_by_payload[payload] and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


def table(spark, pages):
    return with_conflicting_columns(make_df(spark, SCHEMAS["pages"], pages))


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    write_archives(
        table(spark, PAGES), str(tmp_path), min_revisit_bytes=min_revisit_bytes
    )
    records_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        records_df.select(REPORT_COLUMNS), expected_records(PAGES, min_revisit_bytes)
    )
    by_id = {row.page_id: row for row in records_df.collect()}
    assert by_id[5].url == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert (by_id[5].payload, by_id[3].payload) == (FAKE_WARC_HEADER.encode(), None)
    assert by_id[1].url == "urn:page:1"


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_each_record_is_a_zstd_frame_using_the_embedded_dictionary(
    spark, data_root, tmp_path
):
    pages_df = read_corpus_table(spark, str(data_root / "sf0.01"), "pages")
    write_archives(
        pages_df, str(tmp_path), datetime(2025, 1, 2, tzinfo=UTC), sample_records=120
    )
    (archive_path,) = tmp_path.glob("*.warc.zst")
    data = archive_path.read_bytes()
    entries = read_archive_index(spark, str(tmp_path)).collect()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    frames = [data[entry.offset :][: entry.length] for entry in entries]
    records = list(map(zstandard.ZstdDecompressor(dictionary).decompress, frames))
    assert magic == 0x184D2A5D and dictionary.dict_id()
    assert {zstandard.get_frame_parameters(f).dict_id for f in frames} == {
        dictionary.dict_id()
    }
    assert all(
        r.startswith(b"WARC/1.1\r\n") and b": 2025-01-02T00:00:00Z" in r
        for r in records
    )
    assert sum(map(len, frames)) < 0.75 * sum(
        len(zstandard.compress(r)) for r in records
    )

    html = pages_df.filter(pages_df.page_id == entries[9].page_id).first().html
    assert read_record(str(tmp_path), *entries[9][1:])["payload"] == html.encode()

    # Simulate corruption by flipping a bit in the last record's checksum.
    archive_path.write_bytes(data[:-1] + bytes([data[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_archives(spark, str(tmp_path)).collect()


def test_dictionary_warc_matches_reference_on_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    pages = read_corpus_table(spark, data_dir, "pages").collect()
    assert_same_rows(queries.dictionary_warc(spark, data_dir), expected_records(pages))
