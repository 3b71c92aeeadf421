"""Tests for parsing numbers, timestamps, messages and trip files. Malformed input is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
import zlib
from itertools import groupby

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ridegrid.functions.text import to_decimal, to_epoch_seconds, to_whole_number
from ridegrid.operators.messages import parse_orders, parse_pings
from ridegrid.operators.trips import RAW_COLUMNS
from ridegrid.queries.messages import pings_typed
from ridegrid.queries.trips import trips_csv_scan, trips_sql_view
from ridegrid.session import overriding
from ridegrid.sources.brokers import KafkaSource, kafka_records_to_messages
from ridegrid.sources.trip_files import parse_trip_lines, read_trip_files
from ridegrid.sources.warehouse import read_table
from tests.building import BASE_TIME, make_df, message, write_tables
from tests.comparing import assert_same_rows, to_sorted_rows

HEADER = ",".join(RAW_COLUMNS)


def assert_parses(spark, parser, valid, invalid):
    expected = [*valid.items(), *((text, None) for text in invalid)]
    input_df = make_df(spark, "text string", [row[:1] for row in expected])
    assert_same_rows(
        input_df.select("text", parser(F.col("text"))), expected, tolerance=0
    )


def parse_with_python(lines):
    for file_name, rows in groupby(sorted(lines), key=lambda line: line[0]):
        header, *records = (next(csv.reader([text]), []) for _, _, text in rows)
        header = [column.lower() for column in header]
        if set(RAW_COLUMNS) <= set(header):
            for record in filter(None, records):
                record += [""] * len(header)
                yield file_name, *(
                    record[header.index(column)] or None for column in RAW_COLUMNS
                )


def test_parses_decimals(spark):
    valid = {"1": 1.0, " -.5 ": -0.5, "4E+01": 40.0, "+7.": 7.0, "1e-999": 0.0}
    invalid = [
        None,
        "",
        ".",
        "e5",
        "1e",
        "NaN",
        "-Infinity",
        "1e999",
        "1,5",
        "1f",
        "\t1",
        "1\n",
    ]
    assert_parses(
        spark, to_decimal, valid, invalid + ["−1", "１", "0x10", "1 2", "--1"]
    )


def test_parses_integers(spark):
    valid = {" +7 ": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    assert_parses(
        spark, to_whole_number, valid, [None, "", "+", "1.0", "1e3", str(2**63), "7\n"]
    )


def test_parses_timestamps_as_utc_with_strict_format(spark):
    valid = {"1969-12-31 23:59:59": -1, "2024-03-10 02:30:00": 1_710_037_800}
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01 0:00:00",
    ]
    assert_parses(
        spark, to_epoch_seconds, valid, invalid + ["2024-01-01 00:00:00Z", None]
    )


def test_malformed_messages_are_dropped_and_counted(spark):
    payloads = ["1,2,3,4,extra", " ,2,3", "1,2", None, "1,NaN,3,4"]
    messages_df = make_df(
        spark, "ping_messages", [message(payload) for payload in payloads]
    )
    ping_metrics = Observation()
    order_metrics = Observation()
    assert [
        row.driver_id for row in parse_pings(messages_df, ping_metrics).collect()
    ] == [1]
    assert [
        row.order_id for row in parse_orders(messages_df, order_metrics).collect()
    ] == ["1", None]
    assert ping_metrics.get == {"messages": 5, "malformed": 4}
    assert order_metrics.get == {"messages": 5, "malformed": 3}


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    positions = [
        (topic, partition, offset)
        for topic in "ab"
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "topic string, partition bigint, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark, schema, [(*position, BASE_TIME) for position in positions]
    ).withColumns({"key": F.lit(None).cast("binary"), "value": F.lit(b"1,2,3,4")})
    pings = parse_pings(kafka_records_to_messages(records_df, ["b", "a"])).collect()
    assert len({row.record_id for row in pings}) == len(positions)
    assert KafkaSource(spark, "broker:9092").reader_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }


def test_trips_csv_scan_matches_python_csv_reader(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    lines = to_sorted_rows(read_table(spark, data_dir, "trip_file_lines"))
    assert_same_rows(trips_csv_scan(spark, data_dir), parse_with_python(lines))


def test_csv_parsing_handles_quoting_and_any_column_order(spark):
    rng, lines = random.Random(1), []

    def random_field():
        return "".join(rng.choices('a," \\é', k=rng.randrange(4)))

    for file_no, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 3):
        header = rng.sample([*map(str.title, RAW_COLUMNS), "note", "payment_type"], 10)
        records = [
            [random_field() for _ in range(rng.randrange(14))] for _ in range(60)
        ]
        for line_no, record in enumerate(
            [header, *records, header, ['"' * 50_000] * 10], start=3
        ):
            csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(record)
            lines.append(
                (str(file_no), line_no, buffer.getvalue().removesuffix("\r\n"))
            )
    parsed = parse_trip_lines(make_df(spark, "trip_file_lines", lines))
    assert_same_rows(parsed.trips, parse_with_python(lines))


def test_file_missing_required_column_is_rejected(spark):
    homoglyph_header = HEADER.replace(
        "pickup_latitude", "pic\N{KELVIN SIGN}up_latitude"
    )
    lines = [
        ("a", 1, homoglyph_header),
        ("a", 2, HEADER),
        ("b", 1, ""),
        ("b", 2, HEADER),
    ]
    parsed = parse_trip_lines(make_df(spark, "trip_file_lines", lines))
    assert parsed.trips.isEmpty()
    assert_same_rows(
        parsed.refused, [("a", ["pickup_latitude"]), ("b", list(RAW_COLUMNS))]
    )


def test_each_file_uses_its_own_header_across_input_splits(spark, tmp_path):
    records = [[f"{column}{n}" for column in "abcdefgh"] for n in range(500)]
    standard_csv = "\n".join([HEADER, *map(",".join, records)])
    reversed_csv = "\r\n".join(
        ",".join(reversed(row)) for row in [RAW_COLUMNS, *records]
    )
    (tmp_path / "with mark.csv").write_text("\N{BYTE ORDER MARK}" + standard_csv)
    (tmp_path / "backward.csv").write_text(reversed_csv)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(reversed_csv.encode()))
    (tmp_path / "zones.csv").write_text("zone\n1")
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        parsed = read_trip_files(spark, str(tmp_path))
        assert_same_rows(parsed.trips.drop("file_name"), records * 3)
    assert [row.file_name.rsplit("/")[-1] for row in parsed.refused.collect()] == [
        "zones.csv"
    ]


def test_header_is_read_without_scanning_whole_file(spark, tmp_path):
    rng = random.Random(2)
    lines = [HEADER, *(str(rng.random()) for _ in range(900_000))]
    compressed = gzip.compress("\n".join(lines).encode(), compresslevel=1)
    (tmp_path / "cut short.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert read_trip_files(spark, str(tmp_path)).refused.isEmpty()


def test_reads_file_with_spark_only_compression_codec(spark, tmp_path):
    compressed = zlib.compress(f"{HEADER}\na,b,c,d,e,f,g,h".encode())
    (tmp_path / "trips.csv.deflate").write_bytes(compressed)
    assert_same_rows(
        read_trip_files(spark, str(tmp_path)).trips.drop("file_name"), ["abcdefgh"]
    )


def test_pings_typed_logs_dropped_message_count(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, ping_messages=[message("1,2,3,4"), message("1,2")]
    )
    assert pings_typed(spark, data_dir).count() == 1
    assert "dropped 1 of 2 pings" in caplog.text


def test_raw_trips_can_be_queried_with_sql(spark, tables):
    by_payment = trips_sql_view(spark, tables).collect()
    total = spark.sql("SELECT count(*) FROM tripdata").first()[0]
    assert total == sum(row.trips for row in by_payment) > 0
