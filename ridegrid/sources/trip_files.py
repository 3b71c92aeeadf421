"""Read trip CSV files whose headers may differ from file to file.

Spark's CSV reader applies one header to all files by position, which silently swaps columns when
fleets order them differently. This module reads the files as text, maps each header to the
positions of the required columns, and joins those positions back to the file's lines. Large files
are still split across tasks. Fields may be double-quoted, with embedded quotes escaped by doubling.
Backslashes are literal, and multiline records are not supported.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import ascii_lower, split_csv_fields, csv_value
from ridegrid.operators.trips import RAW_COLUMNS
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint, with_columns_no_pushdown
from ridegrid.plans.workers import apply_per_batch

_HADOOP_ONLY_CODECS = (".deflate", ".lz4", ".lzo", ".snappy")


class TripFiles(NamedTuple):
    """Raw ``trips`` from valid files, and rejected files (``refused``) with the missing columns."""

    trips: DataFrame
    refused: DataFrame


def read_trip_files(spark: SparkSession, path: str) -> TripFiles:
    """Read trip CSVs from a file, directory or glob, skipping lines equal to the header.

    Executors fetch only the first line of each file, so file bodies are scanned once. If pyarrow
    cannot open a file, header detection falls back to reading each file's first split with Spark.
    """
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
    files_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    schema = "file_name string, line_no bigint, line_text string"
    headers_df = _parse_headers(apply_per_batch(files_df, _read_header_lines, schema))
    if not headers_df.where(F.col("header").isNull()).isEmpty():
        first_splits_df = lines_df.where(F.col("block_start") == 0)
        headers_df = _parse_headers(
            first_splits_df.withColumn("line_no", F.monotonically_increasing_id())
        )
    return _select_trip_columns(
        lines_df, headers_df, F.col("line_text") != F.col("header")
    )


def parse_trip_lines(lines_df: DataFrame) -> TripFiles:
    """Parse CSV files stored as rows of ``file_name``, ``line_no`` and ``line_text``."""
    line_no = F.col("line_no")
    first_lines_df = lines_df.groupBy("file_name").agg(F.min(line_no).alias("line_no"))
    # This bound (usually 1) is pushed down to the scan, so header detection skips most of the data.
    header_candidates_df = lines_df.where(
        line_no <= F.lit(first_lines_df.agg(F.max(line_no)).first()[0])
    )
    return _select_trip_columns(
        lines_df, _parse_headers(header_candidates_df), line_no > F.col("header_no")
    )


def _read_header_lines(files_pdf: pd.DataFrame) -> pd.DataFrame:
    paths = files_pdf["file_path"]
    return pd.DataFrame(
        {"file_name": paths, "line_no": 1, "line_text": paths.map(_read_first_line)}
    )


def _read_first_line(uri: str) -> str | None:
    if uri.endswith(_HADOOP_ONLY_CODECS):
        return None
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        stream = filesystem.open_input_stream(path)
    except (OSError, ValueError):
        return None
    with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as reader:
        return reader.readline().removesuffix("\n")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header, the positions of the required columns, and any missing columns."""
    column_names = F.transform(
        split_csv_fields(ascii_lower(F.col("header"))), csv_value
    )
    required_columns = F.lit(list(RAW_COLUMNS))
    positions = F.transform(
        required_columns, lambda name: F.array_position("names", name).cast("int") - 1
    )
    return checkpoint(
        lines_df.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header"),
        )
        .withColumn("names", column_names)
        .withColumns(
            {
                "positions": positions,
                "missing_columns": F.array_except(required_columns, "names"),
            }
        )
        .drop("names")
    )


def _select_trip_columns(
    lines_df: DataFrame, headers_df: DataFrame, is_record: Column
) -> TripFiles:
    has_all_columns = F.size("missing_columns") == 0
    column_exprs = {
        name: csv_value(F.get("fields", F.col("positions")[index]))
        for index, name in enumerate(RAW_COLUMNS)
    }
    records_df = (
        skew_safe_join(
            lines_df,
            headers_df.where(has_all_columns).drop("missing_columns"),
            ["file_name"],
        )
        .where(is_record & (F.col("line_text") != ""))
        .withColumn("fields", split_csv_fields(F.col("line_text")))
    )
    trips_df = with_columns_no_pushdown(records_df, column_exprs).select(
        "file_name", *column_exprs
    )
    return TripFiles(
        trips_df,
        headers_df.where(~has_all_columns).select("file_name", "missing_columns"),
    )
