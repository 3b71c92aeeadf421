"""Corpus table schemas, plus column expressions and sampling helpers shared across operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.plans.joins import fits_broadcast
from ridegrid.plans.lineage import checkpoint
from ridegrid.session import get_shuffle_partition_count

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def coalesce_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def drop_null_ids(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, keeping all columns."""
    return docs_df.filter(F.col("doc_id").isNotNull())


def select_texts(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Drops null ids; null text becomes empty."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return drop_null_ids(docs_df).select(
        doc_id, coalesce_to_empty("text").alias("text"), *extra_cols
    )


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents in the checkpointed ``ids_df``."""
    return drop_null_ids(docs_df).join(
        F.broadcast(ids_df) if fits_broadcast(ids_df) else ids_df, "doc_id", how
    )


def compute_sum(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def reduce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a table much smaller than the corpus, keeping enough partitions for all cores."""
    spark = df.sparkSession
    return df.coalesce(
        max(
            2 * spark.sparkContext.defaultParallelism,
            get_shuffle_partition_count(spark) // 16,
        )
    )


def pin_with_fewer_partitions(df: DataFrame) -> DataFrame:
    return checkpoint(reduce_partitions(df))


def join_skewed(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts with skewed keys to a lookup table (one row per key) that grows with the corpus.

    The lookup table is checkpointed first so that both sides are plain shuffles, which AQE requires
    to split a skewed partition across tasks.
    """
    return facts_df.join(pin_with_fewer_partitions(lookup_df), key, how)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` uses it, even inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def extract_words(text: Column, separators: str = WHITESPACE_CHARS) -> Column:
    """Split ``text`` on the regex character class ``separators``, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bounded_sample(
    df: DataFrame, max_rows: int, *keys: str, per: str | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``keys``.

    If ``per`` names a low-cardinality label column, the sample is stratified equally by label.
    Sampling is a filter, so the scan emits about ``max_rows`` rows regardless of its task count.
    """
    if per is None:
        fraction = F.lit(max_rows / max(df.count(), 1))
    else:
        label_counts = df.groupBy(per).count().collect()
        fraction = F.when(F.lit(False), 0.0)
        for label, count in label_counts:
            fraction = fraction.when(
                F.col(per) == label, max_rows / len(label_counts) / count
            )
    uniform_hash = F.pmod(F.xxhash64(*keys), F.lit(2**52)) / 2**52
    return (
        df.filter(uniform_hash < fraction)
        .orderBy(uniform_hash / fraction)
        .limit(max_rows)
    )
