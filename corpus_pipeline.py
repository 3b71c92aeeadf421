"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns, regardless of their names. Every stage drops rows with
a null ``doc_id``, treats null text as empty, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.decontamination import drop_contaminated
from ridegrid.llm.near_duplicates import drop_near_duplicates
from ridegrid.llm.packing import pack_documents, explode_pieces
from ridegrid.llm.quality_rules import learn_quality_rules
from ridegrid.llm.queries import BYTE_TOKENIZER, EOS_TOKEN_ID
from ridegrid.llm.repeats import remove_spans_from_texts, find_repeated_spans
from ridegrid.llm.tokenizing import resolve_tokenizer_path
from ridegrid.plans.lineage import new_work_dir
from ridegrid.sources.files import join_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base limits (e.g. empty text) or rules learned from ``labels``."""
    return learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")).filter(
        docs
    )


def keep_one_of_each_kind(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and keep the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings, drop emptied documents and recompute ``n_chars``."""
    deduplicated = remove_spans_from_texts(docs, find_repeated_spans(docs))
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table by 5% or more."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece with its token ``ids``, checksum and sequence position."""
    pieces = explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_kind),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet to ``<out_dir>/<name>`` and read back by the next
    stage. ``out_dir`` defaults to a new directory under the session's shared directory.
    """
    out_dir = out_dir or new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(out_dir, name))
        docs = spark.read.parquet(join_path(out_dir, name))
    return docs
