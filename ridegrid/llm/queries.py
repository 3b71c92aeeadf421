"""Table-level queries for the corpus operators: ``(spark, data_dir) -> DataFrame``.

The queries return counts and digests. Call the operators directly to get texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.chat import render_chat_perspectives
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.decontamination import compute_benchmark_overlap
from ridegrid.llm.language import fit_language_model
from ridegrid.llm.near_duplicates import find_near_duplicate_groups
from ridegrid.llm.packing import pack_documents, explode_pieces
from ridegrid.llm.quality_rules import learn_quality_rules
from ridegrid.llm.repeats import remove_spans, find_repeated_spans
from ridegrid.llm.token_files import read_token_files, write_token_files
from ridegrid.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path
from ridegrid.llm.warc import read_archives, write_archives
from ridegrid.llm.weak_labels import fit_quality_scorer
from ridegrid.plans.lineage import new_work_dir

EOS_TOKEN_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that repeat in the corpus and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_spans(docs, find_repeated_spans(docs)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def arrow_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow files of token ids, read them back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_work_dir(spark, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    n_tokens = (F.length("ids") / TOKEN_DTYPE.itemsize).cast("bigint")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def crf_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict on all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = fit_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        _count("segments").alias("n_segments"),
    )


def dictionary_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as dictionary-compressed WARC files, read them back and summarize each record."""
    output_dir = new_work_dir(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained only on heuristic weak labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_scorer(docs).score(docs)


def first_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of each document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def decision_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document using the base thresholds and rules learned from labelled data."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.judge(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def set_sketch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text with a loss mask, once per participant."""
    perspectives = render_chat_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )
    n_messages = _count("messages").alias("n_messages")
    return perspectives.select(
        "conv_id", "part", "participant", n_messages, "text", "loss_mask"
    )


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("bigint")
