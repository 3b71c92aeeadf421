"""Detect benchmark contamination in training documents with a prefix-filtered set join.

Each window of a benchmark item is a set of positional word shingles. A document span that matches
the window with at most ``k`` substitutions is missing at most ``k * width`` of them, so it must
contain at least one of any ``k * width + 1``. Only that many are indexed per window, choosing the
rarest in the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.corpus import (
    ascii_lower,
    filter_by_ids,
    coalesce_to_empty,
    select_texts,
    compute_sum,
    extract_words,
)
from ridegrid.plans.lineage import checkpoint

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

_WORD_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class OverlapRule:
    """Matching criteria for benchmark text and the threshold for marking a document contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span with at most ``changed_words`` substitutions. The tolerance is
    reduced for windows so short that the substitutions could alter every shingle.
    ``shingle_words`` is the shingle width.
    """

    window_words: int = 13
    changed_words: int = 0
    shingle_words: int = 3
    contaminated_percent: int = 5


def compute_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_index_bytes: int = 64 << 20,
) -> DataFrame:
    """Measure each document's overlap with the windows of ``benchmark_df`` (``item_id``, ``text``).

    Texts are lowercased (A-Z only) and split on ``SEPARATORS``. Returns ``doc_id``, ``n_words``,
    ``occurrences`` (``start`` and ``length`` in words), ``n_hit`` (words covered by any
    occurrence), ``item_ids`` (sorted) and ``contaminated``.

    The corpus is never shuffled. The windows are hash-partitioned into blocks, each with an
    estimated index size of up to about ``max_index_bytes``. Blocks are broadcast one at a time, and
    each costs two corpus scans: one to count shingle frequencies and one to match.

    Null or empty text has no words, so such an item has no windows. Rows that share a ``doc_id``
    produce one row, and duplicate items count once. An item with a null id counts towards ``n_hit``
    but is omitted from ``item_ids``. Ties in shingle frequency are broken by offset.
    """
    corpus_df = select_texts(docs_df).select("doc_id", _words("text").alias("words"))
    windows_df = checkpoint(_build_item_windows(benchmark_df, rule))
    row_bytes = F.octet_length(
        F.concat_ws("", F.col("item_id").cast("string"), "window")
    )
    row_bytes += _WORD_OVERHEAD_BYTES * (F.size("window") + 2)
    num_blocks = math.ceil(
        compute_sum(windows_df, row_bytes * F.col("prefix")) / max_index_bytes
    )
    if num_blocks <= 1:
        matches_df = _find_window_matches(corpus_df, windows_df, rule)
    else:
        block_id = F.pmod(F.xxhash64("item_id", "window"), F.lit(num_blocks))
        block_matches = (
            checkpoint(
                _find_window_matches(corpus_df, windows_df.filter(block_id == i), rule)
            )
            for i in range(num_blocks)
        )
        matches_df = reduce(DataFrame.unionByName, block_matches)

    doc_matches_df = matches_df.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sort_array(F.collect_set("occurrence")).alias("occurrences"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.transform(
        "occurrences", lambda span: F.sequence(span.start, span.start + span.length - 1)
    )
    n_hit = F.col("n_hit")
    meets_threshold = 100 * n_hit >= rule.contaminated_percent * F.col("n_words")
    overlap_df = doc_matches_df.withColumn(
        "n_hit", F.size(F.array_distinct(F.flatten(hit_positions))).cast("bigint")
    )
    return overlap_df.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents flagged by ``compute_benchmark_overlap``, keeping all columns."""
    contaminated_ids_df = (
        compute_benchmark_overlap(docs_df, benchmark_df, rule)
        .filter("contaminated")
        .select("doc_id")
    )
    return filter_by_ids(docs_df, checkpoint(contaminated_ids_df), "left_anti")


def _words(column: str) -> Column:
    return extract_words(ascii_lower(coalesce_to_empty(column)), SEPARATORS)


def _build_item_windows(benchmark_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each item's distinct windows with their shingle width, tolerance and prefix length."""
    last_start = F.greatest(F.size("words") - rule.window_words + 1, F.lit(1))
    width = F.least(F.size("window"), F.lit(rule.shingle_words))
    tolerance = F.least(
        F.floor((F.size("window") - width) / width), F.lit(rule.changed_words)
    )
    return (
        benchmark_df.select("item_id", _words("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id",
            F.slice("words", F.col("first"), rule.window_words).alias("window"),
        )
        .distinct()
        .withColumns(
            {"width": width, "tolerance": tolerance, "prefix": tolerance * width + 1}
        )
    )


def _explode_shingles(corpus_df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents to one row per word position and shingle width, retaining empty documents.

    Whole-stage codegen shares ``words`` across the exploded rows without copying it. A shuffle or
    higher-order function breaks this, so drop the column before using either.
    """
    position = F.col("place")
    exploded_df = corpus_df.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    hashes = [
        F.xxhash64(*(F.get("words", position + i) for i in range(width)))
        for width in widths
    ]
    return exploded_df.withColumn(
        "shingle", F.explode(F.array(*hashes)) if hashes[1:] else hashes[0]
    )


def _build_prefix_index(
    windows_df: DataFrame, corpus_shingles_df: DataFrame
) -> DataFrame:
    """Index each window by its rarest shingles, with each shingle's ``offset`` in the window."""
    offsets = F.sequence(F.lit(0), F.size("window") - F.col("width"))
    window_shingles_df = windows_df.withColumn("offset", F.explode(offsets)).withColumn(
        "shingle", F.xxhash64(F.slice("window", F.col("offset") + 1, F.col("width")))
    )
    distinct_shingles_df = F.broadcast(window_shingles_df.select("shingle").distinct())
    shingle_counts_df = (
        corpus_shingles_df.join(distinct_shingles_df, "shingle")
        .groupBy("shingle")
        .count()
    )
    by_rarity = Window.partitionBy("item_id", "window").orderBy(
        F.zeroifnull("count"), "offset"
    )
    return (
        window_shingles_df.join(
            F.broadcast(checkpoint(shingle_counts_df)), "shingle", "left"
        )
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter(F.col("rarity") <= F.col("prefix"))
        .select(
            F.col("shingle").alias("token"), "offset", "window", "tolerance", "item_id"
        )
    )


def _find_window_matches(
    corpus_df: DataFrame, windows_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return a row for each match of a block's windows, and at least one row per document."""
    widths = [row.width for row in windows_df.select("width").distinct().collect()]
    shingles_df = _explode_shingles(corpus_df, sorted(widths) or [rule.shingle_words])
    n_words = F.size("words")
    length = F.size("window")
    start = F.col("place") - F.col("offset")
    in_bounds = (length <= n_words) & start.between(0, n_words - length)
    num_mismatches = sum(
        F.when(F.get("words", start + i) != F.get("window", i), 1).otherwise(0)
        for i in range(rule.window_words)
    )
    join_condition = (
        (F.col("shingle") == F.col("token"))
        & in_bounds
        & (num_mismatches <= F.col("tolerance"))
    )
    is_match = F.col("token").isNotNull()
    occurrence = F.when(
        is_match, F.struct(start.alias("start"), length.alias("length"))
    )
    return (
        shingles_df.join(
            F.broadcast(_build_prefix_index(windows_df, shingles_df)),
            join_condition,
            "left",
        )
        .filter(is_match | (F.zeroifnull("place") == 0))
        .select(
            "doc_id",
            n_words.alias("n_words"),
            occurrence.alias("occurrence"),
            "item_id",
        )
    )
