"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Equal windows are adjacent in a suffix array, but
a single array over the whole corpus would run as one task, so the text is first sharded by content:

1. A window's *anchor* is its minimizer, the smallest hash among its fixed-length substrings. Equal
   windows share an anchor, as do runs of dozens of consecutive windows.
2. All windows with a given anchor are routed to the shard of one text that contains it, the
   anchor's *owner*. Near duplicates are therefore shuffled as long contiguous passages. An anchor
   that occurs only once cannot be part of a repeat.
3. Each shard's suffixes are sorted by external induced sorting, and adjacent suffixes with a common
   prefix of ``min_bytes`` are repeats. Hashes are used only for routing; matches compare bytes.
4. A skewed owner, one with more text than the target shard size, is salted across several shards.
   Each of them forwards one instance of every window to another pass, which uses whole windows as
   anchors. This costs one shuffled row per distinct window of the skewed owner, and keeps every
   shard near the target size.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    split_batches,
)
from ridegrid.llm.corpus import (
    drop_null_ids,
    join_skewed,
    bind_once,
    reduce_partitions,
    coalesce_to_empty,
    pin_with_fewer_partitions,
    select_texts,
    compute_sum,
)
from ridegrid.llm.induced_sorting import build_suffix_array
from ridegrid.llm.shard_files import resolve_uri
from ridegrid.llm.spilling import DiskQueue, SpillConfig
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint, get_shared_dir, with_columns_no_pushdown
from ridegrid.session import get_shuffle_partition_count

PIECE_WINDOWS = 1 << 14

_PIECE = ["doc_id", "offset"]
_HASH_BYTES = 128 << 10
_HASH_FACTOR = 0x9E3779B97F4A7C15
_ANCHOR_SCHEMA = (
    "anchor bigint, source bigint, doc_id bigint, offset int, first int, last int"
)
_FINDING_SCHEMA = "doc_id bigint, start int, end int, undecided binary"


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 4 << 20,
    memory_bytes: int = 8 << 20,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Find the byte ranges covered by ``min_bytes``-byte substrings that occur more than once.

    Texts are read as UTF-8. Every occurrence is reported. Occurrences may overlap or be in the same
    document, but never cross a document boundary. Returns ``doc_id`` and ``spans`` for documents
    with repeats, where ``spans`` lists the maximal covered ranges ``[start, end)`` in order.

    Each shard holds about ``shard_bytes`` of text. Each array or queue used to sort it keeps at
    most ``memory_bytes`` in memory and spills to ``scratch_dir``, a path mounted on every executor.
    It defaults to the session's shared directory; if that is not mounted, sorts run in memory.

    Null, empty and short texts have no spans. A duplicate row counts as a second occurrence of its
    text. Spans from different texts with the same id are merged.
    """
    spark = docs.sparkSession
    spill_config = SpillConfig(
        scratch_dir or _get_shared_mount_path(spark), memory_bytes
    )
    data = F.col("text").cast("binary")
    texts = (
        select_texts(docs)
        .select("doc_id", data.alias("data"))
        .filter(F.length("data") >= min_bytes)
    )

    # Deduplicate identical texts first, so each group of exact duplicates is sorted at most once.
    duplicates = _find_exact_duplicates(texts)
    span_dfs = [duplicates.select("doc_id", F.lit(0).alias("start"), "end")]
    redundant_ids = duplicates.filter("spare").select("doc_id")
    pieces = _split_into_chunks(texts, min_bytes)

    passes = ((math.ceil(min_bytes / 3), True), (min_bytes, True), (min_bytes, False))
    for anchor_bytes, allow_salting in passes:
        routes = _routes(pieces, min_bytes, anchor_bytes).join(
            redundant_ids, "doc_id", "left_anti"
        )
        shards = _build_shards(
            pieces, pin_with_fewer_partitions(routes), shard_bytes, allow_salting
        )
        findings = checkpoint(
            map_arrow_batches(
                shards,
                partial(_find_shard_repeats, min_bytes, spill_config),
                _FINDING_SCHEMA,
            )
        )
        findings = reduce_partitions(findings)
        is_decided = F.col("undecided").isNull()
        span_dfs.append(findings.filter(is_decided).drop("undecided"))
        pieces = findings.filter(~is_decided).select("doc_id", "start", "undecided")
        pieces = pieces.toDF(*_PIECE, "data").withColumn("source", F.xxhash64(*_PIECE))
        if pieces.isEmpty():
            break
    return _merge_overlapping_spans(reduce(DataFrame.unionByName, span_dfs))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``spans`` (possibly empty) and ``kept`` bytes."""
    joined = select_texts(docs).join(spans, "doc_id", "left")
    with_spans = joined.withColumn("spans", F.coalesce("spans", F.array()))
    kept_bytes = _bytes_outside_spans(
        F.col("text"), F.col("spans"), whole_characters=False
    ).cast("binary")
    n_bytes = F.octet_length("text").cast("bigint")
    return with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", kept_bytes.alias("kept")
    )


def remove_spans_from_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from ``text``, leaving other columns and rows without spans unchanged.

    Partially covered characters are removed too, so texts remain valid UTF-8. Documents that
    become empty are dropped.
    """
    rows = drop_null_ids(docs).select("doc_id", F.struct("*").alias("row"))
    cleaned_text = _bytes_outside_spans(
        coalesce_to_empty("row.text"), F.col("spans"), whole_characters=True
    )
    joined = rows.join(spans, "doc_id", "left")
    joined = joined.select(
        "row", F.when(F.col("spans").isNotNull(), cleaned_text).alias("cut")
    )
    remaining = joined.filter(~F.col("cut").eqNullSafe(""))
    updated_row = F.col("row").withField("text", F.coalesce("cut", "row.text"))
    return remaining.select(updated_row.alias("row")).select("row.*")


def _get_shared_mount_path(spark: SparkSession) -> str | None:
    uri = urlsplit(resolve_uri(spark, get_shared_dir(spark)))
    return unquote(uri.path) if uri.scheme == "file" else None


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find documents with identical text. All but the lowest id in each group are ``spare``."""
    content_hash = F.unhex(F.sha2("data", 256)).alias("content")
    digests = pin_with_fewer_partitions(
        texts.select("doc_id", F.length("data").alias("end"), content_hash)
    )
    groups = digests.groupBy("content").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("one")
    )
    duplicates = join_skewed(digests, groups.filter(F.col("rows") > 1), "content")
    is_redundant = F.col("doc_id") != F.col("one")
    return pin_with_fewer_partitions(
        duplicates.select("doc_id", "end", is_redundant.alias("spare"))
    )


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split long texts into overlapping pieces so that every window falls in exactly one piece.

    ``source`` identifies a piece; pieces at the same offset of identical texts share a value.
    """
    offsets = F.sequence(F.lit(0), F.length("data") - min_bytes, F.lit(PIECE_WINDOWS))
    piece = F.substring("data", F.col("offset") + 1, PIECE_WINDOWS + min_bytes - 1)
    return (
        with_columns_no_pushdown(texts, {"content": F.xxhash64("data")})
        .withColumn("offset", F.explode_outer(offsets))
        .select(
            *_PIECE,
            piece.alias("data"),
            F.xxhash64("content", "offset").alias("source"),
        )
    )


def _routes(pieces: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return each piece's passages to sort (``first`` byte and ``length``) and their ``owner``."""
    runs = map_arrow_batches(
        pieces, partial(_find_anchor_runs, min_bytes, anchor_bytes), _ANCHOR_SCHEMA
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.min("source").alias("owner"), F.max("source").alias("other"))
        .filter(F.col("owner") < F.col("other"))
        .drop("other")
    )
    first, last = F.col("first"), F.col("last")
    window_spec = Window.partitionBy(*_PIECE).orderBy("first")
    same_owner = F.lag("owner").over(window_spec) == F.col("owner")
    continues_passage = same_owner & (
        first - F.lag("last").over(window_spec) < min_bytes
    )
    return (
        join_skewed(runs, shared_anchors, "anchor")
        .withColumn("begins", F.when(continues_passage, 0).otherwise(1))
        .withColumn("passage", F.sum("begins").over(window_spec))
        .groupBy(*_PIECE, "passage", "owner")
        .agg(
            F.min(first).alias("first"),
            (F.max(last) - F.min(first) + min_bytes).alias("length"),
        )
        .drop("passage")
    )


def _find_anchor_runs(min_bytes: int, anchor_bytes: int, batches: Batches) -> Batches:
    """Emit one row per run of consecutive windows that share an anchor.

    A piece can contain duplicate windows if an anchor has several runs in it, or stays the minimum
    after the window slides past one occurrence. Such runs get a second row with a different
    ``source``, so that the anchor counts as shared.
    """
    for batch in split_batches(batches, "data", _HASH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        hashes = _substring_hashes(data, anchor_bytes)
        hashes_per_window = min_bytes - anchor_bytes + 1
        anchors = reduce(
            _sliding_minimum, _doubling_steps(1, hashes_per_window), hashes
        )

        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - min_bytes + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + min_bytes <= offsets[piece_idx + 1]
        first = boundaries[:-1][in_bounds]
        last = boundaries[1:][in_bounds] - 1
        piece_idx = piece_idx[in_bounds]

        recurrences = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
        piece_anchor_keys = anchors[first].view(np.int64) + piece_idx
        _, key_idx, run_counts = np.unique(
            piece_anchor_keys, return_inverse=True, return_counts=True
        )
        may_repeat = (run_counts[key_idx] > 1) | (
            np.searchsorted(recurrences, first) < np.searchsorted(recurrences, last)
        )
        rows_per_run = 1 + may_repeat
        run_idx = lengths_to_row_indices(rows_per_run)
        first = first[run_idx]
        last = last[run_idx]
        piece_idx = piece_idx[run_idx]
        yield pa.record_batch(
            {
                "anchor": anchors[first].view(np.int64),
                "source": batch["source"].to_numpy()[piece_idx]
                ^ concat_ranges(0, rows_per_run),
                "doc_id": batch["doc_id"].take(piece_idx),
                "offset": batch["offset"].take(piece_idx),
                "first": (first - offsets[piece_idx]).astype(np.int32),
                "last": (last - offsets[piece_idx]).astype(np.int32),
            }
        )


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from ``width`` to ``target_width``."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps


def _sliding_minimum(values: np.ndarray, step: int) -> np.ndarray:
    return np.minimum(values[:-step], values[step:])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    for step in _doubling_steps(width, length):
        mixed = hashes[:-step] * (_HASH_FACTOR + 2 * step)
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
    hashes *= _HASH_FACTOR
    return hashes


def _build_shards(
    pieces: DataFrame, routes: DataFrame, shard_bytes: int, allow_salting: bool
) -> DataFrame:
    """Extract the passage bytes and repartition by shard. ``spread`` flags salted passages."""
    salt_counts = routes.groupBy("owner").agg(
        F.ceil(F.sum("length") / shard_bytes).alias("salts")
    )
    skewed_owners = pin_with_fewer_partitions(
        salt_counts.filter(F.lit(allow_salting) & (F.col("salts") > 1))
    )
    salt = F.pmod(F.xxhash64(*_PIECE, "first"), F.coalesce("salts", F.lit(1)))
    passage = F.struct(
        "first",
        "length",
        F.hash("owner", salt).alias("shard"),
        F.col("salts").isNotNull().alias("spread"),
    )
    routes_by_piece = skew_safe_join(routes, skewed_owners, ["owner"], "left").groupBy(
        *_PIECE
    )
    passages = pieces.join(
        routes_by_piece.agg(F.collect_list(passage).alias("passages")), _PIECE
    )
    num_shards = math.ceil(compute_sum(routes, "length") / shard_bytes)
    return (
        passages.select(*_PIECE, "data", F.inline("passages"))
        .withColumn("offset", F.col("offset") + F.col("first"))
        .withColumn("data", F.substring("data", F.col("first") + 1, F.col("length")))
        .repartition(
            max(num_shards, get_shuffle_partition_count(routes.sparkSession)), "shard"
        )
        .select(*_PIECE, "spread", "data")
    )


class _Shard:
    """A shard's passages concatenated into one text, each followed by a unique separator."""

    def __init__(self, batches: Batches, spill_config: SpillConfig) -> None:
        batch_columns: list[list[np.ndarray]] = []
        num_passages = length = 0
        with DiskQueue(spill_config, 1) as symbol_queue:
            for batch in split_batches(batches, "data", spill_config.block_rows):
                data, offsets = flatten_bytes(batch["data"])
                separators = 256 + num_passages + np.arange(len(batch))
                symbol_queue.push(
                    0, np.insert(data.astype(np.int32), offsets[1:], separators)[None]
                )
                starts = length + offsets[:-1] + np.arange(len(batch))
                batch_columns.append(
                    [starts, *(np.array(batch[name]) for name in (*_PIECE, "spread"))]
                )
                num_passages, length = num_passages + len(batch), length + len(
                    data
                ) + len(batch)
            self.text, write_pos = spill_config.zeros(length + 1), 0
            while symbol_queue:
                block = symbol_queue.pop(0, spill_config.block_rows)[0]
                self.text[write_pos : write_pos + len(block)] = block + 1
                write_pos += len(block)
        columns = [
            np.concatenate(parts) for parts in zip(*batch_columns, strict=True)
        ] or [[]] * 4
        self.starts, self.doc_ids, self.offsets, self.spread = columns
        self.ends = np.append(self.starts[1:], length) - 1

    def passage_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def findings(
        self, window_starts: np.ndarray, min_bytes: int, decided: bool
    ) -> pa.RecordBatch:
        """Convert each consecutive run in the sorted ``window_starts`` to a document byte range."""
        run_starts = window_starts[np.diff(window_starts, prepend=-2) > 1]
        lengths = (
            window_starts[np.diff(window_starts, append=len(self.text) + 1) > 1]
            - run_starts
            + min_bytes
        )
        passage_idx = self.passage_at(run_starts)
        start = self.offsets[passage_idx] + run_starts - self.starts[passage_idx]
        undecided = pa.nulls(len(run_starts), pa.binary())
        if not decided:
            data = (self.text[concat_ranges(run_starts, lengths)] - 1).astype(np.uint8)
            undecided = to_binary_array(data, lengths_to_offsets(lengths))
        bounds = {
            "start": start.astype(np.int32),
            "end": (start + lengths).astype(np.int32),
        }
        return pa.record_batch(
            {"doc_id": self.doc_ids[passage_idx], **bounds, "undecided": undecided}
        )


def _find_shard_repeats(
    min_bytes: int, spill_config: SpillConfig, batches: Batches
) -> Batches:
    """Sort a shard's suffixes, then emit its repeats and the deduplicated salted windows."""
    shard = _Shard(batches, spill_config)
    if not len(shard.starts):
        return
    is_repeated = spill_config.zeros(len(shard.text), bool)
    matches_previous = spill_config.zeros(len(shard.text), bool)
    prev_position = 0
    for positions, lcps in build_suffix_array(
        shard.text, min_bytes, spill_config, ascending=False
    ):
        match_idx = np.flatnonzero(lcps >= min_bytes)
        is_repeated[positions[match_idx]] = matches_previous[positions[match_idx]] = (
            True
        )
        is_repeated[np.append(prev_position, positions)[match_idx]] = True
        prev_position = positions[-1]
    has_salted_passages = shard.spread.any()
    for indices in spill_config.blocks(len(shard.text)):
        yield shard.findings(indices[is_repeated[indices]], min_bytes, decided=True)
        if has_salted_passages:
            passage_idx = shard.passage_at(indices)
            is_salted_window = shard.spread[passage_idx] & (
                indices + min_bytes <= shard.ends[passage_idx]
            )
            yield shard.findings(
                indices[is_salted_window & ~matches_previous[indices]],
                min_bytes,
                decided=False,
            )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "begins", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("span", F.sum("begins").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes of ``text`` that no span covers."""

    def concat_gaps(data: Column) -> Column:
        def align_boundary(position: Column, direction: int) -> Column:
            if not whole_characters:
                return position
            candidates = F.array(*(position + direction * step for step in range(4)))
            return F.get(
                F.filter(candidates, lambda pos: ~_is_utf8_continuation(data, pos)), 0
            )

        def extract_gap(start: Column, end: Column) -> Column:
            start = align_boundary(start, +1)
            end = align_boundary(end, -1)
            return F.substring(data, start + 1, F.greatest(end - start, F.lit(0))).cast(
                "string"
            )

        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.length(data))
        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), "")

    return bind_once(text.cast("binary"), concat_gaps)


def _is_utf8_continuation(data: Column, position: Column) -> Column:
    return F.substring(data, position + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
