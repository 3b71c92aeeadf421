"""Training sequence packing using first-fit decreasing within hash-partitioned document groups."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import (
    to_binary_array,
    to_list_array,
    map_arrow_groups,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    to_struct_array,
)
from ridegrid.llm.corpus import select_texts, compute_sum
from ridegrid.llm.tokenizing import TOKEN_DTYPE, SharedTokenizer
from ridegrid.session import get_shuffle_partition_count

_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, input_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 2048,
    pad_id: int = 0,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, and pack the ids into sequences of ``max_tokens``.

    Documents are hash-partitioned by ``seed`` and id into groups of about ``group_bytes`` of text,
    which shuffles the corpus and spreads any source or set of duplicates evenly. Each group is
    packed independently. A document is split only if it exceeds ``max_tokens``, into full
    sequences and one remainder.

    Returns ``sequence_id`` (unique, not consecutive), ``n_tokens``, ``input_ids`` and ``pieces``.
    A piece has ``doc_id``, ``start`` within its document, ``length``, ``doc_tokens`` and ``offset``
    within the sequence. Pieces are contiguous from offset 0. Sequences are padded with ``pad_id``
    unless ``n_tokens`` is a power of two, since trainers batch those without padding.

    A null or empty text encodes to just ``end_id``. Duplicate rows are each packed, and pieces of
    equal length are placed in ``doc_id`` order.
    """
    texts_df = select_texts(docs)
    num_groups = max(
        1, math.ceil(compute_sum(texts_df, F.octet_length("text") + 1) / group_bytes)
    )
    group_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(num_groups)).cast("int")
    partitioned_df = texts_df.withColumn("group", group_id).repartitionById(
        get_shuffle_partition_count(docs.sparkSession), "group"
    )
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path, end_id)
    return map_arrow_groups(
        partitioned_df,
        ["group"],
        partial(_pack_group, tokenizer, max_tokens, pad_id),
        _SCHEMA,
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with ``sequence_id`` and token ``ids``."""
    token_bytes = TOKEN_DTYPE.itemsize
    token_ids = F.substring(
        "input_ids", F.col("offset") * token_bytes + 1, F.col("length") * token_bytes
    )
    pieces_df = sequences_df.select("sequence_id", "input_ids", F.inline("pieces"))
    return pieces_df.withColumn("ids", token_ids).drop("input_ids")


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length in order to the first bin with enough space, and return the bin indices.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so finding and updating a bin takes logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _pack_group(
    tokenizer: SharedTokenizer, capacity: int, pad_id: int, group: pa.Table
) -> pa.Table:
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, doc_tokens = tokenizer.encode(group["text"].combine_chunks())

    pieces_per_doc = -(-doc_tokens // capacity)
    doc_indices = lengths_to_row_indices(pieces_per_doc)
    start = concat_ranges(0, pieces_per_doc) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    longest_first = np.argsort(-length, kind="stable")
    bins = np.array(first_fit(length[longest_first].tolist(), capacity))
    output_order = longest_first[np.argsort(bins, kind="stable")]
    doc_indices = doc_indices[output_order]
    start = start[output_order]
    length = length[output_order]
    bins = np.sort(bins)

    pieces_per_bin = np.bincount(bins)
    piece_offsets = lengths_to_offsets(length)
    bin_offsets = piece_offsets[lengths_to_offsets(pieces_per_bin)]
    offset = piece_offsets[:-1] - bin_offsets[bins]
    n_tokens = np.diff(bin_offsets)
    padded_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    packed = np.full(padded_offsets[-1], pad_id, TOKEN_DTYPE)
    sources = lengths_to_offsets(doc_tokens)[doc_indices] + start
    targets = padded_offsets[bins] + offset
    for source, target, size in np.stack([sources, targets, length], axis=1).tolist():
        packed[target : target + size] = token_ids[source : source + size]

    pieces = to_struct_array(
        doc_id=group["doc_id"].to_numpy()[doc_indices],
        start=start,
        length=length,
        doc_tokens=doc_tokens[doc_indices],
        offset=offset,
    )
    return pa.table(
        {
            "sequence_id": (group["group"][0].as_py() << 32) + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "input_ids": to_binary_array(packed, padded_offsets),
            "pieces": to_list_array(pieces, pieces_per_bin),
        }
    )
