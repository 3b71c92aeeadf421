"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

The pairs within a bucket are never materialized:

1. Every text is sketched, and exact duplicates are collapsed to one representative.
2. Documents that agree in a band form a bucket. Overlapping buckets share a candidate group
   (``venue``), so a text is shuffled about once instead of once per band.
3. Each task compares the documents of a candidate group and emits at most one edge per document.
4. An oversized group is salted across many tasks, each with a copy of its most central document
   (``hub``). This connects the bulk of the group, its ``core``, in linear time.
5. The remaining documents are compared block by block with all that they could still match.
   Shingles unique to one member give an exact bound on the size of a match, which prunes most
   comparisons. The remaining work is proportional to the size of the core times the number of its
   near misses, and is split into evenly sized tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    map_arrow_batches,
    map_arrow_groups,
    split_batches,
)
from ridegrid.llm.components import connected_components
from ridegrid.llm.corpus import (
    join_skewed,
    filter_by_ids,
    reduce_partitions,
    pin_with_fewer_partitions,
    select_texts,
)
from ridegrid.llm.set_sketch import REGISTER_DTYPE, sketch_sets
from ridegrid.llm.shingles import ShingleSets, SimilarityConfig, link_near_duplicates
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint
from ridegrid.plans.ordered import with_rank
from ridegrid.session import get_shuffle_partition_count

_GUEST = ["venue", "doc_id"]
_SKETCH_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = 512,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component of near duplicates, and ``kept``
    marks that document. Every edge is verified on the full shingle sets. A task holds at most two
    blocks, each of about ``block_docs`` documents or ``block_bytes`` of text.

    Null texts and texts without words have no shingles and match nothing. Duplicate input rows
    produce duplicate output rows, and different texts with the same id share their edges.
    """
    texts_df = select_texts(docs)
    sketches_df = checkpoint(sketch_documents(texts_df, similarity))
    non_empty_df = sketches_df.filter(F.col("n_shingles") > 0)
    exact_duplicates_df = pin_with_fewer_partitions(
        non_empty_df.groupBy("content")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("latest"))
        .filter(F.col("original") < F.col("latest"))
        .drop("latest")
    )
    sketches_df = skew_safe_join(sketches_df, exact_duplicates_df, ["content"], "left")
    sketches_df = sketches_df.withColumn("node", F.coalesce("original", "doc_id"))
    distinct_df = sketches_df.filter(
        (F.col("node") == F.col("doc_id")) & (F.col("n_shingles") > 0)
    )

    candidates_df = reduce_partitions(
        checkpoint(
            texts_df.join(_assign_candidate_groups(distinct_df, similarity), "doc_id")
        )
    )
    edges_df = _links(candidates_df, similarity, block_docs, block_bytes)
    component_id = F.coalesce("root", "node")
    return skew_safe_join(
        sketches_df, connected_components(edges_df), ["node"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group of near duplicates or duplicate rows."""
    duplicates_df = pin_with_fewer_partitions(
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    unique_df = filter_by_ids(docs, duplicates_df.select("doc_id"), "left_anti")
    repeated_ids_df = duplicates_df.filter("kept").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    deduplicated_df = filter_by_ids(docs, repeated_ids_df, "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return unique_df.unionByName(deduplicated_df)


def sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``content`` (SHA-256), ``n_shingles`` and 16-bit ``registers`` per row."""
    texts_df = select_texts(docs).withColumn("content", F.unhex(F.sha2("text", 256)))
    schema = "doc_id bigint, content binary, n_shingles bigint, registers binary"
    return map_arrow_batches(texts_df, partial(_sketch_batches, similarity), schema)


def _sketch_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _SKETCH_BYTES):
        hashes, sizes = ShingleSets(batch["text"], similarity.shingle_words).hashed()
        registers = sketch_sets(hashes, sizes, similarity.registers).reshape(-1)
        sketches = to_binary_array(
            registers, np.arange(0, len(registers) + 1, similarity.registers)
        )
        column_names = ["doc_id", "content", "n_shingles", "registers"]
        yield pa.record_batch(
            [batch["doc_id"], batch["content"], sizes, sketches], column_names
        )


def _assign_candidate_groups(
    sketches_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign documents to candidate groups, sending all members of a bucket to the same group.

    ``company`` sums the sizes of a document's buckets in the group, as a measure of centrality.
    """
    band_index = F.col("number")
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    band_hash = F.xxhash64(
        band_index, F.substring("registers", band_index * band_bytes + 1, band_bytes)
    )
    bands_df = sketches_df.withColumn(
        "number", F.explode(F.lit(list(range(similarity.bands))))
    )
    bands_df = bands_df.select("doc_id", band_hash.alias("band"))
    buckets_df = (
        bands_df.groupBy("band")
        .agg(F.count("*").alias("members"), F.min("doc_id").alias("lowest"))
        .filter(F.col("members") > 1)
    )
    min_neighbour_id = F.min("lowest").over(Window.partitionBy("doc_id")).alias("home")
    collisions_df = join_skewed(bands_df, buckets_df, "band")
    collisions_df = pin_with_fewer_partitions(
        collisions_df.select("doc_id", "band", "members", min_neighbour_id)
    )
    bucket_groups_df = collisions_df.groupBy("band").agg(F.min("home").alias("venue"))
    grouped = join_skewed(collisions_df, bucket_groups_df, "band").groupBy(*_GUEST)
    return grouped.agg(F.sum("members").alias("company"))


def _links(
    candidates_df: DataFrame,
    similarity: SimilarityConfig,
    block_docs: int,
    block_bytes: int,
) -> DataFrame:
    max_docs_by_bytes = F.floor(block_bytes / F.max(F.octet_length("text")))
    docs_per_block = F.greatest(F.least(max_docs_by_bytes, F.lit(block_docs)), F.lit(2))
    groups_df = pin_with_fewer_partitions(
        candidates_df.groupBy("venue").agg(
            F.max(F.struct("company", "doc_id")).doc_id.alias("hub"),
            docs_per_block.alias("per_block"),
            F.ceil(F.count("*") / docs_per_block).alias("blocks"),
        )
    )
    members_df = skew_safe_join(candidates_df, groups_df, ["venue"])
    is_hub = F.col("doc_id") == F.col("hub")
    hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    block_ids = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        hashed_block
    )
    assignments_df = members_df.select(
        *_GUEST, "text", is_hub.alias("core"), F.explode(block_ids).alias("table")
    )
    edges_df = _compare(assignments_df, similarity)

    is_oversized = F.col("blocks") > 1
    if not groups_df.filter(is_oversized).isEmpty():
        core = edges_df.filter("core").select(*_GUEST, "core").distinct()
        assignments_df = _pair_remaining_blocks(
            members_df.filter(is_oversized), core, similarity
        )
        edges_df = edges_df.unionByName(_compare(assignments_df, similarity))
    return edges_df.select("doc_id", "root")


def _pair_remaining_blocks(
    oversized_df: DataFrame, core: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each non-core block with every block that may hold a near duplicate of its documents."""
    members_df = (
        _compute_size_bounds(oversized_df, similarity)
        .join(core, _GUEST, "left")
        .fillna(False, ["core"])
    )
    sort_key = F.when(F.col("core"), F.col("size")).otherwise(F.col("reach"))
    keyed_df = pin_with_fewer_partitions(
        members_df.withColumn("order", F.struct(sort_key, "doc_id"))
    )
    block_index = F.floor(F.col("rank") / F.col("per_block"))
    # Core blocks get negative ids.
    block_id = F.when(F.col("core"), -1 - block_index).otherwise(block_index)
    members_df = pin_with_fewer_partitions(
        with_rank(keyed_df, ["venue", "core"], "order").withColumn("block", block_id)
    )
    blocks_df = pin_with_fewer_partitions(
        members_df.groupBy("venue", "block").agg(
            F.min("size").alias("smallest"), F.max("reach").alias("reach")
        )
    )
    other_blocks_df = blocks_df.toDF("venue", "other", "other_smallest", "other_reach")
    block_pairs_df = skew_safe_join(
        other_blocks_df, blocks_df.filter(F.col("block") >= 0), ["venue"]
    ).filter(
        (F.col("other") <= F.col("block"))
        & (F.col("other_smallest") <= F.col("reach"))
        & (F.col("smallest") <= F.col("other_reach"))
    )
    tasks_df = block_pairs_df.select("venue", F.array("block", "other").alias("table"))
    tasks_df = tasks_df.withColumn("block", F.explode(F.array_distinct("table")))
    block_texts_df = oversized_df.select(*_GUEST, "text").join(
        members_df.select(*_GUEST, "core", "block"), _GUEST
    )
    assignments_df = skew_safe_join(
        block_texts_df, pin_with_fewer_partitions(tasks_df), ["venue", "block"]
    )
    return assignments_df.select(*_GUEST, "text", "core", "table")


def _compute_size_bounds(
    oversized_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each matchable member's shingle count (``size``) and max match size (``reach``)."""
    texts_df = oversized_df.select(*_GUEST, "per_block", "text")
    schema = "venue bigint, doc_id bigint, per_block bigint, shingles array<bigint>"
    shingle_sets_df = pin_with_fewer_partitions(
        map_arrow_batches(texts_df, partial(_hash_shingle_sets, similarity), schema)
    )
    unique_counts_df = (
        shingle_sets_df.select(*_GUEST, F.explode("shingles").alias("shingle"))
        .groupBy("venue", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("latest"))
        .filter(F.col("doc_id") == F.col("latest"))
        .groupBy(*_GUEST)
        .agg(F.count("*").alias("private"))
    )
    size = F.col("size")
    threshold_percent = similarity.percent
    shared_count = size - F.zeroifnull("private")
    max_match_size = (
        F.floor(shared_count * (100 + threshold_percent) / threshold_percent) - size
    )
    return (
        shingle_sets_df.groupBy(*_GUEST, "per_block")
        .agg(F.max(F.size("shingles")).cast("bigint").alias("size"))
        .join(unique_counts_df, _GUEST, "left")
        .filter(100 * shared_count >= threshold_percent * size)
        .select(*_GUEST, "per_block", "size", max_match_size.alias("reach"))
    )


def _hash_shingle_sets(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        hashes, sizes = ShingleSets(batch["text"], similarity.shingle_words).hashed()
        shingles = to_list_array(hashes.view(np.int64), sizes)
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _compare(assignments_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "venue bigint, doc_id bigint, root bigint, core boolean"
    task_keys = ["venue", "table"]
    assignments_df = assignments_df.repartition(
        get_shuffle_partition_count(assignments_df.sparkSession), *task_keys
    )
    return pin_with_fewer_partitions(
        map_arrow_groups(
            assignments_df, task_keys, partial(_link_candidates, similarity), schema
        )
    )


def _link_candidates(similarity: SimilarityConfig, table: pa.Table) -> pa.Table:
    """Link the near duplicates in one task. Rows marked ``core`` are already connected."""
    table = table.sort_by("doc_id")
    doc_ids = table["doc_id"].to_numpy()
    is_core = table["core"].to_numpy()
    row_indices = np.arange(len(table))
    initial_roots = np.where(is_core, is_core.argmax(), row_indices)
    roots = link_near_duplicates(
        table["text"].combine_chunks(), initial_roots, similarity
    )
    in_core = np.isin(roots, roots[is_core])
    columns = {
        "venue": table["venue"],
        "doc_id": doc_ids,
        "root": doc_ids[roots],
        "core": in_core,
    }
    return pa.table(columns).filter(
        (initial_roots == row_indices) & ((roots != row_indices) | in_core)
    )
