"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

Each row of a file is one sequence:

==============  =======================  ====================================================
input_ids       fixed-size list of uint  16 bits if the vocabulary allows it, otherwise 32
attention_mask  fixed-size list of bool  false on padding, which only a file's last row has
doc_ids         list of int64            ids of the documents that start in this sequence
doc_offsets     list of int32            start offset of each document within the sequence
==============  =======================  ====================================================

A document can span multiple rows, but never multiple files.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    map_arrow_batches,
    lengths_to_offsets,
    split_batches,
)
from ridegrid.llm.corpus import select_texts, compute_sum
from ridegrid.llm.shard_files import (
    commit_index,
    create_file,
    resolve_uri,
    open_file,
    read_index,
    shard_name,
)
from ridegrid.llm.tokenizing import TOKEN_DTYPE, SharedTokenizer
from ridegrid.session import get_shuffle_partition_count

_INDEX_SCHEMA = "file string, documents bigint, tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
    batch_rows: int = 256,
    text_bytes_per_file: int = 256 << 20,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the tokens in ascending ``doc_id`` order.

    Documents are range-partitioned by id into files of up to roughly ``text_bytes_per_file`` of
    text, each written batch by batch. A null or empty text produces only the EOS token, and a long
    text spans multiple sequences. Duplicate rows are preserved, and rows with the same id are
    ordered deterministically.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer = SharedTokenizer(spark, tokenizer_path, eos_id)
    num_files = math.ceil(
        compute_sum(texts, F.octet_length("text")) / text_bytes_per_file
    )
    sorted_df = texts.repartitionByRange(
        max(num_files, get_shuffle_partition_count(spark)), "doc_id"
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "text")
    write_partition = partial(
        _write_shard, resolve_uri(spark, folder), tokenizer, sequence_length, batch_rows
    )
    commit_index(map_arrow_batches(sorted_df, write_partition, _INDEX_SCHEMA), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset, without padding) and ``ids``."""
    # The unpartitioned window is cheap: the index has one row per file, not per document.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("file"))
    files_df = read_index(spark, folder, _INDEX_SCHEMA).select(
        "file", (cumulative_tokens - F.col("tokens")).alias("start")
    )
    read_partition = partial(_read_shards, resolve_uri(spark, folder))
    repartitioned_df = files_df.repartition(get_shuffle_partition_count(spark))
    return map_arrow_batches(
        repartitioned_df, read_partition, "doc_id bigint, start bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Reads are zero-copy on a mounted disk."""

    def __init__(self, folder: str, name: str) -> None:
        with open_file(folder, name) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._rows = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        batch_index, row_index = divmod(range(self._rows)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class _SequenceBatcher:
    """Buffers tokenized documents and packs them into batches of fixed-length sequences."""

    def __init__(self, dtype: type, length: int) -> None:
        self._length = length
        self._ids = np.empty(0, dtype)
        self._doc_ids = self._starts = np.empty(0, np.int64)

    @property
    def waiting_rows(self) -> float:
        return len(self._ids) / self._length

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        self._doc_ids = np.append(self._doc_ids, doc_ids)
        self._starts = np.append(
            self._starts, len(self._ids) + lengths_to_offsets(token_counts)[:-1]
        )
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))

    def take(self, num_rows: int) -> pa.RecordBatch:
        num_tokens = num_rows * self._length
        token_ids, self._ids = self._ids[:num_tokens], self._ids[num_tokens:]
        num_docs = np.searchsorted(self._starts, num_tokens)
        row_indices, offsets = np.divmod(self._starts[:num_docs], self._length)
        doc_ids, self._doc_ids = self._doc_ids[:num_docs], self._doc_ids[num_docs:]
        self._starts = self._starts[num_docs:] - num_tokens
        docs_per_row = np.bincount(row_indices, minlength=num_rows)

        def pad_sequences(values: np.ndarray) -> pa.Array:
            padded = pa.array(np.pad(values, (0, num_tokens - len(values))))
            return pa.FixedSizeListArray.from_arrays(padded, self._length)

        return pa.record_batch(
            {
                "input_ids": pad_sequences(token_ids),
                "attention_mask": pad_sequences(np.ones(len(token_ids), bool)),
                "doc_ids": to_list_array(doc_ids, docs_per_row),
                "doc_offsets": to_list_array(offsets.astype(np.int32), docs_per_row),
            }
        )


def _write_shard(
    base_uri: str,
    tokenizer: SharedTokenizer,
    length: int,
    batch_rows: int,
    batches: Batches,
) -> Batches:
    batches = split_batches(batches, "text")
    if (first_batch := next(batches, None)) is None:
        return
    name = shard_name("tokens", "arrows")
    num_docs = 0
    num_tokens = 0
    batcher = _SequenceBatcher(
        np.uint16 if tokenizer.largest_id < 2**16 else np.uint32, length
    )
    with create_file(base_uri, name) as sink, pa.ipc.new_stream(
        sink, batcher.take(0).schema
    ) as writer:
        for batch in chain([first_batch], batches):
            token_ids, token_counts = tokenizer.encode(batch["text"])
            num_docs, num_tokens = num_docs + len(batch), num_tokens + len(token_ids)
            batcher.add(batch["doc_id"].to_numpy(), token_ids, token_counts)
            while batcher.waiting_rows > batch_rows:
                writer.write_batch(batcher.take(batch_rows))
        writer.write_batch(batcher.take(math.ceil(batcher.waiting_rows)))
    yield pa.record_batch(
        {"file": [name], "documents": [num_docs], "tokens": [num_tokens]}
    )


def _read_shards(base_uri: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(base_uri, entry["file"]) as source:
            yield from _split_into_documents(pa.ipc.open_stream(source), entry["start"])


def _split_into_documents(sequences: Batches, position: int) -> Batches:
    """Concatenate a file's sequences and split them at document boundaries."""

    def build_batch(
        doc_ids: np.ndarray, boundaries: np.ndarray, token_ids: np.ndarray
    ) -> pa.RecordBatch:
        doc_tokens = to_binary_array(token_ids, boundaries - boundaries[0])
        return pa.record_batch(
            {"doc_id": doc_ids, "start": boundaries[:-1], "ids": doc_tokens}
        )

    buffer: list[np.ndarray] = []
    doc_ids = starts = np.empty(0, np.int64)
    for batch in sequences:
        offsets = batch["doc_offsets"]
        length = batch["input_ids"].type.list_size
        batch_starts = (
            offsets.value_parent_indices().to_numpy() * length
            + offsets.flatten().to_numpy()
        )
        starts = np.append(starts, position + batch_starts)
        doc_ids = np.append(doc_ids, batch["doc_ids"].flatten().to_numpy())
        num_tokens = batch["attention_mask"].flatten().true_count
        buffer.append(batch["input_ids"].flatten().to_numpy()[:num_tokens])
        position += num_tokens
        if len(starts) > 1:
            token_ids = np.concatenate(buffer, dtype=TOKEN_DTYPE)
            yield build_batch(doc_ids[:-1], starts, token_ids)
            buffer, doc_ids, starts = (
                [token_ids[starts[-1] - starts[0] :]],
                doc_ids[-1:],
                starts[-1:],
            )
    yield build_batch(
        doc_ids, np.append(starts, position), np.concatenate(buffer, dtype=TOKEN_DTYPE)
    )
