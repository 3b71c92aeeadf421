"""Running numpy on Arrow batches inside tasks.

Rows of different lengths are held flat: one array of all values, and one of the rows' lengths.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import import_module
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20


def map_arrow_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function of this package, which need not be installed on executors."""

    def task(batches: Batches) -> Batches:
        _release_free_memory()
        yield from function(batches)
        _release_free_memory()

    _register_pickle_by_value()
    return rows.mapInArrow(task, schema)


def map_arrow_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """``applyInArrow`` for a function of this package. The keys must bound the group's size.

    Partition the rows first: adaptive execution would merge groups that are small but costly.
    """

    def task(table: pa.Table) -> pa.Table:
        if table.nbytes > BATCH_BYTES // 2:
            _release_free_memory()
        return function(table)

    _register_pickle_by_value()
    return rows.groupBy(*keys).applyInArrow(task, schema)


def _register_pickle_by_value() -> None:
    cloudpickle.register_pickle_by_value(import_module("ridegrid"))


def _release_free_memory() -> None:
    """Workers outlive their tasks, and would each keep the most that any task has ever used."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Batches:
    """Cut batches so that each holds at most ``size`` bytes of a column, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        parts = lengths_to_offsets(lengths)[:-1] // size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(parts, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts among the flat values, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each flat value, the row that it belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each row in turn."""
    offsets = lengths_to_offsets(lengths)
    places = np.repeat(starts - offsets[:-1], lengths)
    places += np.arange(offsets[-1])
    return places


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and its rows' offsets in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose rows are the bytes of ``values`` between neighbouring offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedWords(NamedTuple):
    """The words of some texts: ``ids`` index ``vocabulary``, and ``counts`` is words per text."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def only(self, wanted: np.ndarray) -> TokenizedWords:
        """Keep the words whose vocabulary entry is marked."""
        kept = wanted[self.ids]
        counts = np.diff(lengths_to_offsets(kept)[lengths_to_offsets(self.counts)])
        return TokenizedWords(self.ids[kept], self.vocabulary, counts)


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    words = TokenizedWords(
        coded.indices.to_numpy(), coded.dictionary, lists.value_lengths().to_numpy()
    )
    return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)


def hash_strings(values: pa.Array) -> np.ndarray:
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
