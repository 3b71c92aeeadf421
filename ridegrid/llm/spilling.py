"""Arrays and priority queues that spill to disk when they exceed a memory budget."""

from __future__ import annotations

import math
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np

# Memory allowance for one tuple plus the temporary arrays needed to process it.
_WORKING_BYTES_PER_ROW = 128
_SLOT_BYTES = 64 << 10


@dataclass(frozen=True)
class SpillConfig:
    """A task's spill directory and the memory budget for each array or queue.

    ``folder`` is a mounted path, or ``None`` to disable spilling. Spill files are anonymous, so
    they are cleaned up when the task ends, even if its node is lost.
    """

    folder: str | None
    memory_bytes: int

    @property
    def block_rows(self) -> int:
        """The number of tuples to process per block."""
        return max(self.memory_bytes // _WORKING_BYTES_PER_ROW, 1)

    def blocks(self, length: int) -> Iterator[np.ndarray]:
        """Yield the indices in ``range(length)`` in blocks of at most ``block_rows``."""
        for start in range(0, length, self.block_rows):
            yield np.arange(start, min(start + self.block_rows, length))

    def overflows(self, num_bytes: int) -> bool:
        return self.folder is not None and num_bytes > self.memory_bytes

    def file(self) -> BinaryIO:
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: type = np.int32) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped from a spill file if it is over budget."""
        if not self.overflows(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class _SlotFile:
    """A file of fixed-size slots. Reading frees a slot; trailing free slots are truncated."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self._slots = file, 0
        self._free: set[int] = set()

    def store(self, data: bytes) -> list[int]:
        slots = []
        for start in range(0, len(data), _SLOT_BYTES):
            slots.append(self._free.pop() if self._free else self._slots)
            self._slots = max(self._slots, slots[-1] + 1)
            self.file.seek(slots[-1] * _SLOT_BYTES)
            self.file.write(data[start : start + _SLOT_BYTES])
        return slots

    def take(self, slots: list[int], out: np.ndarray) -> None:
        buffer = out.data.cast("B")
        for i, slot in enumerate(slots):
            self.file.seek(slot * _SLOT_BYTES)
            self.file.readinto(buffer[i * _SLOT_BYTES :][:_SLOT_BYTES])
        self._free.update(slots)
        if self._slots - 1 in self._free:
            while self._slots - 1 in self._free:
                self._slots -= 1
                self._free.remove(self._slots)
            self.file.truncate(self._slots * _SLOT_BYTES)


@dataclass
class _PriorityBucket:
    """The tuples of one priority: older ones on disk as (slots, count), newer ones in memory."""

    stored: deque[tuple[list[int], int]] = field(default_factory=deque)
    held: deque[np.ndarray] = field(default_factory=deque)


class DiskQueue:
    """A disk-backed priority queue of int32 tuples, FIFO within each priority.

    Tuples are pushed and popped in blocks: arrays with one row per field and one column per tuple.
    """

    def __init__(self, spill_config: SpillConfig, num_fields: int) -> None:
        self._scratch = spill_config
        self._fields = num_fields
        self._lanes: dict[int, _PriorityBucket] = {}
        self._held_bytes = 0
        self._disk: _SlotFile | None = None

    def __enter__(self) -> DiskQueue:
        return self

    def __exit__(self, *_: object) -> None:
        if self._disk:
            self._disk.file.close()

    def __bool__(self) -> bool:
        return bool(self._lanes)

    def __contains__(self, priority: int) -> bool:
        return priority in self._lanes

    @property
    def lowest(self) -> int:
        return min(self._lanes)

    def push(self, priority: int, block: np.ndarray) -> None:
        if block.size:
            if priority not in self._lanes:
                self._lanes[priority] = _PriorityBucket()
            self._lanes[priority].held.append(block.astype(np.int32))
            self._held_bytes += 4 * block.size
            if self._scratch.overflows(self._held_bytes):
                self._spill()

    def pop(self, priority: int, min_count: float = math.inf) -> np.ndarray:
        """Pop a priority's oldest blocks until ``min_count`` tuples are read or none remain."""
        bucket = self._lanes.pop(priority, None) or _PriorityBucket()
        blocks = [np.empty((self._fields, 0), np.int32)]
        count = 0
        while count < min_count and (bucket.stored or bucket.held):
            if bucket.stored:
                blocks.append(self._load(*bucket.stored.popleft()))
            else:
                blocks.append(bucket.held.popleft())
                self._held_bytes -= blocks[-1].nbytes
            count += blocks[-1].shape[1]
        if bucket.stored or bucket.held:
            self._lanes[priority] = bucket
        return np.concatenate(blocks, axis=1)

    def _spill(self) -> None:
        self._disk = self._disk or _SlotFile(self._scratch.file())
        block_size = self._scratch.block_rows
        for bucket in self._lanes.values():
            if bucket.held:
                tuples = np.concatenate(bucket.held, axis=1)
                bucket.held.clear()
                for start in range(0, tuples.shape[1], block_size):
                    block = tuples[:, start : start + block_size]
                    bucket.stored.append(
                        (self._disk.store(block.tobytes()), block.shape[1])
                    )
        self._held_bytes = 0

    def _load(self, slots: list[int], count: int) -> np.ndarray:
        block = np.empty((self._fields, count), np.int32)
        self._disk.take(slots, block)
        return block
