"""Suffix sorting with common-prefix lengths by external induced sorting.

The method is that of Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory" (2013), done in bulk so that numpy does the work.

A *valley* is a suffix that is smaller than both its neighbours in the text. Once the valleys are
in order, all other suffixes follow from two scans: an upward one, in which each suffix taken from
a priority queue puts in the suffix before it if that is larger, and a downward one for the
smaller. Two suffixes that enter one after the other with the same symbol have one symbol more in
common than the suffixes that put them in, so their common prefix travels in the tuple. To order
the valleys, the stretches between them are sorted by the same two scans and numbered, and the
text of these numbers, at most half as long, is sorted recursively.

Suffix tuples are only ever streamed through disk-backed queues. Each level's text and its tables
of runs and valleys are read at random, from mapped files if they are large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from ridegrid.llm.batches import concat_ranges
from ridegrid.llm.spilling import DiskQueue, SpillConfig

# The rows of a block of suffix tuples. The key is the first symbol, negated in downward scans.
KEY, POSITION, LCP = range(3)
Blocks = Iterator[np.ndarray]

_UNKNOWN = -1
_INT32_MAX = np.iinfo(np.int32).max
_NULL_SENTINEL = -_INT32_MAX
_SAMPLES_PER_PAGE = 32
_MAX_COMPARISON_WIDTH = 32


def build_suffix_array(
    text: np.ndarray, max_lcp: int, scratch: SpillConfig, ascending: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The suffix array in blocks: positions, and each suffix's common prefix with the one before.

    ``text`` holds 32-bit symbols, of which the last must be smaller than all others. Common
    prefixes are exact up to ``max_lcp``; longer ones are given as ``max_lcp``. Descending order
    saves a pass over the disk.
    """
    if len(text) >= _INT32_MAX:
        raise ValueError(
            f"a text of {len(text)} symbols is too long for 32-bit positions"
        )
    blocks = _sort_suffixes_descending(text, max_lcp, scratch)
    for block in _reverse_blocks(blocks, scratch) if ascending else blocks:
        yield block[POSITION], block[LCP]


def _sort_suffixes_descending(
    text: np.ndarray, max_lcp: int, scratch: SpillConfig
) -> Blocks:
    if len(text) == 1:
        return iter([np.array([-text, [0], [0]])])
    level = _RecursionLevel(text, scratch)
    return level.induce(level.sorted_valleys(max_lcp), max_lcp)


def _reverse_blocks(blocks: Iterable[np.ndarray], scratch: SpillConfig) -> Blocks:
    """The same tuples in the opposite order, each with the common prefix to its new forerunner."""
    with DiskQueue(scratch, 3) as stack:
        for number, block in enumerate(blocks):
            stack.push(-number, block)
        carried = 0
        while stack:
            keys, positions, lcps = stack.pop(stack.lowest)[:, ::-1]
            yield np.stack([-keys, positions, _shift_right(lcps, carried)])
            carried = lcps[-1]


class _RecursionLevel:
    """One text of the recursion."""

    def __init__(self, text: np.ndarray, scratch: SpillConfig) -> None:
        self.text, self.scratch = text, scratch
        # How many equal symbols lie right before each position. No valley has any, so valleys
        # keep their own number here instead, counted down from -1.
        self.repeats = scratch.zeros(len(text))
        self.valleys = self._survey()
        self.page_starts = self._page_starts()

    def induce(self, valleys: Blocks, max_lcp: int) -> Blocks:
        """All suffixes, descending, from the valleys, ascending. ``max_lcp`` 0 skips prefixes."""
        upward = _InductionPass(self, +1, max_lcp).run(valleys)
        induced = (block.compress(~is_seed, axis=1) for block, is_seed in upward)
        downward = _InductionPass(self, -1, max_lcp).run(
            _reverse_blocks(induced, self.scratch)
        )
        return (block for block, _ in downward)

    def sorted_valleys(self, max_lcp: int) -> Blocks:
        names, all_differ = self._name_stretches()
        if all_differ:
            order = self.scratch.zeros(len(names))
            for numbers in self.scratch.blocks(len(names)):
                order[names[numbers]] = numbers
            reduced = ((order[ranks], 0) for ranks in self.scratch.blocks(len(names)))
        else:
            reduced = build_suffix_array(names, max_lcp // 2 + 1, self.scratch)
        last = 0
        for numbers, equal_stretches in reduced:
            positions = self.valleys[numbers]
            known = self.valleys[numbers + equal_stretches] - positions
            earlier = _shift_right(positions, last)
            last = positions[-1]
            more = self.common_prefix(
                earlier + known, positions + known, max_lcp - known
            )
            yield np.stack(
                [self.text[positions], positions, np.minimum(known + more, max_lcp)]
            )

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compare pairs of suffixes symbol by symbol, at least as far as ``limit``."""
        limit = np.broadcast_to(limit, left.shape)
        length = np.zeros(len(left), np.int32)
        active = np.flatnonzero(limit > 0)
        done = 0
        width = 2
        while len(active):
            steps = np.arange(done, done + width)[:, None]
            ours = self.text.take(left[active] + steps, mode="clip")
            equal = ours == self.text.take(right[active] + steps, mode="clip")
            for step in range(1, width):
                equal[step] &= equal[step - 1]
            length[active] += equal.sum(axis=0, dtype=np.int32)
            done = done + width
            width = min(2 * width, _MAX_COMPARISON_WIDTH)
            active = active[equal[-1] & (limit[active] > done)]
        return length

    def _survey(self) -> np.ndarray:
        """Fill in ``repeats``, and return the valleys in text order."""
        text = self.text
        valleys = self.scratch.zeros(len(text) // 2 + 1)
        count = 0
        run_starts = np.zeros(1, np.int64)
        for places in self.scratch.blocks(len(text)):
            starts_run = text[places] != text[places - 1]
            latest = np.maximum.accumulate(np.where(starts_run, places, run_starts[-1]))
            self.repeats[places] = places - latest
            run_starts = np.concatenate([run_starts[-2:], places[starts_run]])
            slope = np.diff(text[run_starts])
            found = run_starts[1:-1][(slope[:-1] < 0) & (slope[1:] > 0)]
            if places[-1] == len(text) - 1:
                found = np.append(found, places[-1])
            valleys[count : count + len(found)] = found
            self.repeats[found] = ~np.arange(count, count + len(found))
            count += len(found)
        return valleys[:count]

    def _page_starts(self) -> np.ndarray:
        """Cut the alphabet into pages whose suffixes fit in memory, or that are a single symbol."""
        page_rows = min(self.scratch.block_rows, max(len(self.text) // 8, 4096))
        size = _SAMPLES_PER_PAGE * (len(self.text) // page_rows)
        sample = np.sort(
            self.text[np.random.default_rng(0).integers(len(self.text), size=size)]
        )
        symbols, counts = np.unique(sample, return_counts=True)
        frequent = symbols[counts >= _SAMPLES_PER_PAGE // 2]
        return np.unique(
            np.concatenate([sample[::_SAMPLES_PER_PAGE], frequent, frequent + 1])
        )

    def _name_stretches(self) -> tuple[np.ndarray, bool]:
        """Number the stretches from each valley to the next so that the numbers sort as they do."""
        valleys, count = self.valleys, len(self.valleys)
        unsorted = (
            np.stack(
                [self.text[valleys[numbers]], valleys[numbers], np.zeros_like(numbers)]
            )
            for numbers in self.scratch.blocks(count)
        )
        names = self.scratch.zeros(count)
        name = count
        last = count - 1
        for block in self.induce(unsorted, 0):
            found = self.repeats.take(block[POSITION])
            numbers = np.append(last, ~found[found < 0])
            starts = valleys[numbers]
            lengths = valleys.take(numbers + 1, mode="clip") - starts + 1
            needed = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = self.common_prefix(starts[:-1], starts[1:], needed) < lengths[1:]
            names[numbers[1:]] = name - np.cumsum(is_new)
            name, last = name - is_new.sum(), numbers[-1]
        return names, name == 0


class _InductionPass:
    """One pass of induction, upward (+1) or downward (-1).

    The queue has two priorities per page of the alphabet: first the induced suffixes, then the
    seeds that the pass starts from.
    """

    def __init__(self, level: _RecursionLevel, direction: int, max_lcp: int) -> None:
        self.level = level
        self.direction = direction
        self.max_lcp = max_lcp
        inner = level.page_starts if direction > 0 else 1 - level.page_starts[::-1]
        self.bounds = np.concatenate(
            [[-_INT32_MAX], inner, [_INT32_MAX]], dtype=np.int32
        )
        self.last_position: int | None = None

    def run(self, seeds: Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The seeds and all that they induce, in order: blocks, and which tuples are seeds."""
        with DiskQueue(self.level.scratch, 3) as queue:
            for block in seeds:
                if not _is_sorted(block[KEY]):
                    block = block.take(_stable_argsort(block[KEY]), axis=1)
                self._deal(queue, block, 1)
            while queue:
                page = queue.lowest // 2
                page_end = self.bounds[page + 1]
                block, is_seed, next_keys = self._settle(
                    *self._take(queue, page), page_end
                )
                if self.max_lcp:
                    self._complete_prefixes(block, is_seed)
                self._deal(queue, self._forerunners(block, next_keys), 0)
                yield block, is_seed

    def _deal(self, queue: DiskQueue, block: np.ndarray, lane: int) -> None:
        cuts = np.searchsorted(block[KEY], self.bounds)
        for page in np.flatnonzero(np.diff(cuts)).tolist():
            queue.push(2 * page + lane, block[:, cuts[page] : cuts[page + 1]])

    def _take(self, queue: DiskQueue, page: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The next induced tuples and seeds, and how far runs of a symbol may be followed."""
        if self.bounds[page] + 1 < self.bounds[page + 1]:
            return queue.pop(2 * page), queue.pop(2 * page + 1), _INT32_MAX
        rows = self.level.scratch.block_rows
        induced = queue.pop(2 * page, rows)
        seeds = queue.pop(2 * page + 1, 0 if induced.size else rows)
        return (
            induced,
            seeds,
            0 if 2 * page in queue else rows // max(induced.shape[1], 1),
        )

    def _key_before(self, positions: np.ndarray) -> np.ndarray:
        """The text is read as a ring, so that a downward scan ends with the last symbol."""
        return self.direction * self.level.text.take(positions - 1)

    def _settle(
        self, induced: np.ndarray, seeds: np.ndarray, reach: int, page_end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort tuples together with those that they induce within the same page.

        A tuple stands for the run of equal symbols that ends at it. Such suffixes sort by symbol,
        then by their depth in the run, then as their runs do. Returns the block, which tuples
        are seeds, and the key that each tuple has to put into the queue, if any.
        """
        heads = np.concatenate([induced, seeds], axis=1)
        is_seed = np.arange(heads.shape[1]) >= induced.shape[1]
        found = [(heads, *self._runs(heads, np.where(is_seed, 0, reach)))]
        taken, passed, parents = heads.shape[1], 0, []
        while True:
            heads, depths, keys = found[-1]
            inside = np.flatnonzero((keys > heads[KEY]) & (keys < page_end))
            if not len(inside):
                break
            parents.append(passed + inside)
            passed += len(keys)
            positions = (heads[POSITION, inside] - depths[inside] - 1) % len(
                self.level.text
            )
            heads = np.stack(
                [keys[inside], positions, np.full_like(positions, _UNKNOWN)]
            )
            found.append((heads, *self._runs(heads, np.full(len(inside), _INT32_MAX))))
        heads, depths, keys = (
            np.concatenate(parts, axis=-1) for parts in zip(*found, strict=True)
        )
        is_seed = np.pad(is_seed, (0, len(depths) - taken))
        keys = np.where(
            (keys >= page_end) | (keys == heads[KEY]) & ~is_seed, keys, _NULL_SENTINEL
        )

        # Runs found here are ordered as the suffixes that induced them; a pass settles one link.
        arrival = np.arange(len(depths))
        rank = np.arange(len(depths))
        for _ in parents:
            parent = np.concatenate(parents)
            layer = np.where(is_seed[parent], _INT32_MAX, depths[parent])
            arrival[taken:] = taken + np.lexsort(
                (rank[parent], layer, heads[KEY, parent])
            )
            rank[arrival[taken:]] = np.arange(taken, len(depths))

        runs = arrival[depths.take(arrival) > 0]
        within = concat_ranges(1, depths[runs])
        by_depth = _stable_argsort(within)
        run = np.repeat(runs, depths[runs])[by_depth]
        within = within[by_depth]
        deeper = [
            heads[KEY, run],
            heads[POSITION, run] - within,
            np.full(len(run), _UNKNOWN),
        ]
        deeper.append(np.where(within == depths[run], keys[run], _NULL_SENTINEL))
        keys[runs] = _NULL_SENTINEL
        rows = np.concatenate([heads, keys[None]])
        first_seed = induced.shape[1]
        parts = (
            rows[:, :first_seed],
            rows[:, arrival[taken:]],
            deeper,
            rows[:, first_seed:taken],
        )
        rows = np.concatenate(parts, axis=1, dtype=np.int32)
        is_seed = np.arange(rows.shape[1]) >= rows.shape[1] - seeds.shape[1]
        if not _is_sorted(rows[KEY]):
            order = _stable_argsort(rows[KEY])
            rows = rows.take(order, axis=1)
            is_seed = is_seed.take(order)
        return rows[:3], is_seed, rows[3]

    def _runs(
        self, heads: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """How many equal symbols to follow back from each tuple, and the key before those."""
        keys = self._key_before(heads[POSITION])
        depths = np.zeros_like(heads[KEY])
        runs = np.flatnonzero(keys == heads[KEY])
        depths[runs] = np.minimum(
            self.level.repeats[heads[POSITION, runs]], reach[runs]
        )
        keys[runs] = self._key_before(heads[POSITION, runs] - depths[runs])
        return depths, keys

    def _complete_prefixes(self, block: np.ndarray, is_seed: np.ndarray) -> None:
        """Compare in the text those neighbours that did not enter the queue side by side."""
        keys, positions, lcps = block
        lcps[1:][is_seed[1:] & ~is_seed[:-1]] = _UNKNOWN
        lcps[1:][keys[1:] != keys[:-1]] = 0
        lcps[0] = 0 if self.last_position is None else _UNKNOWN
        unknown = np.flatnonzero(lcps == _UNKNOWN)
        earlier = _shift_right(positions, self.last_position or 0)[unknown]
        found = self.level.common_prefix(earlier, positions[unknown], self.max_lcp)
        lcps[unknown] = np.minimum(found, self.max_lcp)
        self.last_position = positions[-1]

    def _forerunners(self, block: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The tuples that a sorted block puts into the queue, sorted by key."""
        sources = np.flatnonzero(keys != _NULL_SENTINEL)
        sources = sources.take(_stable_argsort(keys.take(sources)))
        keys = keys.take(sources)
        positions = block[POSITION].take(sources) - 1
        positions[positions < 0] = len(self.level.text) - 1
        lcps = np.full_like(positions, _UNKNOWN)
        if self.max_lcp:
            pairs = np.flatnonzero(keys[1:] == keys[:-1])
            between = _range_minima(
                block[LCP], sources[pairs] + 1, sources[pairs + 1] + 1
            )
            lcps[pairs + 1] = np.minimum(between + 1, self.max_lcp)
        return np.stack([keys, positions, lcps])


def _shift_right(values: np.ndarray, first: int) -> np.ndarray:
    return np.concatenate([[first], values[:-1]], dtype=values.dtype)


def _is_sorted(keys: np.ndarray) -> bool:
    return bool((keys[1:] >= keys[:-1]).all())


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 32-bit keys; sorting packed numbers is several times faster."""
    if not len(keys):
        return np.empty(0, np.intp)
    lowest = int(keys.min())
    bits = len(keys).bit_length()
    kind = (
        np.uint32 if (int(keys.max()) - lowest).bit_length() + bits <= 32 else np.int64
    )
    packed = (keys - lowest).astype(kind) << bits
    packed |= np.arange(len(keys), dtype=kind)
    packed.sort()
    return (packed & (1 << bits) - 1).astype(np.intp, copy=False)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The minimum of each non-empty ``values[start:end]``, from a table of power-of-two ranges."""
    powers = np.frexp(ends - starts)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        count = len(values) - (1 << power) + 1
        shorter = table[power - 1]
        np.minimum(
            shorter[:count], shorter[half : half + count], out=table[power, :count]
        )
    row_starts = powers * len(values)
    ends_at = row_starts + ends - (1 << powers)
    return np.minimum(table.take(row_starts + starts), table.take(ends_at))
