"""Word shingling and near-duplicate clustering for batches of a few hundred documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridegrid.llm.batches import (
    to_binary_array,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    mix_bits,
    split_words,
)
from ridegrid.llm.set_sketch import estimate_jaccard, sketch_sets

# Skip the exact check for pairs estimated more than this many standard deviations below threshold.
_NUM_STD_DEVS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent`` percent. They become a candidate pair if they match
    in any of ``bands`` bands of ``band_registers`` registers. With the defaults, the false negative
    rate for pairs exactly at the threshold is two in a million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def lowest_estimate(self) -> float:
        threshold = self.percent / 100
        return (
            threshold
            - _NUM_STD_DEVS * math.sqrt(threshold * (1 - threshold) / self.registers)
            - 0.02
        )


class ShingleSets:
    """Shingle sets for a batch of texts, lowercased (A-Z only) and split on ASCII whitespace.

    A text with fewer than ``width`` words yields a single shingle containing all of its words.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        self._vocabulary = words.vocabulary
        self._width = width
        # Pad short texts with word id 0, which is reserved for padding.
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        pad_positions = np.repeat(np.cumsum(words.counts), padded_counts - words.counts)
        self._words = np.insert(words.ids + 1, pad_positions, 0)
        self._counts = np.maximum(padded_counts - width + 1, 0)
        self._starts = concat_ranges(
            lengths_to_offsets(padded_counts)[:-1], self._counts
        )

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets as 64-bit hashes that are stable across batches, and the set sizes."""
        word_hashes = np.append(np.uint64(0), hash_strings(self._vocabulary))[
            self._words
        ]
        hashes = word_hashes
        for offset in range(1, self._width):
            hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
        return self._distinct(mix_bits(hashes[self._starts]))

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets as collision-free shingle ids local to this batch, and the set sizes."""
        word_ids = self._words[self._starts[:, None] + np.arange(self._width)].reshape(
            -1
        )
        shingles = to_binary_array(
            word_ids, np.arange(0, len(word_ids) + 1, self._width)
        )
        return self._distinct(shingles.dictionary_encode().indices.to_numpy().copy())

    def _distinct(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(self._counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[offsets[:-1][self._counts > 0]] = True
        return values[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def link_near_duplicates(
    texts: pa.Array, labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge the labels of near duplicates, keeping the smallest label in each group.

    Every text must contain at least one word. Pairs that already share a label are skipped. Other
    pairs are filtered by LSH band, then by estimated similarity, then by exact Jaccard similarity.
    """
    shingle_sets = ShingleSets(texts, config.shingle_words)
    sketches = sketch_sets(*shingle_sets.hashed(), config.registers)
    band_offsets = np.arange(0, sketches.size + 1, config.band_registers)
    band_ids = (
        to_binary_array(sketches.reshape(-1), band_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    band_ids = band_ids.reshape(len(texts), config.bands)
    shingles, sizes = shingle_sets.numbered()
    offsets = lengths_to_offsets(sizes)
    labels = labels.copy()
    last_seen_row = np.full(len(shingles), -1, np.int32)
    for row in range(1, len(texts)):
        candidates = np.flatnonzero(labels[:row] != labels[row])
        candidates = candidates[(band_ids[candidates] == band_ids[row]).any(axis=1)]
        estimates = estimate_jaccard(
            sketches[row], sizes[row], sketches[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= config.lowest_estimate]
        if not len(candidates):
            continue
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        linked_labels = labels[
            np.append(candidates[100 * intersection >= config.percent * union], row)
        ]
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels
