"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element generates a deterministic, ascending sequence of exponentially spaced points and
assigns each point to a random register. A register stores its minimum point, quantized to a power
of ``BASE``. The sketch of a union is the register-wise maximum, and the probability that two
sketches match in a register is at least the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math

import numpy as np

from ridegrid.llm.batches import lengths_to_row_indices, mix_bits

REGISTER_DTYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_LIKELIHOOD_GRID = (np.arange(50) + 0.5) / 50


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers per set. ``elements`` is the sets' 64-bit hashes, concatenated.

    Sampling stops for an element once its points exceed every register minimum of its set, so a
    large set costs about one point per element. All registers of an empty set are 0.
    """
    min_points = np.full((len(sizes), num_registers), np.inf)
    set_idx = lengths_to_row_indices(sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(set_idx):
        num_active_sets = 1 + np.count_nonzero(np.diff(set_idx))
        num_draws = max(1, 2 * num_registers * num_active_sets // len(set_idx))
        seed_offsets = (
            np.arange(num_drawn + 1, num_drawn + num_draws + 1, dtype=np.uint64)
            * _SPLITMIX_INCREMENT
        )
        random_bits = mix_bits(seed_offsets[:, None] + elements).view(np.int64)
        points = -np.log((((random_bits >> 24) & (2**40 - 1)) + 0.5) / 2**40)
        points[0] += last_points
        if num_draws > 1:
            np.cumsum(points, axis=0, out=points)
        register_idx = set_idx * num_registers + (
            (random_bits & (2**24 - 1)) * num_registers >> 24
        )
        np.minimum.at(
            min_points.reshape(-1), register_idx.reshape(-1), points.reshape(-1)
        )
        active_idx = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_idx])
        set_idx = set_idx[active_idx]
        elements = elements[active_idx]
        last_points = points[-1][active_idx]
        num_drawn += num_draws
    levels = np.floor(1 - np.log(min_points / (RATE * num_registers)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several others.

    Returns the maximum-likelihood estimate to within 0.02. The joint likelihood combines the counts
    of higher, lower and equal registers with the known set sizes, which is more informative than
    the fraction of equal registers alone.
    """
    num_higher = np.count_nonzero(sketch > other_sketches, axis=1, keepdims=True)
    num_lower = np.count_nonzero(sketch < other_sketches, axis=1, keepdims=True)
    rel_size = (size / (size + other_sizes))[:, None]
    other_rel_size = 1 - rel_size
    similarity_grid = (
        np.minimum(rel_size / other_rel_size, other_rel_size / rel_size)
        * _LIKELIHOOD_GRID
    )
    prob_higher = _higher_register_probability(
        rel_size - other_rel_size * similarity_grid
    )
    prob_lower = _higher_register_probability(
        other_rel_size - rel_size * similarity_grid
    )
    log_likelihood = (
        num_higher * np.log(prob_higher)
        + num_lower * np.log(prob_lower)
        + (len(sketch) - num_higher - num_lower) * np.log1p(-prob_higher - prob_lower)
    )
    return similarity_grid[
        np.arange(len(other_sketches)), log_likelihood.argmax(axis=1)
    ]


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher than the other set's.

    ``exclusive_fraction`` is the fraction of the union that belongs only to this set.
    """
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)
