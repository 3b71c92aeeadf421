"""A linear-chain conditional random field (CRF), vectorized over variable-length sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ridegrid.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)

_BATCH_SEQUENCES = 64
_LEARNING_RATE = 0.1
_MIN_SCORE = -60.0


@dataclass(frozen=True)
class HashedFeatures:
    """Sparse hashed features: flattened hash bucket indices (``slots``) and ``counts`` per item."""

    slots: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: ``weights`` is (labels, buckets) and ``transitions`` is (labels, labels)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: HashedFeatures) -> np.ndarray:
        """Return each item's emission score per label. Every item needs at least one feature."""
        starts = lengths_to_offsets(features.counts)[:-1]
        return np.stack(
            [np.add.reduceat(row[features.slots], starts) for row in self.weights], 1
        )

    def forward_backward(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal label probabilities and the total expected transition counts.

        ``scores`` holds the concatenated sequences. Items are packed in time-major order, longest
        sequence first, so that each timestep is vectorized across all sequences.
        """
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        packed_indices = (
            step_offsets[concat_ranges(0, lengths)]
            + length_rank[lengths_to_row_indices(lengths)]
        )
        emissions = np.empty_like(scores)
        emissions[packed_indices] = np.exp(
            np.maximum(scores - scores.max(1, keepdims=True), _MIN_SCORE)
        )
        exp_transitions = np.exp(self.transitions - self.transitions.max())
        ones = np.ones_like(exp_transitions)
        step_starts = step_offsets.tolist()
        timesteps = range(1, len(batch_sizes))

        def get_step_slices(timestep: int) -> tuple[slice, slice]:
            """Return slices for the items at ``timestep`` and for their predecessors."""
            prev_start, start, end = step_starts[timestep - 1 : timestep + 2]
            return slice(start, end), slice(prev_start, prev_start + end - start)

        forward = emissions / (emissions @ ones)
        prev_forward = np.zeros_like(forward)
        for curr, prev in map(get_step_slices, timesteps):
            prev_forward[curr] = forward[prev]
            unnormalized = forward[prev] @ exp_transitions * emissions[curr]
            np.divide(unnormalized, unnormalized @ ones, out=forward[curr])
        backward = np.ones_like(forward)
        for curr, prev in map(get_step_slices, reversed(timesteps)):
            unnormalized = (backward[curr] * emissions[curr]) @ exp_transitions.T
            np.divide(unnormalized, unnormalized @ ones, out=backward[prev])

        forward *= backward
        forward /= forward @ ones
        backward *= emissions
        normalizer = (prev_forward @ exp_transitions * backward) @ ones
        np.divide(backward, normalizer, out=backward, where=normalizer > 0)
        return forward[packed_indices], prev_forward.T @ backward * exp_transitions


def fit_crf(
    features: HashedFeatures,
    items: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    epochs: int,
) -> LinearChainCRF:
    """Maximise the conditional likelihood of labelled sequences with AdaGrad.

    ``items`` index into ``features``. Both ``items`` and ``labels`` hold the concatenated
    sequences. ``shape`` is ``(num_labels, num_buckets)``.
    """
    num_labels, num_buckets = shape
    model = LinearChainCRF(
        np.zeros(shape, np.float32), np.zeros((num_labels, num_labels), np.float32)
    )
    weight_grad_sq_sum = np.ones(shape)
    transition_grad_sq_sum = np.ones((num_labels, num_labels))
    sequence_starts = lengths_to_offsets(lengths)
    feature_starts = lengths_to_offsets(features.counts)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        shuffled = rng.permutation(len(lengths))
        for batch_start in range(0, len(lengths), _BATCH_SEQUENCES):
            batch_indices = shuffled[batch_start : batch_start + _BATCH_SEQUENCES]
            positions = concat_ranges(
                sequence_starts[batch_indices], lengths[batch_indices]
            )
            batch_labels, counts = labels[positions], features.counts[items[positions]]
            batch_features = HashedFeatures(
                features.slots[concat_ranges(feature_starts[items[positions]], counts)],
                counts,
            )
            marginals, transition_grad = model.forward_backward(
                model.scores(batch_features), lengths[batch_indices]
            )

            residuals = np.eye(num_labels)[batch_labels] - marginals
            active_buckets = np.flatnonzero(
                np.bincount(batch_features.slots, minlength=num_buckets)
            )
            weight_grad = np.stack(
                [
                    np.bincount(batch_features.slots, np.repeat(row, counts))[
                        active_buckets
                    ]
                    for row in residuals.T
                ]
            )
            weight_grad_sq_sum[:, active_buckets] += weight_grad**2
            weight_grad /= np.sqrt(weight_grad_sq_sum[:, active_buckets])
            model.weights[:, active_buckets] += _LEARNING_RATE * weight_grad

            non_initial = np.flatnonzero(concat_ranges(0, lengths[batch_indices]))
            np.subtract.at(
                transition_grad,
                (batch_labels[non_initial - 1], batch_labels[non_initial]),
                1,
            )
            transition_grad_sq_sum += transition_grad**2
            # Transitions are few and updated in every batch, so they can use a higher learning rate.
            model.transitions[:] -= (
                5 * _LEARNING_RATE * transition_grad / transition_grad_sq_sum**0.5
            )
    return model
