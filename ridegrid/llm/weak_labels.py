"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote or abstain on each document. Expectation-maximisation estimates
their reliability from their agreement (Dawid and Skene, 1979). The resulting posteriors are the
soft labels for a logistic regression on hashed word features, which generalises to documents that
no labelling function covers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import (
    Batches,
    hash_strings,
    to_list_array,
    map_arrow_batches,
    concat_ranges,
    lengths_to_row_indices,
    mix_bits,
    split_batches,
    split_words,
)
from ridegrid.llm.corpus import bounded_sample, bind_once, select_texts
from ridegrid.llm.text_statistics import text_counts, text_ratios

BAD, ABSTAIN, GOOD = -1, 0, 1

SLOT_BITS = 16

# Takes the signals from ``text_ratios``, ``n_words`` and ``_PATTERN_RATES``, and returns a vote.
LabellingFunction = Callable[[Mapping[str, Column]], Column]

# Regex patterns whose match counts per word are used as signals.
_PATTERN_RATES = {
    "sentences_per_word": r"[.!?](?<=\p{Ll}.)\s\p{Lu}",
    "mark_runs_per_word": r"[!?#*$%&=~]{2,}",
}
_EM_TOLERANCE = 1e-7
_TRAINING_STEPS = 120
_L2_PENALTY = 1e-5


def make_vote(is_bad: Column, is_good: Column | None = None) -> Column:
    """Return ``BAD`` where ``is_bad`` holds, else ``GOOD`` where ``is_good`` holds, else ``ABSTAIN``."""
    vote = F.when(is_bad, BAD)
    return (vote if is_good is None else vote.when(is_good, GOOD)).otherwise(ABSTAIN)


LABELLING_FUNCTIONS: Mapping[str, LabellingFunction] = {
    "symbols": lambda signals: make_vote(signals["symbols_per_word"] > 0.1),
    "letters": lambda signals: make_vote(
        signals["letter_share"] < 0.88, signals["letter_share"] > 0.93
    ),
    "shouting": lambda signals: make_vote(signals["capital_share"] > 0.4),
    "mark_runs": lambda signals: make_vote(signals["mark_runs_per_word"] > 0.1),
    "repetition": lambda signals: make_vote(signals["repeated_share"] > 0.6),
    "vocabulary": lambda signals: make_vote(signals["distinct_share"] < 0.15),
    "duplicate_lines": lambda signals: make_vote(signals["duplicate_line_share"] > 0.5),
    "endless_lines": lambda signals: make_vote(signals["words_per_line"] > 150),
    "word_length": lambda signals: make_vote(~signals["word_length"].between(3, 10)),
    "sentences": lambda signals: make_vote(
        (signals["sentences_per_word"] < 0.01) & (signals["n_words"] >= 50),
        signals["sentences_per_word"].between(0.04, 0.3),
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``rates[lf, vote + 1, quality]`` is the probability that labelling function ``lf`` casts
    ``vote`` on a bad (0) or good (1) text.
    """

    good_share: float
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on distinct vote patterns, weighted by ``counts``.

        A text is initialised as bad if any labelling function votes ``BAD``, and iteration stops
        when the posteriors converge. Laplace smoothing keeps the rates strictly between 0 and 1.
        """
        one_hot_votes = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
        p_good = np.where((votes == BAD).any(axis=1), 0.0, 1.0)
        while True:
            expected_counts = counts[:, None] * np.stack([1 - p_good, p_good], axis=1)
            rates = (np.einsum("plv,pq->lvq", one_hot_votes, expected_counts) + 1) / (
                expected_counts.sum(axis=0) + 3
            )
            model = cls((expected_counts[:, 1].sum() + 1) / (counts.sum() + 2), rates)
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _EM_TOLERANCE:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        log_ratios = np.log(self.rates[..., 1] / self.rates[..., 0])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + log_ratios[np.arange(len(log_ratios)), votes + 1].sum(axis=1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.rates * [1 - self.good_share, self.good_share]
        p_vote_bad = joint[:, BAD + 1]
        p_vote_good = joint[:, GOOD + 1]
        return (p_vote_bad[:, 0] + p_vote_good[:, 1]) / (p_vote_bad + p_vote_good).sum(
            axis=1
        )


@dataclass(frozen=True)
class QualityScorer:
    """A linear model over hashed features, with the estimated accuracy of each labelling function."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``kept`` (``score >= threshold``) for each row.

        Texts are scored in full, without truncation. A text that is null or has no words scores 0.
        Duplicate rows are preserved.
        """

        def score_batches(batches: Batches) -> Batches:
            for batch in split_batches(batches, "text"):
                indices, values, counts = _extract_hashed_features(batch["text"])
                dot_products = np.bincount(
                    lengths_to_row_indices(counts),
                    self.weights[indices] * values,
                    len(batch),
                )
                scores = np.where(counts > 0, _sigmoid(self.bias + dot_products), 0.0)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        scored_df = map_arrow_batches(
            select_texts(docs), score_batches, "doc_id bigint, score double"
        )
        return scored_df.withColumn("kept", F.col("score") >= threshold)


def fit_quality_scorer(
    docs: DataFrame,
    labelling_functions: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 4000,
) -> QualityScorer:
    """Fit the label model on all documents, then train the scorer on at most ``sample_size``.

    Only the sample's features and the count of each vote pattern are collected to the driver;
    there are at most ``3 ** len(labelling_functions)`` patterns. Texts with no words are excluded.
    With no training data, every text that contains a word scores 0.5.
    """
    texts = select_texts(docs).filter(F.col("text").rlike(r"\S"))
    votes = _apply_labelling_functions(F.col("text"), labelling_functions).alias(
        "votes"
    )
    vote_patterns = sorted(texts.groupBy(votes).count().collect())
    label_model = LabelModel.fit(
        np.array([row.votes for row in vote_patterns], np.int64).reshape(
            -1, len(labelling_functions)
        ),
        np.array([row["count"] for row in vote_patterns], float),
    )

    sampled_ids = F.broadcast(
        bounded_sample(select_texts(docs).select("doc_id"), sample_size, "doc_id")
    )
    sample_df = (
        texts.join(sampled_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text"))
    )
    sample_df = sample_df.toDF("doc_id", "text").select(votes, "text")
    schema = "votes array<int>, slots array<int>, values array<float>"
    examples = map_arrow_batches(sample_df, _build_training_examples, schema).toArrow()
    flattened = {
        name: pc.list_flatten(examples[name]).to_numpy()
        for name in examples.column_names
    }
    weights, bias = _train_logistic_regression(
        flattened["slots"],
        flattened["values"],
        pc.list_value_length(examples["slots"]).to_numpy(),
        label_model.posterior(flattened["votes"].reshape(-1, len(labelling_functions))),
    )
    accuracies = dict(
        zip(labelling_functions, label_model.accuracies.tolist(), strict=True)
    )
    return QualityScorer(weights, bias, accuracies)


def _apply_labelling_functions(
    text: Column, labelling_functions: Mapping[str, LabellingFunction]
) -> Column:
    match_counts = [
        F.regexp_count(text, F.lit(pattern)).alias(name)
        for name, pattern in _PATTERN_RATES.items()
    ]

    def compute_votes(stats: Column) -> Column:
        n_words = stats.counts.n_words
        signals = text_ratios(stats.counts) | {
            name: stats[name] / n_words for name in _PATTERN_RATES
        }
        return F.array(
            *(
                lf({**signals, "n_words": n_words})
                for lf in labelling_functions.values()
            )
        )

    return bind_once(
        F.struct(text_counts(text).alias("counts"), *match_counts), compute_votes
    )


def _extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened feature indices and values, and the number of features per text.

    Each word produces three features: the word itself; its word shape, such as ``Aa,``; and its
    shape bigram with the previous word, or a repeat marker if the two words are equal. A value is
    the square root of the feature's count per word, which normalises for text length.
    """
    words = split_words(texts)
    partial_shapes = pc.replace_substring_regex(
        words.vocabulary, r"\p{Ll}+", "a"
    ).dictionary_encode()
    shapes = pc.replace_substring_regex(partial_shapes.dictionary, r"\p{Lu}+", "A")
    shapes = pc.replace_substring_regex(shapes, r"\p{Nd}+", "0")
    shape_hashes = mix_bits(hash_strings(shapes))[partial_shapes.indices.to_numpy()][
        words.ids
    ]
    has_previous = concat_ranges(0, words.counts) > 0
    is_repeat = has_previous & (words.ids == np.roll(words.ids, 1))
    bigram_hashes = (
        np.where(
            is_repeat, 1, shape_hashes * 3 + np.roll(shape_hashes, 1) * has_previous
        )
        * 0x9E3779B97F4A7C15
    )
    features = np.stack(
        [hash_strings(words.vocabulary)[words.ids], shape_hashes, bigram_hashes]
    )

    keys = lengths_to_row_indices(words.counts) << SLOT_BITS | (
        features >> (64 - SLOT_BITS)
    ).view(np.int64)
    keys, frequencies = np.unique(keys, return_counts=True)
    row_indices, indices = np.divmod(keys, 1 << SLOT_BITS)
    values = np.sqrt(frequencies / words.counts[row_indices]).astype(np.float32)
    return (
        indices.astype(np.int32),
        values,
        np.bincount(row_indices, minlength=len(texts)),
    )


def _build_training_examples(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        indices, values, counts = _extract_hashed_features(batch["text"])
        columns = [
            batch["votes"],
            to_list_array(indices, counts),
            to_list_array(values, counts),
        ]
        yield pa.record_batch(columns, ["votes", "slots", "values"])


def _train_logistic_regression(
    indices: np.ndarray, values: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels using gradient descent with Nesterov momentum."""
    row_indices = lengths_to_row_indices(counts)
    indices = indices.astype(np.intp)
    # The last entry is the bias.
    weights = lookahead = np.zeros((1 << SLOT_BITS) + 1)
    for step in range(_TRAINING_STEPS if len(labels) else 0):
        logits = lookahead[-1] + np.bincount(
            row_indices, lookahead[indices] * values, len(labels)
        )
        errors = (_sigmoid(logits) - labels) / len(labels)
        gradient = np.bincount(
            indices, np.repeat(errors, counts) * values, len(lookahead)
        )
        gradient[-1] = errors.sum()
        # Step size 1 is safe: a row's squared norm is about 4 and the loss curvature is at most 1/4.
        weights, prev_weights = lookahead - gradient - _L2_PENALTY * lookahead, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
