"""Test text statistics against reference counts, and both quality filters on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import queries
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.decision_lists import Condition, Rule, learn_rules
from ridegrid.llm.quality_rules import QualityRules, learn_quality_rules
from ridegrid.llm.weak_labels import LabelModel, fit_quality_scorer
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.making import (
    documents,
    make_rows_with_edge_cases,
    get_executed_plan,
    generate_text,
    drop_null_ids,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ROWS = make_rows_with_edge_cases(
    generate_text(1, 50),
    generate_text(1, 49),
    *(
        f"{generate_text(2, 25)} {generate_text(3, filler)} {generate_text(2, 25)}"
        for filler in (49, 50)
    ),
    *("a a a", "a a a a", "a b c x a b c", "x\nx\n \n \nx \nx\r\n\n", "#*$%&|<>@ 😀😀"),
    generate_text(4, 60_000, "a b"),
)


def reference_quality_counts(rows):
    for doc_id, text in drop_null_ids(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
            set(lines)
        )
        yield doc_id, len(words), sum(map(len, words)), n_symbols, n_dup_lines, len(
            repeated_positions
        ), failed


def compute_retention_rates(predictions_df, labels_df):
    """Return the fraction of documents retained for each quality label, as [bad, good]."""
    by_label = predictions_df.join(labels_df, "doc_id").groupBy("quality")
    return [
        rate
        for _, rate in sorted(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    ]


def test_base_counts_match_reference_without_shuffle_or_python_udfs(spark):
    result_df = QualityRules().judge(documents(spark, ROWS))
    assert_same_rows(
        result_df.select("doc_id", *BASE_COLUMNS), reference_quality_counts(ROWS)
    )
    assert not re.search("Python|Pandas|InArrow|Exchange", get_executed_plan(result_df))


def test_reports_first_matching_rule(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    long_words = Condition("word_length", True, 3)
    rules = QualityRules(
        (Rule((mostly_uppercase, long_words)), Rule((long_words,))), min_words=1
    )
    docs_df = documents(spark, enumerate(["LOUD WORDS", "calm words", "OK", None]))
    expected = [(0, "capital_share > 0.5 AND word_length > 3"), (1, "word_length > 3")]
    expected = [(*row, False) for row in expected] + [(2, None, True), (3, None, False)]
    assert_same_rows(rules.judge(docs_df).select("doc_id", "rule", "kept"), expected)
    assert_same_rows(rules.filter(docs_df), docs_df.where("doc_id = 2"))


def test_learn_rules_recovers_true_rules_and_prunes_noise():
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def true_labels(x):
        return (x["a"] > 0.6) & (x["b"] <= 0.4) | (x["c"] > 0.9)

    rules = learn_rules(train, true_labels(train) ^ (rng.random(4000) < 0.03))
    assert sum(len(rule.conditions) for rule in rules) <= 7
    assert (
        np.any([rule.covers(holdout) for rule in rules], axis=0) == true_labels(holdout)
    ).mean() > 0.99
    assert learn_rules(train, rng.random(4000) < 0.1) == []


def test_learned_rules_generalize_to_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    is_held_out = F.col("doc_id") % 3 == 0
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions_df = learn_quality_rules(docs_df, labels_df.where(~is_held_out)).judge(
        docs_df
    )
    bad_rate, good_rate = compute_retention_rates(
        predictions_df.where("n_words >= 50"), labels_df.where(is_held_out)
    )
    assert bad_rate <= 0.1 and good_rate >= 0.97


def test_decision_list_quality_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report_df = queries.decision_list_quality(spark, data_dir)
    assert_same_rows(
        report_df.select("doc_id", *BASE_COLUMNS), reference_quality_counts(rows)
    )


def test_uninformative_labels_produce_no_rules(spark):
    labels = [(0, 1), (0, 0), (1, None), (None, 0), (777, 0)]
    labels = make_df(spark, "doc_id bigint, quality bigint", labels)
    assert learn_quality_rules(documents(spark, ROWS), labels).rules == ()


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    votes = true_labels[:, None] * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    predictions = model.posterior(votes) > 0.5, votes.sum(axis=1) >= 0
    model_accuracy, majority_accuracy = (
        (predicted == (true_labels > 0)).mean() for predicted in predictions
    )
    assert model_accuracy > majority_accuracy + 0.03


def test_scorer_agrees_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.weak_label_quality(spark, data_dir)
    bad_rate, good_rate = compute_retention_rates(
        scored_df, read_corpus_table(spark, data_dir, "labels")
    )
    assert bad_rate <= 0.1 and good_rate >= 0.97


def test_scorer_handles_edge_cases_and_empty_input(spark):
    docs_df = documents(spark, ROWS)
    empty_df = documents(spark, [])
    scores = fit_quality_scorer(docs_df).score(docs_df).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in drop_null_ids(ROWS)
    )
    assert all(0 <= row.score <= 1 for row in scores)
    untrained_scorer = fit_quality_scorer(empty_df)
    expected = [
        (i, 0.5, True) if text.split() else (i, 0.0, False)
        for i, text in drop_null_ids(ROWS)
    ]
    assert_same_rows(untrained_scorer.score(docs_df), expected)
    assert untrained_scorer.score(empty_df).collect() == []
