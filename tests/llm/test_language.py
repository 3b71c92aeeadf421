"""Test the language identification CRF against brute-force enumeration and on held-out texts."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import queries
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.crf import LinearChainCRF
from ridegrid.llm.language import fit_language_model
from tests.comparing import assert_same_rows
from tests.llm.making import (
    documents,
    make_rows_with_edge_cases,
    generate_text,
    drop_null_ids,
)

# Syllables of two synthetic languages.
NORTH = "ka lo mi ne ta"
SOUTH = "zu rré бо wy ta"


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 150, SOUTH if n % 2 else NORTH) for n in range(120)]
    lang = F.when(F.col("doc_id") % 2 == 1, "south").when(F.col("doc_id") > 0, "north")
    return fit_language_model(
        documents(spark, make_rows_with_edge_cases(*texts)).withColumn("lang", lang)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = LinearChainCRF(np.zeros((3, 1)), transitions).forward_backward(
        scores, lengths
    )
    assert result[0] == pytest.approx(marginals) and result[1] == pytest.approx(
        transition_counts
    )


def test_detects_language_switches_and_labels_ambiguous_word_from_context(spark, model):
    north, south = (
        f"{generate_text(500, 5, lang)} tata {generate_text(501, 4, lang)}"
        for lang in (NORTH, SOUTH)
    )
    (row,) = model.identify(
        documents(spark, [(1, f"{north}, 42 {south} {north}.")])
    ).collect()
    assert row.segments == [("north", 0, 10), ("south", 10, 10), ("north", 20, 10)]
    assert (row.lang, row.score) == ("north", pytest.approx(2 / 3, abs=0.04))
    assert (
        np.diag(model.chain.transitions) > np.diag(model.chain.transitions[::-1])
    ).all()


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rows = make_rows_with_edge_cases(
        f"{generate_text(1, 9000, NORTH)} {generate_text(2, 21_000, SOUTH)}",
        "k" * 100_000,
    )
    predictions = model.identify(documents(spark, rows)).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text)))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert_same_rows([(row.doc_id, row.lang == "und") for row in predictions], expected)
    assert all(
        0.5 <= row.score <= 1 or (row.lang, row.score) == ("und", 0)
        for row in predictions
    )
    assert min(predictions)[1:3] == ("south", pytest.approx(0.7, abs=0.02))
    assert model.identify(documents(spark, [])).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = fit_language_model(
        documents(spark, []).withColumn("lang", F.lit("north"))
    )
    assert_same_rows(
        untrained_model.identify(documents(spark, [(1, "word")])), [(1, "und", 0.0, [])]
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.crf_language_id(spark, data_dir).collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
