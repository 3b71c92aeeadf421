"""Test set sketches against exact Jaccard similarity, and duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from ridegrid.llm import near_duplicates, queries
from ridegrid.llm.components import connected_components
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.near_duplicates import find_near_duplicate_groups
from ridegrid.llm.set_sketch import estimate_jaccard, merge_sketches, sketch_sets
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.making import (
    documents,
    make_rows_with_edge_cases,
    generate_text,
    drop_null_ids,
)


def brute_force_duplicate_groups(rows):
    rows, shingles = drop_null_ids(rows), {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if old == high else old for doc_id, old in group_ids.items()
            }
    return [(i, len(shingles[i]), group_ids[i], group_ids[i] == i) for i, _ in rows]


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def compute_sketches(*sets):
    return sketch_sets(np.concatenate(sets), np.array(list(map(len, sets))), 240)


def test_sketches_are_mergeable_and_batch_independent():
    elements = np.random.default_rng(1).integers(2**64, size=3000, dtype=np.uint64)
    subsets = elements[:1], elements[:2000], elements[900:], elements, elements[:0]
    single, left, right, union, empty = compute_sketches(*subsets)
    assert np.array_equal(merge_sketches(left, right), union)
    assert np.array_equal(
        merge_sketches(single, empty), compute_sketches(elements[:1])[0]
    )


@pytest.mark.parametrize(
    ("first", "last"), [(0, 1000), (250, 1000), (140, 1140), (700, 3000)]
)
def test_jaccard_estimate_is_close_to_exact_similarity(first, last):
    errors = []
    for seed in range(40):
        elements = np.random.default_rng(seed).integers(
            2**64, size=last, dtype=np.uint64
        )
        left, right = compute_sketches(elements[:1000], elements[first:])
        estimate = estimate_jaccard(left, 1000, right[None], np.array([last - first]))
        errors.append(estimate[0] - (1000 - first) / last)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.035


def test_duplicate_groups_match_brute_force(spark):
    base_words = generate_text(1, 104).split()
    long_text = generate_text(2, 30_000)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], 4, step))
    rows = make_rows_with_edge_cases(
        *(" ".join(base_words[:size]) for size in (104, 79, 59)),
        *random.Random(0).sample(chain, len(chain)),
        *(
            "ONE",
            "Two words",
            "two\t\nWORDS ",
            "two words more",
            "É",
            "é",
            "a " * 5,
            "a " * 900,
        ),
        *("", long_text, mutate_text(long_text, 100, 0), long_text),
    )
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows))


def test_skewed_bucket_is_split_into_bounded_tasks_without_losing_matches(
    spark, monkeypatch
):
    original = generate_text(4, 150)
    boilerplate = generate_text(5, 60)
    texts = [mutate_text(original, n % 12, n) for n in range(150)]
    texts += [mutate_text(text, 1, n) for n, text in enumerate(texts[:40])]
    texts += [f"{boilerplate} {generate_text(n, 5 + n % 25)}" for n in range(10, 110)]
    rows = list(enumerate(texts))
    max_task_sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(assignments_df, similarity):
        max_task_sizes.append(
            assignments_df.groupBy("venue", "table")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_compare(assignments_df, similarity)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    groups_df = find_near_duplicate_groups(documents(spark, rows), block_docs=16)
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows))
    assert len(max_task_sizes) == 2 and max(max_task_sizes) <= 32


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(6).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(100, 140)),
        (500, 500),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 999]
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_set_sketch_dedup_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.set_sketch_dedup(spark, data_dir), brute_force_duplicate_groups(rows)
    )
