"""Test benchmark overlap detection against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

from ridegrid.llm import queries
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.decontamination import OverlapRule, compute_benchmark_overlap
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.making import (
    documents,
    make_rows_with_edge_cases,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    drop_null_ids,
)

QUESTION = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[5:20])),
    (10, ", ".join(QUESTION[5:20])),
    *[
        (11, "One"),
        (12, "x y"),
        (13, "É b c d"),
        (14, "..."),
        (15, None),
        (16, "ho " * 20),
    ],
    (None, "item without id"),
]
ROWS = make_rows_with_edge_cases(
    f"{generate_text(2, 40)} {'-'.join(QUESTION)}!",
    *(
        f"{' '.join(QUESTION[:13])} {generate_text(3, filler_words)}"
        for filler_words in (247, 248)
    ),
    " ".join(QUESTION[:12]),
    " ".join(QUESTION[:6] + ["other"] + QUESTION[7:13]),
    " ".join(reversed(QUESTION)),
    *("é b c d", "É B_C d", "ho " * 40, "an ITEM without id", "x"),
    f"{generate_text(4, 40_000)} {' '.join(QUESTION[3:])}",
)
COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_overlap(rows, items, allow_substitution=False):
    def get_variants(ngram):
        wildcard_positions = (
            range(len(ngram)) if allow_substitution and len(ngram) >= 6 else []
        )
        return [
            ngram,
            *(ngram[:i] + (None,) + ngram[i + 1 :] for i in wildcard_positions),
        ]

    ngram_index = defaultdict(set)
    for item_id, item_words in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(len(item_words) - 12, 1)):
            for variant in get_variants(item_words[start : start + 13]):
                ngram_index[variant].add(item_id)
    for doc_id, text in dict(drop_null_ids(rows)).items():
        doc_words = words(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(doc_words) - size + 1):
                for variant in filter(
                    ngram_index.__contains__,
                    get_variants(doc_words[start : start + size]),
                ):
                    hits.update(range(start, start + size))
                    matched_ids |= ngram_index[variant] - {None}
        yield doc_id, len(doc_words), len(hits), sorted(matched_ids), bool(
            hits
        ) and 20 * len(hits) >= len(doc_words)


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def test_overlap_matches_brute_force_without_python_udfs_or_cross_joins(spark):
    result = compute_benchmark_overlap(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(result.select(COLUMNS), brute_force_overlap(ROWS, BENCHMARK_ITEMS))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_executed_plan(result)
    )


def test_splits_large_benchmark_into_blocks_and_allows_one_substitution(spark):
    rule = OverlapRule(changed_words=1)
    result = compute_benchmark_overlap(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), rule, 25_000
    )
    assert "Union" in get_executed_plan(result)
    assert_same_rows(
        result.select(COLUMNS), brute_force_overlap(ROWS, BENCHMARK_ITEMS, True)
    )


def test_empty_benchmark_has_no_matches(spark):
    result = compute_benchmark_overlap(documents(spark, ROWS), benchmark(spark, []))
    assert_same_rows(result.select(COLUMNS), brute_force_overlap(ROWS, []))


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = read_corpus_table(spark, data_dir, "benchmark").collect()
    expected = [
        (
            *fields,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for *fields, ids, contaminated in brute_force_overlap(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_decontamination(spark, data_dir), expected)
