"""Test suffix array construction and repeated-span removal against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridegrid.llm import queries, repeats
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.induced_sorting import build_suffix_array
from ridegrid.llm.repeats import (
    remove_spans_from_texts,
    remove_spans,
    find_repeated_spans,
)
from ridegrid.llm.spilling import DiskQueue, SpillConfig
from tests.comparing import assert_same_rows
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    documents,
    make_rows_with_edge_cases,
    generate_text,
    drop_null_ids,
)

PHRASE = st.lists(st.integers(1, 4), max_size=6)
PHRASES = st.lists(st.tuples(PHRASE, st.integers(1, 12)), max_size=9)


def collect_suffix_array(text, max_lcp, spill_config):
    blocks = build_suffix_array(np.array([*text, 0], np.int32), max_lcp, spill_config)
    return [np.concatenate(column).tolist() for column in zip(*blocks)]


def reference_remove_repeats(rows, min_bytes):
    texts = [(doc_id, text.encode()) for doc_id, text in drop_null_ids(rows)]
    window_counts = Counter(
        d[i : i + min_bytes] for _, d in texts for i in range(len(d) - min_bytes + 1)
    )
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            b for b, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


@given(PHRASES, st.sampled_from([1, 5, 1000]), st.sampled_from([512, 4096, 1 << 20]))
@settings(deadline=None, database=None, derandomize=True, max_examples=80)
def test_induced_sorting_matches_naive_suffix_sort(
    tmp_path_factory, phrases, max_lcp, memory_bytes
):
    text = bytes(symbol for phrase, count in phrases for symbol in phrase * count)
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    lcps = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    actual = collect_suffix_array(
        text, max_lcp, SpillConfig(str(tmp_path_factory.getbasetemp()), memory_bytes)
    )
    assert actual == [suffix_array, [min(length, max_lcp) for length in [0, *lcps]]]


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory_budget(tmp_path):
    text = np.frombuffer(
        (generate_text(1, 30_000) * 2 + "\0").encode(), np.uint8
    ).astype(np.int32)

    def compute_digest_and_peak_memory(spill_config):
        digest = hashlib.sha256()
        tracemalloc.start()
        for block in build_suffix_array(text, 50, spill_config):
            digest.update(np.stack(block, axis=1).tobytes())
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return digest.digest(), peak_bytes

    on_disk = compute_digest_and_peak_memory(SpillConfig(str(tmp_path), 512 << 10))
    in_memory = compute_digest_and_peak_memory(SpillConfig(None, 64 << 20))
    assert on_disk[0] == in_memory[0] and on_disk[1] < in_memory[1] / 3
    assert list(tmp_path.iterdir()) == []


def test_disk_queue_preserves_order_across_spills(tmp_path):
    entries = [(random.Random(n).randrange(5), n) for n in range(500)]
    with DiskQueue(SpillConfig(str(tmp_path), 256), 2) as queue:
        for entry in entries:
            queue.push(entry[0], np.array([entry]).T)
        popped = []
        while queue:
            popped += map(tuple, queue.pop(queue.lowest, 7).T.tolist())
    assert popped == sorted(entries)


def test_span_removal_matches_brute_force(spark):
    passage = generate_text(1, 60)
    boundary_text = generate_text(2, 90).encode()[:150].decode(errors="ignore")
    at_min, below_min = (
        "x" + "".join(random.Random(n).choices("0123456789", k=n)) for n in (199, 198)
    )
    rows = make_rows_with_edge_cases(
        generate_text(3, 50),
        *(
            f"{generate_text(n, n)} {passage} {generate_text(n + 50, 9)}"
            for n in range(4, 12)
        ),
        *(
            generate_text(20, 70),
            generate_text(20, 70),
            f"a{at_min}b",
            f"c{at_min}d",
            f"a{below_min}b",
            f"c{below_min}d",
        ),
        *(
            generate_text(21, 40) + boundary_text,
            boundary_text + generate_text(22, 40),
            f"{boundary_text}{boundary_text}",
            "z" * 201,
            "y" * 200,
        ),
        *(
            generate_text(30 + n_words, n_words) * (3 + 60 // n_words)
            for n_words in (1, 7, 15, 25, 40, 90)
        ),
        f"{generate_text(25, 40)} {generate_text(26, 100)} {generate_text(25, 40)}",
        f"{generate_text(23, 2250)} {passage} {generate_text(24, 3000)}"
        + "ab" * 20_000,
    )
    docs_df = documents(spark, rows)
    assert_same_rows(
        remove_spans(docs_df, find_repeated_spans(docs_df)),
        reference_remove_repeats(rows, 200),
    )


def test_large_near_duplicate_cluster_is_split_across_shards(spark, monkeypatch):
    rng = random.Random(4)
    original = generate_text(5, 40)
    edits = ((rng.randrange(len(original)), rng.choice("XY")) for _ in range(300))
    rows = list(
        enumerate(original[:i] + letter + original[i + 1 :] for i, letter in edits)
    )
    docs_df = documents(spark, rows)
    calls = []
    original_routes = repeats._routes
    monkeypatch.setattr(
        repeats, "_routes", lambda *args: calls.append(1) or original_routes(*args)
    )
    spans_df = find_repeated_spans(
        docs_df, min_bytes=30, shard_bytes=4000, memory_bytes=1 << 16
    )
    assert_same_rows(
        remove_spans(docs_df, spans_df), reference_remove_repeats(rows, 30)
    )
    assert len(calls) > 1


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    rows = [
        (1, "aé0123456789éb"),
        (2, "cĩ0123456789èd"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, [*rows, (None, "no id")])
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, "")]
    deduplicated_df = remove_spans_from_texts(
        docs_df, find_repeated_spans(docs_df, min_bytes=10)
    )
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_suffix_array_dedup_matches_reference_with_broadcast_disabled(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_remove_repeats(rows, 200)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, data_dir), expected)
