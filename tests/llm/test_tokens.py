"""Test tokenization, token files and packing against the tokenizers library and naive first-fit."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from ridegrid.llm import queries
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.packing import first_fit, pack_documents, explode_pieces
from ridegrid.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ridegrid.llm.token_files import TokenFile, read_token_files, write_token_files
from ridegrid.llm.tokenizing import (
    TOKEN_DTYPE,
    WordCachingTokenizer,
    resolve_tokenizer_path,
)
from tests.comparing import assert_same_rows
from tests.llm.making import (
    documents,
    make_rows_with_edge_cases,
    generate_text,
    drop_null_ids,
)

FRAGMENTS = [*" \n\t\r.,!)'aZ9×éßЯ中 \u0085 　́\x1c", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def caching(name):
    return WordCachingTokenizer(library(name).to_str())


def reference_token_ids(name, text):
    return [*library(name).encode(text, add_special_tokens=False).ids, 1]


def packed(ids):
    return np.array(ids, TOKEN_DTYPE).tobytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, counts = caching(name).encode(pa.array(texts))
    expected = [reference_token_ids(name, text)[:-1] for text in texts]
    assert caching(name).by_word
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    base_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    base_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer = WordCachingTokenizer(base_tokenizer.to_str())
    text = "One, two.\nThree"
    assert not tokenizer.by_word
    assert (
        tokenizer.encode(pa.array([text]))[0].tolist()
        == base_tokenizer.encode(text).ids
    )


def test_token_files_round_trip_documents_and_sequences(spark, tmp_path):
    rows = make_rows_with_edge_cases(*(generate_text(n, n * n) for n in range(40)))
    output_dir = tmp_path / "a folder"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        documents(spark, rows[::-1]),
        str(output_dir),
        tokenizer_path,
        1,
        16,
        batch_rows=3,
    )
    token_stream, expected = [], []
    for doc_id, text in sorted(drop_null_ids(rows)):
        expected.append(
            (
                doc_id,
                len(token_stream),
                packed(reference_token_ids(WORD_TOKENIZER, text)),
            )
        )
        token_stream += reference_token_ids(WORD_TOKENIZER, text)
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    allocated_before = pa.total_allocated_bytes()
    files = [
        TokenFile(str(output_dir), file.name)
        for file in sorted(output_dir.glob("*.arrows"))
    ]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before and len(files) > 1
    assert {(len(ids), len(mask), ids.itemsize) for ids, mask in sequences} == {
        (16, 16, 2)
    }
    assert [i for ids, mask in sequences for i in ids[mask.to_pylist()]] == token_stream

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), str(output_dir), tokenizer_path, 1)


def test_token_files_handle_ids_above_uint16_and_empty_input(spark, tmp_path):
    for name, rows, expected in (
        ("wide", [(5, "")], [(5, 0, packed([70_000]))]),
        ("none", [], []),
    ):
        docs_df = documents(spark, rows)
        write_token_files(
            docs_df,
            f"{tmp_path}/{name}",
            resolve_tokenizer_path(WORD_TOKENIZER),
            70_000,
        )
        assert_same_rows(read_token_files(spark, f"{tmp_path}/{name}"), expected)


@given(st.lists(st.integers(1, 20)))
@settings(deadline=None, database=None, derandomize=True)
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    capacities, expected = [20] * len(lengths), []
    for length in lengths:
        expected.append(
            next(
                index
                for index, remaining in enumerate(capacities)
                if remaining >= length
            )
        )
        capacities[expected[-1]] -= length
    assert first_fit(lengths, 20) == expected


def test_each_token_is_packed_exactly_once_without_gaps(spark):
    rows = make_rows_with_edge_cases(
        *(generate_text(n, n % 30) for n in range(150)), generate_text(0, 3000)
    )
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    sequences_df = pack_documents(
        documents(spark, rows), tokenizer_path, 1, 100, pad_id=7, group_bytes=9000
    )
    expected = [
        (doc_id, start, len(ids), packed(ids[start : start + 100]))
        for doc_id, ids in (
            (i, reference_token_ids(BYTE_TOKENIZER, text))
            for i, text in drop_null_ids(rows)
        )
        for start in range(0, len(ids), 100)
    ]
    assert_same_rows(
        explode_pieces(sequences_df).select("doc_id", "start", "doc_tokens", "ids"),
        expected,
    )

    sequences = sequences_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences}) > 2
    for _, n_tokens, input_ids, pieces in sequences:
        end_offsets = np.cumsum([piece.length for piece in pieces]).tolist()
        assert [*(piece.offset for piece in pieces), n_tokens] == [0, *end_offsets]
        padding = 0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        assert input_ids[4 * n_tokens :] == packed([7] * padding)

    repacked_df = pack_documents(
        documents(spark, rows[::-1]), tokenizer_path, 1, 100, pad_id=7, group_bytes=9000
    )
    assert sorted(repacked_df.collect()) == sorted(sequences)
    assert pack_documents(documents(spark, []), tokenizer_path, 1).collect() == []


def test_token_file_and_packing_queries_match_reference_on_sample_corpus(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = reference_token_ids(WORD_TOKENIZER, texts[doc_id])
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(queries.arrow_token_files(spark, data_dir), expected)

    encoded = {
        doc_id: reference_token_ids(BYTE_TOKENIZER, text)
        for doc_id, text in texts.items()
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.first_fit_packing(spark, data_dir).collect():
        ids = encoded[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(packed(ids))
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, encoded.values()))
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)
