"""End-to-end pipeline tests on a synthetic corpus with an injected case for each stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ridegrid.llm.corpus import read_corpus_table
from ridegrid.llm.queries import BYTE_TOKENIZER
from ridegrid.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path
from tests.building import make_df
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    documents,
    make_rows_with_edge_cases,
    generate_text,
    drop_null_ids,
)

PASSAGE = generate_text(100, 60)
QUESTION = generate_text(101, 25)
CLEAN_DOCS = {n: generate_text(n, 80 + n) for n in range(20)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 80).replace(" ", " ### ") for n in range(20, 32)
}
INJECTED_DOCS = {
    40: CLEAN_DOCS[3],
    41: f"{CLEAN_DOCS[4]} and more",
    42: f"{generate_text(42, 70)}[{PASSAGE}]",
    43: f"({PASSAGE}){generate_text(43, 70)}",
    44: f"{generate_text(44, 70)} {QUESTION}",
    45: "too short",
    46: None,
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_df(
        spark,
        "doc_id bigint, text string",
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()],
    )
    metadata_columns = {
        "lang": F.lit("xx"),
        "source": F.lit("test"),
        "n_chars": F.length("text").cast("long"),
    }
    docs_df.withColumns(metadata_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = spark.range(5, 29).toDF("doc_id")
    quality = (F.col("doc_id") < 20).cast("int")
    labels_df.withColumn("quality", quality).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, corpus, tmp_path
):
    pieces = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    remaining_ids = set(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*LOW_QUALITY_DOCS, 45, 46}, {40, 41}, set(), {44}]
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert stage_df.schema == read_corpus_table(spark, corpus, "documents").schema
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)
        assert stage_df.filter(F.col("n_chars") != F.length("text")).isEmpty()

    decode = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).decode
    texts = {
        row.doc_id: decode(np.frombuffer(row.ids, TOKEN_DTYPE)[:-1].tolist())
        for row in pieces
    }
    assert texts == CLEAN_DOCS | {
        n: INJECTED_DOCS[n].replace(PASSAGE, "") for n in (42, 43)
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    rows = make_rows_with_edge_cases(generate_text(1, 22), generate_text(2, 60))
    doc_ids = sorted(doc_id for doc_id, _ in drop_null_ids(rows))
    expected = {"quality_rules": [1], "near_dedup": sorted(set(doc_ids))}.get(
        name, doc_ids
    )
    actual = stage(spark, documents(spark, rows), corpus).collect()
    assert sorted(row.doc_id for row in actual) == expected
    assert name == "packing" or all(
        row[column] == column for row in actual for column in CONFLICTING_COLUMNS
    )
    assert stage(spark, documents(spark, []), corpus).collect() == []
