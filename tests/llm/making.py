"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï É 中文 😀 İ ΟΔΟΣ'α é \x00 a  b \n\n",
    "it's  12 345, <|endoftext|> x.\nY.\n\nZ ,   a\x1c b\n\n",
    "12 + 34 ...",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept counts words spans row cut data content group start node venue shingle score said part "
    "payload votes label rows place"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ré vo"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ids and texts, plus columns whose names collide with internal ones."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def make_rows_with_edge_cases(*texts: str) -> list[tuple[int | None, str | None]]:
    """Number the texts and edge cases from 0, then add a duplicate of row 0 and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without an id")]


def drop_null_ids(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
