"""An interpretable quality filter: fixed base thresholds followed by a learned decision list."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.corpus import (
    bounded_sample,
    drop_null_ids,
    bind_once,
    coalesce_to_empty,
    select_texts,
)
from ridegrid.llm.decision_lists import Rule, first_matching_rule, learn_rules
from ridegrid.llm.text_statistics import RATIOS, text_counts, text_ratios
from ridegrid.plans.lineage import with_columns_no_pushdown


@dataclass(frozen=True)
class QualityRules:
    """Rejects texts that are too short, too repetitive, or match one of ``rules``."""

    rules: tuple[Rule, ...] = ()
    min_words: int = 50
    max_repeat_percent: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_counts`` fields, ``base_failed``, ``rule`` and ``kept`` per row.

        ``rule`` is the text of the first matching rule, or null. A null or empty text has all-zero
        counts and fails the base thresholds. Duplicate input rows produce duplicate output rows.
        """
        counts_df = with_columns_no_pushdown(
            select_texts(docs), {"counts": text_counts(F.col("text"))}
        )
        result_columns = self._verdict(F.col("counts"))
        return counts_df.withColumns(result_columns).select(
            "doc_id", "counts.*", *result_columns
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, with all their columns."""
        passes_rules = bind_once(
            text_counts(coalesce_to_empty("text")),
            lambda counts: self._verdict(counts)["kept"],
        )
        return drop_null_ids(docs).filter(passes_rules)

    def _verdict(self, counts: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        base_failed = (counts.n_words < self.min_words) | is_repetitive
        rule = first_matching_rule(self.rules, text_ratios(counts))
        return {
            "base_failed": base_failed,
            "rule": rule,
            "kept": ~base_failed & rule.isNull(),
        }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000
) -> QualityRules:
    """Learn rules over ``text_ratios`` that reject the documents labelled ``quality`` 0.

    At most ``sample_rows`` labelled documents are used, and only their ratios are collected to the
    driver. Null labels are ignored, and a document with conflicting labels counts as bad. Unless
    both classes are present, no rules are learned and only the base thresholds apply.
    """
    valid_labels_df = labels.filter(F.col("quality").isNotNull()).join(
        docs, "doc_id", "left_semi"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    labelled_df = select_texts(docs).join(
        F.broadcast(bounded_sample(doc_labels_df, sample_rows, "doc_id")), "doc_id"
    )
    counts_df = labelled_df.groupBy("doc_id", "bad").agg(
        F.min(text_counts(F.col("text"))).alias("of")
    )
    examples_df = counts_df.withColumns(text_ratios(F.col("of"))).select(
        F.xxhash64("doc_id").alias("draw"), "bad", *RATIOS
    )
    rows = sorted(examples_df.collect())
    features = {name: np.array([row[name] for row in rows], float) for name in RATIOS}
    return QualityRules(
        tuple(learn_rules(features, np.array([row.bad for row in rows], bool)))
    )
