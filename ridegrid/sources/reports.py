"""Operational reports for jobs: rejected inputs, malformed message counts and model metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridegrid.sources.files import HadoopFolder

log = logging.getLogger("ridegrid")


def report_rejected_inputs(rejected_df: DataFrame, path: str, input_label: str) -> int:
    """Write rejected inputs and their reasons as JSON Lines, then log and return the count."""
    rejected_df.write.json(path)
    count = rejected_df.count()
    if count:
        log.warning("refused %d %s; the reasons are in %s", count, input_label, path)
    return count


def report_malformed_counts(
    folder: HadoopFolder, feed: str, counts: Mapping[str, int]
) -> None:
    """Write a feed's ``messages`` and ``malformed`` counts to ``counts.json`` and log them."""
    folder.put("counts.json", json.dumps(counts).encode())
    level = logging.WARNING if counts["malformed"] else logging.INFO
    log.log(
        level,
        "dropped %d of %d %s as malformed",
        counts["malformed"],
        counts["messages"],
        feed,
    )


def report_scores(
    scores_df: DataFrame, path: str, model_name: str
) -> dict[str, float | None]:
    """Write a model's single row of holdout metrics as JSON, then log and return the metrics."""
    observation = Observation()
    scores_df.observe(
        observation, *[F.first(name).alias(name) for name in scores_df.columns]
    ).write.json(path)
    log.info("%s on held-out data: %s (kept in %s)", model_name, observation.get, path)
    return observation.get
