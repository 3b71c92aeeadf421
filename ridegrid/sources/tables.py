"""Output tables with atomic append, overwrite and merge operations.

Every write goes to a new directory ``commit=<number>-<since>-<writes>-<attempt>`` and becomes
visible once Spark writes its ``_SUCCESS`` marker. Commits are immutable, so readers and retried
jobs never see partial writes. The table types differ in which directories form the current state.

A table supports one writer at a time. The writer lists the commits once, on its first write, and
deletes its own superseded commits after a grace period. Superseded commits from earlier runs are
moved to ``_retired`` instead.
"""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegrid.plans.lineage import checkpoint
from ridegrid.sources.files import (
    SUCCESS_MARKER,
    HadoopFolder,
    create_empty_df,
    literal_path,
    write_to_new_folder,
)

# Seconds to retain a superseded commit so that in-flight reads can finish.
READER_GRACE_SETTING = "spark.ridegrid.readerGraceSeconds"
DEFAULT_READER_GRACE_SECONDS = 600

RETIRED_MARKER = "_retired"
COMMITS_PER_COMPACTION = 8

_COMMIT_PREFIX = "commit="


class Commit(NamedTuple):
    """A commit directory covering ``writes`` writes, numbered from ``since`` to ``number``."""

    name: str
    number: int
    since: int
    writes: int

    @classmethod
    def named(cls, name: str) -> Commit:
        number, *extent = map(int, name.removeprefix(_COMMIT_PREFIX).split("-")[:-1])
        return cls(name, number, *(extent or (number, 1)))


class CommitTable(ABC):
    """A directory of commits with a fixed schema, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = partition_by
        # Writer state: the active directories, and when each other commit was superseded.
        self._in_use: list[str] | None = None
        self._superseded_at: dict[str, float] = {}

    def commits(self) -> list[str]:
        """Return the names of the completed commits, oldest first."""
        markers = self._folder.find(f"{_COMMIT_PREFIX}*/{SUCCESS_MARKER}")
        return [marker.split("/")[0] for marker in markers]

    def folders(self) -> list[str]:
        """Return the directories that hold the table's current data."""
        return [
            self._folder / name for name in self._current(self._parts(self.commits()))
        ]

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the current rows.

        The writer's micro-batches pass their own session and use the cached directory listing.
        """
        if spark is None:
            return self._load(self._spark, self.folders())
        return self._load(spark, [self._folder / name for name in self._known()])

    def write(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Commit ``df``. Pass the micro-batch ID as ``commit_id`` to skip replayed batches."""
        prior_commits = _parse_commits(self._known())
        latest_id = prior_commits[-1].number if prior_commits else -1
        commit_id = latest_id + 1 if commit_id is None else commit_id
        if commit_id <= latest_id:
            return
        df = df.select(*self._columns)
        to_compact = self._to_absorb(prior_commits)
        if to_compact:
            existing_df = self._load(
                df.sparkSession, [self._folder / commit.name for commit in to_compact]
            )
            df = self._tidy(df.union(existing_df)).hint("rebalance")
        first_id = min([commit_id, *(commit.since for commit in to_compact)])
        write_count = 1 + sum(commit.writes for commit in to_compact)
        name = self._folder.fresh_name(
            f"{_COMMIT_PREFIX}{commit_id:012d}-{first_id}-{write_count}"
        )
        partition_by = [self._partition_by] if self._partition_by else []
        write_to_new_folder(df, self._folder / name, "parquet", *partition_by)
        if not self._folder.has(f"{name}/{SUCCESS_MARKER}"):
            self._folder.touch(f"{name}/{SUCCESS_MARKER}")
        self._remember(
            [*self._known(), *self._parts([name])],
            [commit.name for commit in prior_commits],
        )
        self.expire(
            float(
                self._spark.conf.get(
                    READER_GRACE_SETTING, str(DEFAULT_READER_GRACE_SECONDS)
                )
            )
        )

    def expire(self, grace_seconds: float = 0) -> None:
        """Delete or archive commits that were superseded at least ``grace_seconds`` ago."""
        for name, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at < grace_seconds:
                return
            if self._folder.made(name):
                self._folder.discard(name)
            else:
                self._folder.make(RETIRED_MARKER)
                self._folder.move(name, f"{RETIRED_MARKER}/{name}")
            del self._superseded_at[name]

    def _known(self) -> list[str]:
        if self._in_use is None:
            commits = self.commits()
            self._remember(self._parts(commits), commits)
        return self._in_use

    def _remember(self, data_dirs: list[str], commits: list[str]) -> None:
        self._in_use = self._current(data_dirs)
        superseded = set(commits) - {
            commit.name for commit in _parse_commits(self._in_use)
        }
        self._superseded_at |= dict.fromkeys(superseded, time.monotonic())

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._folder.path)
        return reader.parquet(*map(literal_path, paths)).select(*self._columns)

    def _parts(self, commits: list[str]) -> list[str]:
        """Return the commits' directories that can be superseded independently, oldest first."""
        return commits

    def _to_absorb(self, commits: list[Commit]) -> list[Commit]:
        """Return the most recent commits to compact into the next commit."""
        return []

    def _tidy(self, df: DataFrame) -> DataFrame:
        """Reconcile rows from multiple commits. By default, all rows are kept."""
        return df

    @abstractmethod
    def _current(self, data_dirs: list[str]) -> list[str]:
        """Select the active directories from those returned by ``_parts``."""


def _parse_commits(data_dirs: list[str]) -> list[Commit]:
    return [
        Commit.named(name)
        for name in sorted({data_dir.split("/")[0] for data_dir in data_dirs})
    ]


class AppendTable(CommitTable):
    """An append-only table that retains the rows of all writes.

    Every eighth commit of a size tier compacts the previous seven, as in a log-structured merge
    tree. A row is rewritten at most four times, and a year of per-minute writes leaves about 150
    directories.
    """

    _LARGEST_TO_ABSORB: float = COMMITS_PER_COMPACTION**3

    def _current(self, data_dirs: list[str]) -> list[str]:
        active: list[Commit] = []
        for commit in reversed(_parse_commits(data_dirs)):
            if not active or commit.number < active[-1].since:
                active.append(commit)
        return [commit.name for commit in reversed(active)]

    def _to_absorb(self, commits: list[Commit]) -> list[Commit]:
        compact_from, write_count = len(commits), 1
        while (tier_start := compact_from - COMMITS_PER_COMPACTION + 1) >= 0:
            if commits[tier_start].writes > min(write_count, self._LARGEST_TO_ABSORB):
                break
            compact_from, write_count = tier_start, write_count + sum(
                commit.writes for commit in commits[tier_start:compact_from]
            )
        return commits[compact_from:]


class UpsertTable(AppendTable):
    """A merge-on-read table that keeps, per ``key``, the row with the highest ``order_by`` values.

    A write stores only the incoming keys. Rows are deduplicated on read and during compaction.
    """

    _LARGEST_TO_ABSORB = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order_by: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self._key, self._order = key, order_by

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        return self._tidy(super().read(spark))

    def read_keys_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in one of the writer's micro-batches."""
        keys_df = batch_df.select(self._key).distinct()
        return self._tidy(
            super().read(batch_df.sparkSession).join(keys_df, self._key, "left_semi")
        )

    def write(self, df: DataFrame, commit_id: int | None = None) -> None:
        super().write(self._tidy(df), commit_id)

    def _tidy(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._columns), F.struct(*self._order))
        return df.groupBy(self._key).agg(latest_row.alias("winner")).select("winner.*")


class OverwriteTable(CommitTable):
    """A table that contains only the rows of its latest commit."""

    def _current(self, data_dirs: list[str]) -> list[str]:
        return data_dirs[-1:]


class PartitionOverwriteTable(CommitTable):
    """A table with dynamic partition overwrite: a commit replaces only the partitions it writes."""

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``."""
        changes_df = checkpoint(changes_df)
        affected_partitions = changes_df.agg(F.collect_set(self._partition_by)).first()[
            0
        ]
        if affected_partitions:
            existing_df = self.read(changes_df.sparkSession).filter(
                F.col(self._partition_by).isin(affected_partitions)
            )
            self.write(merge_fn(existing_df, changes_df))

    def _parts(self, commits: list[str]) -> list[str]:
        pattern = commits[0] if len(commits) == 1 else f"{_COMMIT_PREFIX}*"
        completed = set(commits)
        partition_dirs = self._folder.find(f"{pattern}/{self._partition_by}=*")
        return [name for name in partition_dirs if name.split("/")[0] in completed]

    def _current(self, data_dirs: list[str]) -> list[str]:
        return sorted({name.split("/")[1]: name for name in data_dirs}.values())
