"""Upserts on plain Parquet, with a cost that scales with the size of the change rather than the table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.runtime import materialize
from patronage.sources import files


class _Commit(NamedTuple):
    path: str
    number: int
    is_full: bool
    batch: int


class UpsertTable:
    """A keyed merge-on-read table stored as a full snapshot followed by change sets, each in its own directory.

    A directory becomes visible once Spark commits it and is then immutable, so readers never see
    a partial upsert. After ``max_change_sets`` upserts, the next one compacts the table into a new
    full snapshot. Concurrent writers are not supported, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_change_sets = max_change_sets

    def batches(self) -> set[int]:
        """Return the IDs of all committed batches."""
        return {commit.batch for commit in self._commits()}

    def read(self) -> DataFrame:
        live_commits = self._live_commits()
        if not live_commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self._combine(live_commits)

    def read_where(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the latest rows for selected keys. ``key_filter`` must filter by key and runs before any shuffle."""
        versions = self.spark.read.parquet(
            *[commit.path for commit in self._live_commits()]
        )
        return self._newest(key_filter(versions)).drop("_commit")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows, one per key, and record the batch ID in the same commit."""
        live_commits = self._live_commits()
        commit_number = live_commits[-1].number + 1 if live_commits else 0
        should_compact = len(live_commits) > self.max_change_sets
        rows = (
            self._overlay(self._combine(live_commits), materialize(changes))
            if should_compact
            else changes
        )
        commit_type = "full" if should_compact or not live_commits else "changes"
        writer = rows.withColumn("_commit", F.lit(commit_number)).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{commit_number:010d}_{commit_type}_{batch_id}",
            mode="overwrite",
        )

    def _commits(self) -> list[_Commit]:
        commits = []
        for path in files.list_committed_dirs(self.spark, f"{self.path}/*_*_*"):
            commit_number, commit_type, batch_id = path.rpartition("/")[2].split("_")
            commits.append(
                _Commit(path, int(commit_number), commit_type == "full", int(batch_id))
            )
        return commits

    def _live_commits(self) -> list[_Commit]:
        """Return the commits for the latest full snapshot and all subsequent change sets."""
        commits = self._commits()
        last_full_index = max(
            (index for index, commit in enumerate(commits) if commit.is_full), default=0
        )
        return commits[last_full_index:]

    def _combine(self, live_commits: Sequence[_Commit]) -> DataFrame:
        snapshot = self.spark.read.parquet(live_commits[0].path)
        if len(live_commits) == 1:
            return snapshot.drop("_commit")
        changes = self.spark.read.schema(snapshot.schema).parquet(
            *[commit.path for commit in live_commits[1:]]
        )
        return self._overlay(snapshot, self._newest(changes)).drop("_commit")

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_commit"))
        )
        return versions.withColumn("_age", version_rank).where("_age = 1").drop("_age")

    def _overlay(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            target.join(changes, self.keys, "left_anti")
            .unionByName(changes)
            .select(*target.columns)
        )
