"""Storage for published score snapshots, partitioned by run date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, SCORE, SCORE_DATE
from patronage.operators.scores import get_latest_snapshot_date
from patronage.sources import files
from patronage.sources.schemas import SNAPSHOT_COLUMNS, to_ddl
from patronage.sources.tables import SNAPSHOT_TABLE, table_path


class SnapshotStore:
    """The ``score_snapshots`` table in a directory. Publishing a date overwrites only that date's partition.

    New rows are staged and committed only once the write completes, so a failed run
    leaves existing snapshots intact.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.path = table_path(base_dir, SNAPSHOT_TABLE)

    def publish(self, scores: DataFrame, score_date: date) -> None:
        """Overwrite the snapshot for a date with ``scores``, even if ``scores`` is empty."""
        if scores.isEmpty():
            scores.select(CUSTOMER_UNIQUE_ID, SCORE).limit(0).write.parquet(
                f"{self.path}/{SCORE_DATE}={score_date}", mode="overwrite"
            )
        else:
            self.publish_dates(scores.withColumn(SCORE_DATE, F.lit(score_date)))

    def publish_dates(self, snapshots: DataFrame) -> None:
        """Overwrite the partition for every date in ``snapshots`` in a single write."""
        writer = snapshots.select(*SNAPSHOT_COLUMNS).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=SCORE_DATE)

    def read_all(self) -> DataFrame:
        if not files.glob_paths(self.spark, self.path):
            raise FileNotFoundError(f"No scores have been published to {self.path}")
        return (
            self.spark.read.schema(to_ddl(SNAPSHOT_COLUMNS))
            .parquet(self.path)
            .select(*SNAPSHOT_COLUMNS)
        )

    def read(self, score_date: date | None = None) -> DataFrame:
        """Read the snapshot for a date, defaulting to the latest."""
        snapshots = self.read_all()
        snapshot = snapshots.where(
            F.col(SCORE_DATE)
            == F.lit(score_date or get_latest_snapshot_date(snapshots))
        )
        if snapshot.isEmpty():
            raise FileNotFoundError(
                f"{self.path} has no snapshot for {score_date or 'any date'}"
            )
        return snapshot

    def inventory(self) -> DataFrame:
        """Summarize each snapshot: row count, non-null score count, total score and whether it is the latest."""
        snapshots = self.read_all()
        return snapshots.groupBy(SCORE_DATE).agg(
            F.count("*").alias("stored_rows"),
            F.count(SCORE).alias("scored_rows"),
            F.coalesce(F.sum(SCORE), F.lit(0.0)).alias("total_clv"),
            (F.col(SCORE_DATE) == F.lit(get_latest_snapshot_date(snapshots))).alias(
                "is_newest"
            ),
        )
