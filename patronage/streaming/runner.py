"""Structured Streaming helpers for reading file sources and writing micro-batches to tables."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from patronage.settings import Settings
from patronage.sources import files
from patronage.sources.schemas import to_ddl
from patronage.sources.upsert_table import UpsertTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State grows with the customer base, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark silently skips files a week older than the newest one, which can drop moved or restored files.
_MAX_FILE_AGE = "3650000d"


def file_reader(spark: SparkSession, settings: Settings) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=settings.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def parquet_stream(
    spark: SparkSession, folder: str, columns: Mapping[str, str], settings: Settings
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the given schema."""
    return file_reader(spark, settings).schema(to_ddl(columns)).parquet(folder)


def with_startup_sentinel(
    stream_df: DataFrame, folder: str, settings: Settings
) -> DataFrame:
    """Add one all-null sentinel row on each startup, so a micro-batch runs even if no file has arrived."""
    files.write_json(stream_df.sparkSession, f"{folder}/{uuid.uuid4().hex}.json", {})
    return stream_df.union(
        file_reader(stream_df.sparkSession, settings)
        .schema(stream_df.schema)
        .json(folder)
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    settings: Settings,
) -> None:
    """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent as batches may be replayed."""
    trigger = (
        {"processingTime": settings.trigger_interval}
        if settings.trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    options = dict(_STATE_OPTIONS)
    if settings.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # A streaming query copies the session config when it starts.
    with _session_options(stream_df.sparkSession, options):
        query = writer.start(checkpointLocation=f"{output_dir}/_progress/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    name: str,
    settings: Settings,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into the target table, and return its contents."""
    spark = updates_df.sparkSession
    table = UpsertTable(spark, f"{output_dir}/{name}", keys)
    run_batches(updates_df, table.upsert, output_dir, name, settings)
    return (
        table.read()
        if table.batches()
        else spark.createDataFrame([], updates_df.schema)
    )


class BatchTable:
    """A Parquet table partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.select(*self.schema.names).write.parquet(
            f"{self.path}/batch={batch}", mode="overwrite"
        )

    def read(self, batch: int | None = None) -> DataFrame:
        """Read one batch, or all batches by default. Return an empty DataFrame if none has been written."""
        path = self.path if batch is None else f"{self.path}/batch={batch}"
        return (
            self.spark.read.schema(self.schema)
            .parquet(*files.glob_paths(self.spark, path))
            .drop("batch")
        )

    def read_before(self, batch: int) -> DataFrame:
        """Read all batches with an ID lower than ``batch``."""
        reader = self.spark.read.schema(StructType([*self.schema]).add("batch", "long"))
        return (
            reader.parquet(*files.glob_paths(self.spark, self.path))
            .where(F.col("batch") < batch)
            .drop("batch")
        )


@contextmanager
def _session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
