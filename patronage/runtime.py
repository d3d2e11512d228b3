"""Spark session setup, checkpointing, partitioning and concurrent job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sources.files import get_filesystem_and_path

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Iterative jobs reuse a few hundred plan fragments, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended options. The library also works with any other session."""
    builder = SparkSession.builder.appName("patronage").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="patronage-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/patronage-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which gives the optimizer accurate size statistics.

    Use this instead of `materialize` in loops: a checkpoint inherits size estimates, which compound with every join.
    """
    return _checkpoint_to_parquet(frame, scratch_folder(frame.sparkSession))


def _checkpoint_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class IterativeCheckpoint:
    """A Parquet checkpoint that is replaced on each iteration, keeping at most two copies on disk."""

    def __init__(self) -> None:
        self._path: str | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as Parquet, then delete the previous checkpoint, which must no longer be read."""
        path = scratch_folder(frame.sparkSession)
        checkpoint_df = _checkpoint_to_parquet(frame, path)
        if self._path:
            file_system, previous_path = get_filesystem_and_path(
                frame.sparkSession, self._path
            )
            file_system.delete(previous_path, True)
        self._path = path
        return checkpoint_df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of model output or parameters, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def choose_partition_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int = 2_000_000
) -> int:
    """Choose a partition count for CPU-bound work: one per core, subject to the rows-per-partition limits."""
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(rows / min_rows))
    return max(1, parallelism, math.ceil(rows / max_rows))


def repartition_and_sort(
    frame: DataFrame, key: str, rows: int, partition_rows: int
) -> DataFrame:
    """Repartition and sort by a unique key, because MLlib's random sampling depends on partitioning and row order.

    The layout depends only on the data and ``partition_rows``, so training is reproducible across clusters.
    """
    return frame.repartition(
        max(1, math.ceil(rows / partition_rows)), key
    ).sortWithinPartitions(key)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each input, submitting the independent Spark jobs concurrently."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in inputs
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
