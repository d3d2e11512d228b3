"""Read and write binary files from tasks, using storage shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patronage.runtime import create_local_dataframe, scratch_folder
from patronage.sources import files


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """The full address of an output folder, by default a new one under ``spark.checkpoint.dir``.

    A folder that holds anything is refused, because old and new files could not be told apart.
    """
    address = files.qualify_path(spark, str(folder or scratch_folder(spark)))
    if files.glob_paths(spark, f"{address}/*"):
        raise FileExistsError(f"{address} is not empty")
    return address


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file matching a glob pattern, if any, in partitions balanced by total file size."""
    try:
        return spark.read.format("binaryFile").load(pattern).select("path")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_local_dataframe(spark, [], "path string")


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style URI to an Arrow filesystem and path."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def open_file(address: str) -> pa.NativeFile:
    """Open a file for reading."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    file_system, path = _resolve_filesystem(address)
    folder, name = posixpath.split(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
