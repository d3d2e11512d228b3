"""Helpers for small control files on any file system that Spark is configured to access."""

import json
import uuid

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories that match a glob pattern and have a ``_SUCCESS`` marker, sorted by name."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write JSON to a temporary file that replaces ``path`` once complete. Dates are serialized as strings."""
    parent_dir, _, name = path.rpartition("/")
    file_system, temp_path = get_filesystem_and_path(
        spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(temp_path),
        file_system.makeQualified(hadoop.Path(path)),
        rename_options,
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by `write_json`. Return None if it does not exist; raise if it is corrupt."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
