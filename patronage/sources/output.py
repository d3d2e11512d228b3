"""Read and write job results in an output directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession

from patronage.runtime import scratch_folder
from patronage.sources.tables import table_path


class Output:
    """A directory of named results. Each write overwrites any existing result with the same name.

    Writes return a DataFrame backed by the stored result to avoid recomputation downstream. If no
    directory is given, a new one under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = os.fspath(output_dir) if output_dir else scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> "Output":
        return Output(self.spark, self.path(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` using the same layout as the input tables."""
        path = table_path(self.folder, name)
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(
        self, name: str, summary: DataFrame, *sort_columns: Column | str
    ) -> DataFrame:
        """Write an aggregated summary to the ``<name>.csv`` directory as a single sorted CSV file with a header."""
        path = self.path(f"{name}.csv")
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        summary.repartition(1).sortWithinPartitions(*sort_columns).write.csv(
            path, mode="overwrite", header=True, escape='"', **whitespace_options
        )
        return self.spark.read.csv(
            path, schema=summary.schema, header=True, escape='"', multiLine=True
        )

    def write_json(self, name: str, summary: DataFrame) -> DataFrame:
        """Write an aggregated summary to the ``<name>.json`` directory as JSON Lines."""
        path = self.path(f"{name}.json")
        summary.write.json(path, mode="overwrite", ignoreNullFields=False)
        return self.spark.read.json(path, schema=summary.schema)
