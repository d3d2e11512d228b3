"""Resumable execution of pipeline stages."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable
from json import JSONDecodeError

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources import files
from patronage.sources.output import Output

logger = logging.getLogger(__name__)


class StageRunner:
    """Run stages in order, skipping those that a previous run completed with the same inputs.

    A stage's completion marker is cleared before it starts and written after it succeeds, so partial
    output is never reused. Each marker records the previous stage's run ID, so changing the inputs
    or parameters, or rerunning a stage, invalidates all downstream stages.
    """

    def __init__(
        self,
        output: Output,
        pipeline_name: str,
        input_paths: Iterable[str],
        parameters: object,
    ) -> None:
        self.output = output
        self.chain = pipeline_name
        files_df = output.spark.read.format("binaryFile").load(
            list(input_paths), recursiveFileLookup=True
        )
        input_fingerprint = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        self._previous = hashlib.sha256(
            repr((input_fingerprint, parameters)).encode()
        ).hexdigest()

    def run(self, stage: str, action: Callable[[], object]) -> None:
        spark = self.output.spark
        marker_path = self.output.path(f"_stages/{self.chain}/{stage}.json")
        try:
            marker = files.read_json(spark, marker_path) or {}
        except JSONDecodeError:
            marker = {}
        if marker.get("after") == self._previous:
            logger.info("Reusing the finished stage %s", stage)
        else:
            files.write_json(spark, marker_path, {})
            action()
            marker = {"after": self._previous, "run": uuid.uuid4().hex}
            files.write_json(spark, marker_path, marker)
        self._previous = marker["run"]

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes a single table and return the stored table."""
        self.run(name, lambda: self.output.write_table(name, build_fn()))
        return self.output.read_table(name)
