"""Contiguous shards of nearly equal bytes, cut from a global prefix sum of document sizes."""

import json
import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.draws import uniform_draw
from patronage.llm.corpus import byte_size
from patronage.runtime import create_local_dataframe, materialize_table

# Bounds the tables of ranges and shards that are broadcast. Beyond it ranges get larger; the result is the same.
MAX_PARTS = 200_000
_SAMPLES_PER_RANGE = 20
_KEY_TYPE = "struct<doc_id: long, content: long>"


def assign_shards(
    docs: DataFrame, shards: int, range_bytes: int = 32 << 20
) -> DataFrame:
    """Add ``size``, ``shard`` and the ``slot`` within it from 0, replacing any columns of those names.

    Documents are laid end to end in id order, the line is cut into equal parts, and a document belongs to the
    part that holds its middle. So a shard misses its share by at most the largest document, and can be empty
    only beside a document larger than that share. A size is the text's UTF-8 bytes plus 1, so 1 for null.
    Null ids come first, rows that share an id are ordered by their content, and each repeat has its own slot.

    Sums run within ranges of about ``range_bytes`` and start at the total of all earlier ranges, so texts are
    shuffled once and no task holds a whole shard. Ranges also divide the texts that share an id or have none.
    """
    if not 0 < shards <= MAX_PARTS:
        raise ValueError(f"shards must lie between 1 and {MAX_PARTS}")
    key = F.struct("doc_id", F.xxhash64("text")).cast(_KEY_TYPE)
    sized = docs.select(
        F.struct("*").alias("document"), key.alias("key"), byte_size().alias("size")
    )
    sizes = materialize_table(sized.drop("document"))
    layout = _RangeLayout(sizes, shards, range_bytes)
    first_rows = (
        layout.place(sizes).groupBy("shard").agg(F.min("row").alias("first_row"))
    )
    placed = layout.place(sized).join(F.broadcast(first_rows), "shard")
    added = {
        "size": F.col("size"),
        "shard": F.col("shard"),
        "slot": F.col("row") - F.col("first_row"),
    }
    kept = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added
    ]
    return placed.select(*kept, *[column.alias(name) for name, column in added.items()])


def write_shards(
    docs: DataFrame, folder: str, shards: int, range_bytes: int = 32 << 20
) -> DataFrame:
    """Write `assign_shards` as Parquet into a new folder and return what was stored.

    Each shard is a folder ``shard=N`` whose files, taken in name order, hold its documents in slot order.
    """
    assigned = assign_shards(docs, shards, range_bytes)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(folder)


class _RangeLayout:
    """Ranges of keys with the rows and bytes that come before each."""

    def __init__(self, sizes: DataFrame, shards: int, range_bytes: int) -> None:
        self._shards = shards
        self._total = sizes.agg(F.sum("size")).first()[0] or 1
        wanted = min(math.ceil(self._total / range_bytes), MAX_PARTS)
        # Sampling in proportion to size gives ranges of equal bytes. The shards do not depend on them.
        chance = F.col("size") * (wanted * _SAMPLES_PER_RANGE / self._total)
        sample = (
            sizes.where(uniform_draw("key", 0, "ranges") < chance)
            .select("key.*")
            .distinct()
            .toArrow()
        )
        ordered = sample.sort_by(
            [(name, "ascending") for name in sample.column_names],
            null_placement="at_start",
        )
        self._bounds = ordered.filter(
            np.arange(1, len(ordered) + 1) % _SAMPLES_PER_RANGE == 0
        ).to_pylist()

        totals = sorted(
            self._with_range(sizes)
            .groupBy("range")
            .agg(F.count("*"), F.sum("size"))
            .collect()
        )
        before = zip(
            (number for number, _, _ in totals),
            accumulate((rows for _, rows, _ in totals), initial=0),
            accumulate((size for _, _, size in totals), initial=0),
            strict=False,
        )
        self._before = create_local_dataframe(
            sizes.sparkSession, before, "range int, rows_before long, bytes_before long"
        )

    def _with_range(self, sized: DataFrame) -> DataFrame:
        """Add the ``range``, which is the number of bounds up to a row's key, by binary search."""
        bounds = F.from_json(F.lit(json.dumps(self._bounds)), f"array<{_KEY_TYPE}>")
        strides = F.lit(
            [2**power for power in range(len(self._bounds).bit_length(), -1, -1)]
        )

        def advance(search: Column, stride: Column) -> Column:
            ahead = search["passed"] + stride
            moved = F.struct(search["key"].alias("key"), ahead.alias("passed"))
            return F.when(F.get(bounds, ahead - 1) <= search["key"], moved).otherwise(
                search
            )

        # The key is part of the state because the optimizer can lose track of a column that only a lambda names.
        found = F.aggregate(strides, F.struct("key", F.lit(0).alias("passed")), advance)
        # A range that cannot be null is not computed a second time to filter for the join.
        return sized.withColumn("range", F.coalesce(found["passed"], F.lit(0)))

    def place(self, sized: DataFrame) -> DataFrame:
        """Add each document's ``row`` in the whole corpus and its ``shard``."""
        ranged = self._with_range(sized).repartitionById(len(self._bounds) + 1, "range")
        so_far = (
            Window.partitionBy("range")
            .orderBy("key", "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        summed = ranged.withColumns(
            {"row": F.row_number().over(so_far), "end": F.sum("size").over(so_far)}
        )
        twice_middle = (
            2 * (F.col("bytes_before") + F.col("end")) - F.col("size")
        ).cast("decimal(20, 0)")
        shard = F.call_function(
            "div", twice_middle * self._shards, F.lit(2 * self._total)
        )
        return summed.join(F.broadcast(self._before), "range").withColumns(
            {"row": F.col("rows_before") + F.col("row"), "shard": shard.cast("int")}
        )
