"""Split the pairwise comparisons within a bucket into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import broadcast_if_small


def assign_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate rows across tiles so each row is compared with each resident row of its bucket in exactly one tile.

    ``df`` must have a ``bucket``, a ``node`` id and a ``resident`` flag. The result adds the ``tile`` index within
    the bucket and two role flags: every ``probe`` should be compared with every ``target`` in its tile. A tile holds
    at most about ``tile_rows`` of each, regardless of skew. A bucket within that limit is a single tile.
    """
    splits_df = df.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count_if("resident") / tile_rows), F.lit(1)).alias(
            "target_parts"
        ),
        F.ceil(F.count("*") / tile_rows).alias("probe_parts"),
    )
    skewed_df = broadcast_if_small(splits_df.where(F.col("probe_parts") > 1))

    # A bucket's tiles form a grid with one row per target partition and one column per probe partition.
    grid_rows = F.coalesce("target_parts", F.lit(1))
    grid_cols = F.coalesce("probe_parts", F.lit(1))
    row_start = F.pmod(F.xxhash64("node"), grid_rows) * grid_cols
    col_index = F.pmod(F.xxhash64("node"), grid_cols)
    row_end = row_start + grid_cols - 1
    probe_tiles = F.sequence(col_index, grid_rows * grid_cols - 1, grid_cols)
    target_tiles = F.sequence(row_start, row_end)
    tiles = F.when(
        F.col("resident"), F.array_union(probe_tiles, target_tiles)
    ).otherwise(probe_tiles)
    return (
        df.join(skewed_df, "bucket", "left")
        .withColumn("tile", F.explode(tiles))
        .select(
            *df.columns,
            "tile",
            (F.col("tile") % grid_cols == col_index).alias("probe"),
            (F.col("resident") & F.col("tile").between(row_start, row_end)).alias(
                "target"
            ),
        )
    )
