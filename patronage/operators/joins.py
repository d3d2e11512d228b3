"""Join and union helpers with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_HASHES = 5_000_000
HOT_KEY_ROWS = 250_000
# Keys beyond this limit each hold under 1 / MAX_HOT_KEYS of the rows and are left to adaptive query execution (AQE).
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 50


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger DataFrames fall back to a shuffle join, where AQE splits skewed partitions.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def join_summary(
    df: DataFrame, summary: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add summary columns to every row. ``summary`` has one row per group, or a single row if ungrouped."""
    if group_by:
        return df.join(broadcast_if_small(summary), list(group_by), "left")
    summary_row = summary.first() or dict.fromkeys(summary.columns)
    return df.withColumns(
        {
            field.name: F.lit(summary_row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner or left join to a lookup table with unique keys, salting hot keys to reduce skew.

    Keys with roughly ``hot_rows`` or more fact rows are salted, and only their lookup rows are
    replicated per salt. The result does not depend on which keys are detected as hot.
    """
    hot_key_hashes = _find_hot_key_hashes(facts, keys, hot_rows)
    if not hot_key_hashes:
        return facts.join(lookup, list(keys), how)
    num_salts = 4 * facts.sparkSession.sparkContext.defaultParallelism
    # Cast keys to the fact table's types so that equal keys hash identically on both sides.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
    salts_per_key = F.when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1)
    # Hashing the partition ID spreads even exact duplicates and, unlike a random salt, is stable across retries.
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *facts.columns), salts_per_key)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class BatchJoins:
    """Joins between a batch of at most ``rows`` rows and stored tables that may be far larger."""

    rows: int

    def narrow(
        self, stored: DataFrame, batch: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Prefilter a stored table with a broadcast semi join to drop nearly all unmatched rows before a shuffle.

        Only the batch's key hashes are broadcast. If the batch is too large, the table is returned unfiltered.
        """
        if self.rows > MAX_BROADCAST_HASHES:
            return stored
        key_hash = F.xxhash64(*[F.col(key).cast("string") for key in keys])
        return stored.join(
            F.broadcast(batch.select(key_hash.alias("_key"))),
            key_hash == F.col("_key"),
            "left_semi",
        )

    def attach(
        self, batch: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left join with `salted_lookup_join`, or with a plain join if the batch is too small to have a hot key."""
        if self.rows < HOT_KEY_ROWS:
            return batch.join(lookup, list(keys), "left")
        return salted_lookup_join(batch, lookup, keys, "left")


def _find_hot_key_hashes(
    facts: DataFrame, keys: Sequence[str], hot_rows: int
) -> list[int]:
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_rows)
    sample_counts = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key"))
        .count()
    )
    hot_keys = sample_counts.where(F.col("count") >= hot_rows * fraction).orderBy(
        F.desc("count")
    )
    return [row.key for row in hot_keys.take(MAX_HOT_KEYS)]
