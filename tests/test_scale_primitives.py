"""Tests for the primitives behind distributed ranking, quantiles and skewed joins."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage import runtime
from patronage.operators import joins, quantiles
from patronage.operators.ordering import with_running_totals
from patronage.sources import files
from tests.support import assert_rows_equal, get_query_plan, collect_rows


@pytest.fixture(scope="module")
def samples() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "long tail": rng.lognormal(0, 3, 60_000),
        "mostly tied": np.where(rng.random(40_001) < 0.8, 0.0, rng.normal(size=40_001)),
        "few values": rng.integers(-3, 4, 20_000).astype(float),
        "just bracketed": np.arange(5_000.0),
        "constant": np.full(7_000, 0.1),
        "ten": np.arange(1.0, 11.0),
        "one": np.array([-2.5]),
    }


def create_samples_df(spark, samples):
    groups = np.repeat(list(samples), [len(values) for values in samples.values()])
    values = np.concatenate(list(samples.values()))
    table = pa.table(
        {"name": [*groups, "ten", "all null"], "value": [*values, None, None]}
    )
    return spark.createDataFrame(table).repartition(5)


def test_quantiles_are_exact_across_distributions(scattered, samples):
    probabilities = {
        "low": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p80": 0.8,
        "p95": 0.95,
        "p999": 0.999,
        "high": 1.0,
    }
    actual_df = quantiles.exact_quantiles(
        create_samples_df(scattered, samples), "value", probabilities, ["name"]
    )
    assert_rows_equal(
        actual_df,
        [
            (name, *np.quantile(values, list(probabilities.values())))
            for name, values in samples.items()
        ],
    )


def test_sum_top_n_is_exact_without_full_sort(scattered, samples):
    runs = quantiles.build_value_runs(
        create_samples_df(scattered, samples), "value", [0.9], ["name"]
    )
    actual_df = runs.groupBy("name").agg(
        quantiles.sum_top_n(F.expr("greatest(1, n div 10)"))
    )
    top_decile_sums = {
        name: np.sort(values)[-max(1, len(values) // 10) :].sum()
        for name, values in samples.items()
    }
    assert_rows_equal(actual_df, top_decile_sums.items())
    assert runs.where("name = 'long tail'").count() < 0.01 * len(samples["long tail"])


def test_quantile_raises_for_rank_outside_sketched_brackets(spark):
    runs = quantiles.build_value_runs(spark.range(50_000), "id", [0.9])
    with pytest.raises(Exception, match="outside the sketched brackets"):
        runs.agg(quantiles.quantile(0.5)).collect()


@pytest.mark.parametrize("by", [[], ["shop"]])
def test_running_totals_match_pandas_cumsum(scattered, by):
    rng = np.random.default_rng(5)
    shops = rng.choice(["a", "a", "b", None], 3_000)
    scores = rng.choice([0, 0, 0, 1, 9], 3_000)
    pdf = pd.DataFrame({"key": range(3_000), "shop": shops, "score": scores})
    df = scattered.createDataFrame(pa.table(pdf))
    actual_df = with_running_totals(
        df, [F.desc("score"), "key"], {"sum": F.col("key")}, by
    )
    pdf = pdf.sort_values(["score", "key"], ascending=[False, True])
    grouped_keys = pdf.groupby(by or np.zeros(len(pdf)), dropna=False).key
    assert_rows_equal(
        actual_df,
        pdf.assign(
            sum=grouped_keys.cumsum(), total=grouped_keys.transform("sum")
        ).values.tolist(),
    )
    assert "SinglePartition" not in get_query_plan(actual_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(scattered, how):
    facts = scattered.range(30_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id END AS key"
    )
    lookup = scattered.range(20_000).selectExpr("int(id) AS key", "-id AS detail")
    joined_df = joins.salted_lookup_join(facts, lookup, ["key"], how, hot_rows=1_000)
    assert set(collect_rows(joined_df)) == set(
        collect_rows(facts.join(lookup, "key", how))
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == facts.join(lookup, "key", how).count() and max(
        partition_sizes
    ) < 0.25 * sum(partition_sizes)


def test_salted_join_distributes_duplicate_rows_across_partitions(scattered):
    duplicates = scattered.range(0, 32_000, numPartitions=32).selectExpr(
        "id div 99999 AS key"
    )
    joined_df = joins.salted_lookup_join(
        duplicates, scattered.range(9).toDF("key"), ["key"], hot_rows=1_000
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(
    ("batch_rows", "left"), [(3, 3), (joins.MAX_BROADCAST_HASHES + 1, 1000)]
)
def test_small_batch_prefilters_table_without_shuffle(scattered, batch_rows, left):
    batch_df = scattered.range(3).selectExpr("int(id) AS id")
    filtered_df = joins.BatchJoins(batch_rows).narrow(
        scattered.range(1000), batch_df, ["id"]
    )
    assert filtered_df.count() == left and "hashpartitioning" not in get_query_plan(
        filtered_df
    )


def test_broadcast_if_small_respects_row_limit(scattered):
    df = scattered.range(100)
    for limit, expect_broadcast in ((10, True), (9, False)):
        joined_df = df.join(
            joins.broadcast_if_small(scattered.range(10), max_rows=limit), "id"
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == 10


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.scratch_folder(configured_session).startswith("hdfs:///shared/")


def test_iterative_checkpoint_keeps_only_latest_successful_write(spark):
    checkpoint = runtime.IterativeCheckpoint()
    first_df = checkpoint.replace(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = checkpoint.replace(first_df.select((F.col("id") + 1).alias("id")))
    assert first_files and not any(
        files.glob_paths(spark, path) for path in first_files
    )
    with pytest.raises(Exception, match="lost"):
        checkpoint.replace(
            second_df.select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
        )
    assert_rows_equal(second_df, [(1,), (2,), (3,)])
