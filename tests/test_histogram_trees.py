from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from patronage import Boosting, Settings
from patronage.models import binned_rows, boosting
from patronage.plans import value_model
from patronage.runtime import get_checkpoint_dir
from patronage.sources import files
from tests.support import stop

NUM_CUSTOMERS = 12_000
FEATURES = ("a", "often_zero", "often_missing", "few_values", "constant")


@pytest.fixture(scope="module")
def people(spark):
    """Return synthetic customers, with more rows than the sample used to compute bin thresholds."""
    rng = np.random.default_rng(0)
    a, b, c = rng.normal(size=(3, NUM_CUSTOMERS))
    discrete = rng.integers(-2, 3, NUM_CUSTOMERS)
    spend = (
        30 * (a > 0)
        + 20 * (b > 0.5)
        + 15 * (c < -0.5)
        + 5 * discrete
        + rng.normal(0, 1, NUM_CUSTOMERS)
    )
    columns = (
        a,
        b * (b > 0),
        pa.array(c, mask=c < -0.5),
        discrete,
        np.ones(NUM_CUSTOMERS),
    )
    features = dict(zip(FEATURES, columns, strict=True))
    return spark.createDataFrame(
        pa.table(
            {
                "customer_unique_id": np.arange(NUM_CUSTOMERS),
                **features,
                "future_spend": spend,
            }
        )
    )


def assert_histogram_model_matches_mllib(customers, params, features, monkeypatch):
    train_df = boosting.prepare_training_data(customers, params, features)
    get_cached_rdds = customers.sparkSession.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with monkeypatch.context() as patch:
        patch.setattr(GBTRegressor, "fit", stop)
        actual = boosting.fit(train_df, params)
    assert set(get_cached_rdds()) <= cached_before

    monkeypatch.setattr(boosting, "FEW_PARTITIONS", NUM_CUSTOMERS)
    expected = boosting.fit(train_df, params)
    assert (actual.treeWeights, actual.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    actual_preds, expected_preds = (
        np.array(model.transform(train_df).select("predicted_spend").collect())
        for model in (actual, expected)
    )
    assert actual_preds == pytest.approx(expected_preds, abs=1e-9)


def test_histogram_training_matches_mllib_with_many_partitions(people, monkeypatch):
    limits = {
        "BLOCKS_PER_TASK": 2,
        "MAX_MERGED_HISTOGRAMS": 2,
        "REFRESH_TREES": 2,
        "RESTART_TREES": 6,
    }
    for name, value in limits.items():
        monkeypatch.setattr(binned_rows, name, value)
    params = Boosting(
        trees=10, depth=3, learning_rate=0.2, bins=32, partition_rows=2_000
    )
    assert_histogram_model_matches_mllib(people, params, FEATURES, monkeypatch)


def test_per_tree_cost_is_bounded_and_checkpoints_are_cleaned_up(spark, monkeypatch):
    steps_applied = spark.sparkContext.accumulator(0)
    compute_residuals = binned_rows._unexplained

    def residuals_spy(steps, bins, residuals):
        steps_applied.add(len(steps))
        return compute_residuals(steps, bins, residuals)

    def list_checkpoints():
        return set(files.glob_paths(spark, f"{get_checkpoint_dir(spark)}/rdd-*"))

    for name, value in {
        "REFRESH_TREES": 2,
        "RESTART_TREES": 4,
        "_unexplained": residuals_spy,
    }.items():
        monkeypatch.setattr(binned_rows, name, value)
    df = spark.range(30, numPartitions=3).selectExpr("double(id % 2) a", "100D spend")
    checkpoints_before = list_checkpoints()
    with closing(
        binned_rows.BinnedRows(
            df, F.array("a"), "spend", ["true"] * 25, [np.array([0.5])]
        )
    ) as binned:
        steps_per_tree = []
        for _ in range(24):
            steps_applied.value = 0
            binned.add_tree(([(0, 0, 0)], np.array([0.0, 1.0, 2.0])))
            ((histogram,),) = binned.histograms([], [0])
            steps_per_tree.append(steps_applied.value)
        assert histogram.tolist() == [
            [15, 15 * 76, 15 * 76**2],
            [15, 15 * 52, 15 * 52**2],
        ]
        assert steps_per_tree == steps_per_tree[:4] * 6
        assert len(list_checkpoints() - checkpoints_before) == 1
    assert list_checkpoints() <= checkpoints_before


@pytest.mark.parametrize("label", ["NULL", "double('inf')"])
def test_fit_rejects_null_or_infinite_labels(spark, label):
    customers = spark.range(30).selectExpr(
        "id AS customer_unique_id", "id AS a", f"if(id = 7, {label}, 1D) future_spend"
    )
    params = Boosting(trees=1, partition_rows=10)
    with pytest.raises(Exception, match="must be finite"):
        boosting.fit(boosting.prepare_training_data(customers, params, ["a"]), params)


def test_histogram_models_are_trained_saved_and_reloaded_per_feature_set(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(GBTRegressor, "fit", stop)
    settings = Settings(boosting=Boosting(trees=2, partition_rows=10))
    predictions = value_model.clv_chosen_feature_training(
        spark, odd_dir, tmp_path, settings
    ).toPandas()
    assert set(predictions.feature_set) == set(settings.feature_sets)
    for _, group in predictions.groupby("feature_set"):
        assert (
            np.isfinite(group.predicted_spend).all()
            and group.predicted_spend.nunique() > 1
        )
        assert group.mae.values == pytest.approx(
            (group.future_spend - group.predicted_spend).abs().mean()
        )
