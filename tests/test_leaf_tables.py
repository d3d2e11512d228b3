from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressionModel

from patronage import Boosting
from patronage.models import boosting, leaf_tables
from patronage.operators.validation import MissingColumnsError
from patronage.sources.model_store import ModelStore
from tests.support import assert_scalable_plan, to_pandas_by_customer, stop

NUM_CUSTOMERS = 2_000
FEATURES = ("a", "often_missing", "few_values", "constant")
CUTOFF = date(2018, 2, 28)


@pytest.fixture(scope="module")
def people(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, NUM_CUSTOMERS))
    discrete = rng.integers(-2, 3, NUM_CUSTOMERS)
    spend = 30 * a + 15 * (b < -0.5) + 5 * discrete + rng.normal(0, 1, NUM_CUSTOMERS)
    features = dict(
        zip(
            FEATURES,
            (a, pa.array(b, mask=b < -0.5), discrete, np.ones(NUM_CUSTOMERS)),
            strict=True,
        )
    )
    return spark.createDataFrame(
        pa.table(
            {
                "customer_unique_id": np.arange(NUM_CUSTOMERS),
                **features,
                "future_spend": spend,
            }
        )
    )


@pytest.fixture(scope="module")
def long_model(people):
    return boosting.train(
        people, CUTOFF, Boosting(trees=50, depth=1, learning_rate=0.5), FEATURES
    )


def assert_leaf_predictions_match_mllib(model, people, monkeypatch):
    """Assert that leaf-table predictions match MLlib, including for infinite values and exact split thresholds."""
    people = people.selectExpr(
        "* EXCEPT (a, few_values)",
        "if(customer_unique_id < 10, a * double('inf'), a) AS a",
        "few_values + customer_unique_id % 2 / 2 AS few_values",
    )
    with monkeypatch.context() as patch:
        patch.setattr(GBTRegressionModel, "transform", stop)
        actual_df = model.predict(people)
    assert_scalable_plan(actual_df)
    monkeypatch.setattr(leaf_tables, "MIN_TREES", 1_000)
    expected_df = model.predict(people)
    assert actual_df.dtypes == expected_df.dtypes
    assert to_pandas_by_customer(actual_df).predicted_spend.values == pytest.approx(
        to_pandas_by_customer(expected_df).predicted_spend, abs=1e-10
    )


def test_reloaded_large_ensemble_predicts_from_leaf_tables(
    spark, people, long_model, tmp_path, monkeypatch
):
    store = ModelStore(spark, tmp_path)
    store.save(long_model)
    assert_leaf_predictions_match_mllib(store.load(), people, monkeypatch)


@pytest.mark.parametrize("depth", [0, 4, 6])
def test_leaf_tables_support_trees_with_1_to_64_leaves(people, depth, monkeypatch):
    monkeypatch.setattr(leaf_tables, "MIN_TREES", 1)
    model = boosting.train(people, CUTOFF, Boosting(trees=3, depth=depth), FEATURES)
    assert_leaf_predictions_match_mllib(model, people, monkeypatch)


def test_predictions_are_independent_of_other_rows(people, long_model):
    all_preds = to_pandas_by_customer(
        long_model.predict(people.coalesce(1))
    ).predicted_spend
    subset_preds = to_pandas_by_customer(
        long_model.predict(people.where("customer_unique_id % 97 = 0").repartition(9))
    ).predicted_spend
    assert subset_preds.equals(all_preds[subset_preds.index])
    assert long_model.predict(people.limit(0)).isEmpty()


def test_predict_rejects_missing_columns_and_nan_features(people, long_model):
    with pytest.raises(MissingColumnsError, match="a, constant"):
        long_model.predict(people.drop("a", "constant"))
    with pytest.raises(Exception, match="must not be NaN"):
        long_model.predict(
            people.selectExpr("* EXCEPT (a)", "double('nan') AS a")
        ).collect()
