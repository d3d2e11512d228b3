from dataclasses import replace
from datetime import date
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from patronage import Boosting, Offer, SearchGrid, Settings
from patronage.columns import FEATURES
from patronage.models import attribution, boosting, kmeans
from patronage.operators.validation import MissingColumnsError
from patronage.plans import (
    baseline,
    dashboard,
    experiments,
    scoring,
    training_data,
    training_data_sql,
    value_model,
)
from patronage.plans.weekly import weekly_customer_value_run
from patronage.sources.model_store import ModelStore
from patronage.sources.snapshots import SnapshotStore
from tests import shops
from tests.support import (
    Stop,
    assert_rows_equal,
    to_pandas_by_customer,
    list_files_with_mtime,
    get_query_plan,
    collect_rows,
    run_sql,
    stop,
)

RUN_DATE = date(2019, 3, 16)
FAST_SETTINGS = Settings(run_date=RUN_DATE, boosting=Boosting(trees=3))
SYNTHETIC_FEATURES = ("a", "b", "c", "unused")


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic customers whose spend is a noisy step function of three features, one of them often null."""
    rng = np.random.default_rng(0)
    a, b, c = rng.random((3, 4_000))
    spend = (
        100 * (a > 0.5) * (b > 0.3)
        + 20 * (a > 0.8)
        + 50 * (c < 0.2)
        + rng.normal(0, 1, 4_000)
    )
    features = {
        "a": a,
        "b": b,
        "c": pa.array(c, mask=c < 0.2),
        "unused": np.ones(4_000),
    }
    return spark.createDataFrame(
        pa.table(
            {"customer_unique_id": np.arange(4_000), **features, "future_spend": spend}
        )
    )


@pytest.fixture(scope="module")
def model(planted):
    train_df = planted.where("customer_unique_id >= 1000")
    return boosting.train(
        train_df,
        date(2018, 5, 31),
        Boosting(trees=8, learning_rate=0.5),
        SYNTHETIC_FEATURES,
    )


@pytest.fixture(scope="module")
def models_dir(spark, odd_dir, tmp_path_factory):
    """Return a directory with two models trained on the `odd_dir` dataset without target leakage."""
    output_dir = tmp_path_factory.mktemp("models")
    value_model.clv_leak_free_training(
        spark,
        odd_dir,
        output_dir,
        [date(2017, 11, 28), date(2018, 2, 28)],
        FAST_SETTINGS,
    )
    return output_dir


@pytest.fixture
def untouched_models(models_dir, monkeypatch):
    """Yield the models directory, failing the test if it trains a model or modifies the stored ones."""
    files_before = list_files_with_mtime(models_dir)
    monkeypatch.setattr(boosting, "fit", stop)
    yield models_dir
    assert list_files_with_mtime(models_dir) == files_before


def test_default_hyperparameters_use_full_model_and_are_in_search_grid():
    params = Settings().boosting
    grid = Settings().search
    assert params.trees == 600 in grid.trees and params.depth in grid.depths
    assert params.learning_rate in grid.learning_rates


def test_multi_partition_training_is_independent_of_parallelism(planted, monkeypatch):
    def fit_and_predict(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        customers_df = planted.repartition(cores)
        gbt_model = boosting.train(
            customers_df,
            RUN_DATE,
            Boosting(trees=2, partition_rows=1000),
            SYNTHETIC_FEATURES,
        )
        points_df = customers_df.withColumnsRenamed({"a": "z_a", "b": "z_b"})
        (segmentation,) = kmeans.fit_segmentations(
            points_df, [5], seed=42, partition_rows=1000
        )
        return (
            to_pandas_by_customer(
                gbt_model.predict(customers_df)
            ).predicted_spend.tolist()
            + segmentation.sizes
        )

    assert fit_and_predict(cores=2) == pytest.approx(fit_and_predict(cores=7), rel=1e-9)


def test_model_generalizes_to_holdout_customers(planted, model):
    holdout = to_pandas_by_customer(
        model.score(planted.where("customer_unique_id < 1000"), margin_rate=0.35)
    )
    assert (
        holdout.predicted_spend - holdout.future_spend
    ).abs().mean() < 0.1 * holdout.future_spend.std()
    assert holdout.clv_ml_pred.equals(0.35 * holdout.predicted_spend)


def test_boosting_step_reduces_residual_by_learning_rate(spark):
    customers_df = spark.range(400).selectExpr(
        "id AS customer_unique_id", "id % 2 AS a", "id div 200 AS b"
    )
    labeled_df = customers_df.selectExpr(
        "*", "double(1000 * a + 10 * b) AS future_spend"
    )
    params = Boosting(
        trees=2, depth=1, learning_rate=0.03, row_fraction=1, column_fraction=1
    )
    predictions = to_pandas_by_customer(
        boosting.train(labeled_df, RUN_DATE, params, ["a", "b"]).predict(labeled_df)
    )
    assert (
        predictions.future_spend - predictions.predicted_spend
    ).abs().values == pytest.approx(5 * 0.97)


def test_model_store_round_trips_latest_model(spark, planted, model, tmp_path):
    store = ModelStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.load()
    store.save(model, {"mae": 1.5})
    store.save(
        replace(model, cutoff=date(2018, 2, 28), features=SYNTHETIC_FEATURES[::-1])
    )
    loaded = store.load()
    assert (loaded.cutoff, loaded.features, loaded.boosting) == (
        model.cutoff,
        SYNTHETIC_FEATURES,
        model.boosting,
    )
    assert store.catalog()[-1]["metrics"] == {"mae": 1.5}
    assert to_pandas_by_customer(loaded.predict(planted)).equals(
        to_pandas_by_customer(model.predict(planted))
    )
    with pytest.raises(MissingColumnsError, match="a, c"):
        loaded.predict(planted.drop("a", "c"))


def test_shap_values_match_brute_force_shapley_values(spark, planted, model):
    nodes = attribution.load_tree_nodes(spark, model)
    weights = model.trees.treeWeights

    def tree_expectation(node, values, coalition):
        if node.leftChild < 0:
            return node.prediction
        children = [
            nodes[node.treeID, child] for child in (node.leftChild, node.rightChild)
        ]
        if (feature := node.split.featureIndex) in coalition:
            return tree_expectation(
                children[
                    int(values[feature] > node.split.leftCategoriesOrThreshold[0])
                ],
                values,
                coalition,
            )
        return sum(
            child.rawCount / node.rawCount * tree_expectation(child, values, coalition)
            for child in children
        )

    def evaluate_coalition(values, coalition):
        return sum(
            weight * tree_expectation(nodes[tree_id, 0], values, coalition)
            for tree_id, weight in enumerate(weights)
        )

    customers_df = planted.where("customer_unique_id < 12")
    attributions = to_pandas_by_customer(
        attribution.explain_predictions(model, customers_df)
    )
    for customer_id, row in (
        to_pandas_by_customer(customers_df)[list(SYNTHETIC_FEATURES)]
        .fillna(boosting.MISSING_SENTINEL)
        .iterrows()
    ):
        shapley = np.zeros(4)
        for permutation in permutations(range(4)):
            shapley[list(permutation)] += (
                np.diff(
                    [
                        evaluate_coalition(row.values, permutation[:size])
                        for size in range(5)
                    ]
                )
                / 24
            )
        assert attributions.filter(like="shap_").loc[
            customer_id
        ].values == pytest.approx(shapley, abs=1e-9)


def test_base_value_and_shap_values_sum_to_prediction(spark, odd_dir, untouched_models):
    attributions = to_pandas_by_customer(
        scoring.clv_feature_attribution(spark, odd_dir, untouched_models)
    )
    totals = attributions.base_value + attributions[
        [f"shap_{name}" for name in FEATURES]
    ].sum(axis=1)
    assert totals.values == pytest.approx(attributions.predicted_spend.values)


def test_training_saves_best_model_with_metrics_and_scores(spark, odd_dir, tmp_path):
    metrics = (
        value_model.clv_model_training(spark, odd_dir, tmp_path, FAST_SETTINGS)
        .toPandas()
        .set_index("ref_date")
    )
    (best_cutoff,) = metrics.index[metrics.selected]
    assert (
        set(metrics.index) == set(FAST_SETTINGS.cutoffs)
        and best_cutoff == metrics.spearman.idxmax()
    )
    assert (metrics.mae < metrics.baseline_mae).all()
    (metadata,) = ModelStore(spark, tmp_path).catalog()
    assert (metadata["cutoff"], metadata["features"]) == (
        str(best_cutoff),
        list(FEATURES),
    )
    assert metadata["metrics"]["evaluation"] == "in_sample"

    predicted = (
        to_pandas_by_customer(
            spark.read.parquet(f"{tmp_path}/customer_values.parquet")
        ).clv_ml_pred
        / 0.35
    )
    labels = to_pandas_by_customer(
        run_sql(
            odd_dir,
            training_data_sql.build_labels_query(f"VALUES (DATE '{best_cutoff}')"),
        )
    )
    spend = labels.future_spend[predicted.index]
    maes = [
        (spend - prediction).abs().mean() for prediction in (spend.mean(), predicted)
    ]
    assert metrics.loc[best_cutoff].tolist()[:4] == pytest.approx(
        [len(spend), *maes, spend.rank().corr(predicted.rank())]
    )

    evaluation = (
        value_model.clv_model_evaluation(spark, odd_dir, tmp_path, FAST_SETTINGS)
        .toPandas()
        .set_index("ref_date")
    )
    assert len(evaluation) == 3 and evaluation.mae[best_cutoff] == pytest.approx(
        metrics.mae[best_cutoff]
    )


def test_training_exceeds_minimum_spearman_correlation(spark, tiny_dir):
    metrics_df = value_model.clv_model_training(
        spark, tiny_dir, settings=Settings(boosting=Boosting(trees=20))
    )
    assert metrics_df.toPandas().spearman.min() > 0.5


def test_scoring_and_rescoring_use_latest_model_without_retraining(
    spark, odd_dir, untouched_models, tmp_path
):
    scored = to_pandas_by_customer(
        scoring.score_customers(spark, odd_dir, tmp_path, models_dir=untouched_models)
    )
    assert set(zip(scored.score_date, scored.model_ref, strict=True)) == {
        (Settings().score_date, date(2018, 2, 28))
    }
    assert len(scored) == len(run_sql(odd_dir, training_data_sql.TRAINING_SET))
    assert np.isfinite(scored.predicted_spend).all()
    assert to_pandas_by_customer(
        SnapshotStore(spark, tmp_path).read()
    ).clv_ml_pred.equals(0.35 * scored.predicted_spend)

    rescored = to_pandas_by_customer(
        scoring.clv_rescore_subset(spark, odd_dir, untouched_models)
    )
    top_tier_ids = to_pandas_by_customer(
        run_sql(odd_dir, "FROM campaign_members WHERE clv_tier = 'Top 5%'")
    ).index
    assert rescored.predicted_spend.equals(
        scored.predicted_spend[scored.index.isin(top_tier_ids)]
    )
    assert (
        value_model.clv_model_evaluation(spark, odd_dir, untouched_models).count() == 3
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_customers,
        scoring.clv_rescore_subset,
        scoring.clv_feature_attribution,
        value_model.clv_model_evaluation,
    ],
)
def test_inference_job_raises_when_model_is_missing(spark, odd_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no model"):
        job(spark, odd_dir, tmp_path)
    assert not list_files_with_mtime(tmp_path)


def test_backfill_uses_latest_model_available_as_of_each_date(
    spark, odd_dir, untouched_models, tmp_path
):
    def backfill(*dates):
        return scoring.clv_score_backfill(
            spark, tmp_path, tmp_path, dates, models_dir=untouched_models
        )

    no_model_date = date(2018, 5, 26)
    old_model_date = date(2018, 8, 26)
    new_model_date = date(2018, 8, 27)
    history_df = training_data.customer_feature_history(
        spark, odd_dir, tmp_path, [no_model_date, old_model_date, new_model_date]
    )
    with pytest.raises(FileNotFoundError, match=str(no_model_date)):
        backfill(old_model_date, no_model_date)
    assert not (tmp_path / "score_snapshots.parquet").exists()

    backfilled_df = backfill(old_model_date, new_model_date)
    store = ModelStore(spark, untouched_models)
    for score_date, cutoff in zip(
        (old_model_date, new_model_date), store.cutoffs(), strict=True
    ):
        actual = to_pandas_by_customer(
            backfilled_df.where(backfilled_df.score_date == score_date)
        )
        expected = to_pandas_by_customer(
            store.load(cutoff).predict(
                history_df.where(history_df.ref_date == score_date)
            )
        )
        assert set(actual.model_ref) == {cutoff} and actual.clv_ml_pred.equals(
            0.35 * expected.predicted_spend
        )
    backfill(old_model_date)
    published_df = SnapshotStore(spark, tmp_path).read_all()
    assert_rows_equal(
        published_df, collect_rows(backfilled_df.select(*published_df.columns))
    )


def test_training_saves_one_model_per_feature_set(spark, odd_dir, empty_dir, tmp_path):
    settings = replace(
        FAST_SETTINGS,
        feature_sets={"one": ("frequency",), "two": ("monetary", "recency")},
    )
    result = value_model.clv_chosen_feature_training(
        spark, odd_dir, tmp_path, settings
    ).toPandas()
    holdout = run_sql(
        odd_dir,
        f"FROM ({training_data_sql.POINT_IN_TIME_TRAINING_SET}) WHERE ref_date = '2018-08-31'",
    )
    for name, feature_cols in settings.feature_sets.items():
        rows = result[result.feature_set == name].merge(
            holdout.drop_columns("future_spend").to_pandas()
        )
        assert (
            len(rows) == len(holdout)
            and rows.groupby(list(feature_cols)).predicted_spend.nunique().max() == 1
        )
        assert rows.mae.values == pytest.approx(
            (rows.future_spend - rows.predicted_spend).abs().mean()
        )
        assert rows.spearman.values == pytest.approx(
            rows.future_spend.rank().corr(rows.predicted_spend.rank())
        )
        (metadata,) = ModelStore(spark, tmp_path / "feature_sets" / name).catalog()
        assert (metadata["cutoff"], metadata["features"]) == (
            "2018-02-28",
            list(feature_cols),
        )
    assert value_model.clv_chosen_feature_training(spark, empty_dir).isEmpty()
    invalid_settings = Settings(
        feature_sets={"a": ("age", "recency"), "b": ("future_spend",)}
    )
    with pytest.raises(MissingColumnsError, match="age, future_spend"):
        value_model.clv_chosen_feature_training(
            spark, empty_dir, settings=invalid_settings
        )


def test_model_ranks_out_of_time_holdout_better_than_chance(spark, small_dir, tmp_path):
    metrics = value_model.clv_holdout_evaluation(
        spark, small_dir, tmp_path, Settings(boosting=Boosting(trees=20))
    )
    metrics = metrics.toPandas().set_index("sample_name")
    train = metrics.loc["train"]
    holdout = metrics.loc["holdout"]
    assert (train.ref_date, holdout.ref_date) == (date(2018, 2, 28), date(2018, 8, 31))
    assert train.mae < train.baseline_mae and holdout.spearman > 0.15
    predictions = to_pandas_by_customer(
        spark.read.parquet(f"{tmp_path}/holdout_predictions.parquet")
    )
    assert holdout.spearman == pytest.approx(
        predictions.future_spend.rank().corr(predictions.predicted_spend.rank())
    )
    assert holdout.baseline_mae == pytest.approx(
        (predictions.future_spend - train.mean_spend).abs().mean()
    )


def test_holdout_metrics_are_null_without_training_rows(spark, worked_dir):
    metrics_df = value_model.clv_holdout_evaluation(
        spark, worked_dir, settings=Settings(reference_date=date(2018, 2, 28))
    )
    assert_rows_equal(
        metrics_df,
        [
            ("train", date(2017, 8, 28), 0, None, None, None, None),
            ("holdout", date(2018, 2, 28), 2, 16.5, None, None, None),
        ],
    )


def test_hyperparameter_search_reports_all_trials_and_selects_lowest_mae(
    spark, odd_dir, tmp_path
):
    settings = replace(
        FAST_SETTINGS,
        splits=2,
        search=SearchGrid(depths=(1, 4), learning_rates=(0.03,), trees=(1, 3)),
    )
    trials = value_model.clv_hyperparameter_search(
        spark, odd_dir, tmp_path, settings
    ).toPandas()
    assert len(trials) == 8 and trials.selected.sum() == 2
    assert trials[trials.selected].mae.mean() == pytest.approx(
        trials.groupby(["depth", "trees"]).mae.mean().min()
    )
    metrics_df = value_model.clv_holdout_evaluation(
        spark, odd_dir, settings=FAST_SETTINGS
    )
    holdout = metrics_df.where("sample_name = 'holdout'").first()
    matching_trial = trials[
        (trials.depth == 4)
        & (trials.trees == 3)
        & (trials.validation_date == holdout.ref_date)
    ]
    assert matching_trial.mae.item() == pytest.approx(holdout.mae)


def test_weekly_run_resumes_with_same_output_and_preserves_older_snapshots(
    spark, odd_dir, tmp_path, monkeypatch
):
    last_week_settings = replace(FAST_SETTINGS, run_date=date(2019, 3, 9))
    last_week_result = to_pandas_by_customer(
        weekly_customer_value_run(spark, odd_dir, tmp_path, last_week_settings)
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(kmeans, "fit_segmentations", stop)
        weekly_customer_value_run(spark, odd_dir, tmp_path, FAST_SETTINGS)
    monkeypatch.setattr(boosting, "train", stop)
    result = to_pandas_by_customer(
        weekly_customer_value_run(spark, odd_dir, tmp_path, FAST_SETTINGS)
    )

    assert result.drop(columns="score_date").equals(
        last_week_result.drop(columns="score_date")
    )
    assert (
        set(result.score_date) == {RUN_DATE}
        and SnapshotStore(spark, tmp_path).inventory().count() == 2
    )
    tier_masks = [
        result.clv_ml_pred >= result.clv_ml_pred.quantile(q) for q in (0.95, 0.8, 0.5)
    ]
    assert (
        result.clv_tier
        == np.select(tier_masks, ["Top 5%", "Top 20%", "Mid 50%"], "Bottom 50%")
    ).all()
    means = (
        to_pandas_by_customer(spark.read.parquet(f"{tmp_path}/kmeans_segments.parquet"))
        .groupby("segment_kmeans")
        .mean()
    )
    assert list(means.index) == [0, 1, 2]
    assert (
        means.avg_review_score.idxmin() == 1 and means.monetary[0] < means.monetary[2]
    )
    for column in ("segment_strategy", "assign", "policy_code", "expected_cost"):
        assert result[column].isna().equals(result.segment_kmeans.isna())
    assert {path.name for path in tmp_path.glob("*.csv")} == {
        "segment_profiles.csv",
        "segment_tier_matrix.csv",
    }

    # The marketing jobs use the weekly run's output directory as their input directory.
    assert to_pandas_by_customer(experiments.experiment_allocation(spark, tmp_path))[
        "assign"
    ].equals(result["assign"].dropna())
    assert (
        experiments.allocation_counts(spark, tmp_path).toPandas().members.sum()
        == result["assign"].count()
    )
    dashboard_cols = ["monetary", "clv_ml_pred"]
    assert to_pandas_by_customer(dashboard.dashboard_customer_view(spark, tmp_path))[
        dashboard_cols
    ].equals(result[dashboard_cols])
    rescored = to_pandas_by_customer(
        scoring.clv_rescore_subset(spark, tmp_path)
    ).predicted_spend
    assert len(rescored) and result.clv_ml_pred[rescored.index].equals(0.35 * rescored)
    lookup_df = dashboard.customer_lookup(spark, tmp_path, [result.index[-1]])
    assert to_pandas_by_customer(lookup_df)[dashboard_cols].equals(
        result[dashboard_cols][-1:]
    )
    assert (
        get_query_plan(lookup_df).count(
            f"EqualTo(customer_unique_id,{result.index[-1]})"
        )
        == 3
    )


def test_weekly_run_on_current_date_requires_earlier_training_cutoff(
    spark, tiny_dir, tmp_path
):
    settings = replace(
        FAST_SETTINGS,
        reference_date=RUN_DATE,
        strategies={1: "apology"},
        offers={"Top 5%": Offer("GIFT", 9)},
    )
    with pytest.raises(ValueError, match="set an earlier training_cutoff"):
        weekly_customer_value_run(spark, tiny_dir, tmp_path, settings)
    assert not list_files_with_mtime(tmp_path)

    cutoff = date(2018, 8, 31)
    result = to_pandas_by_customer(
        weekly_customer_value_run(
            spark, tiny_dir, tmp_path, replace(settings, training_cutoff=cutoff)
        )
    )
    assert (
        ModelStore(spark, tmp_path).cutoffs() == [cutoff]
        and (result.clv_tier == "Top 5%").mean() < 0.25
    )
    assert (
        to_pandas_by_customer(
            spark.read.parquet(f"{tmp_path}/customer_features.parquet")
        ).recency.min()
        >= 0
    )
    assert set(result.segment_strategy.dropna()) == {"apology"} and set(
        result.expected_cost.dropna()
    ) == {9, 0.2}


def test_baseline_comparison_uses_same_holdout_for_both_models(spark, odd_dir):
    comparison = (
        baseline.clv_baseline_comparison(spark, odd_dir, FAST_SETTINGS)
        .toPandas()
        .set_index("model")
    )
    predicted = (
        to_pandas_by_customer(
            baseline.probabilistic_clv_baseline(spark, odd_dir)
        ).clv_baseline
        / 0.35
    )
    spend = to_pandas_by_customer(
        run_sql(odd_dir, training_data_sql.SPEND_LABELS)
    ).future_spend[predicted.index]
    assert comparison.people.to_dict() == {
        "boosted_trees": len(spend),
        "bgnbd_gamma_gamma": len(spend),
    }
    assert comparison.mae["bgnbd_gamma_gamma"] == pytest.approx(
        (spend - predicted).abs().mean()
    )


def test_weekly_run_validates_required_columns_before_writing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(shops.TABLE_COLUMNS, "order_reviews", {"order_id": "string"})
    with pytest.raises(MissingColumnsError, match="order_reviews lacks review_score"):
        weekly_customer_value_run(
            spark, shops.write_shop(tmp_path / "in", {}), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()
