"""Tests for the jobs' persistent stores, including their contents after reruns and failures."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from patronage.operators import features as feature_operators
from patronage.plans import features, features_sql, ingest, ingest_sql, scores_sql
from patronage.plans.scores import score_snapshot
from patronage.plans.stages import StageRunner
from patronage.runtime import create_local_dataframe
from patronage.sources import files
from patronage.sources.output import Output
from patronage.sources.snapshots import SnapshotStore
from patronage.sources.upsert_table import UpsertTable
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    list_files_with_mtime,
    stop,
)

MONDAY = date(2019, 3, 11)
TUESDAY = date(2019, 3, 12)


def scores(spark, *rows):
    return create_local_dataframe(
        spark, rows, "customer_unique_id string, clv_ml_pred double"
    )


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    store.publish_dates(
        scores(spark, ("a", 1.0), ("b", None)).withColumn("score_date", F.lit(MONDAY))
    )
    store.publish_dates(
        scores(spark, ("a", 2.0), ("b", 3.0)).withColumn("score_date", F.lit(TUESDAY))
    )
    store.publish(scores(spark, ("a", 4.0)), TUESDAY)
    assert_rows_equal(
        store.inventory(), [(MONDAY, 2, 1, 1.0, False), (TUESDAY, 1, 1, 4.0, True)]
    )
    assert_rows_equal(store.read(), [("a", TUESDAY, 4.0)])
    assert store.read(MONDAY).count() == 2

    store.publish(scores(spark), TUESDAY)
    assert_rows_equal(store.inventory(), [(MONDAY, 2, 1, 1.0, True)])


def test_failed_overwrite_preserves_published_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    store.publish(scores(spark, ("a", 1.0)), MONDAY)
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "string(id)", "if(id < 8, 2D, raise_error('broken'))"
    )
    with pytest.raises(Exception, match="broken"):
        store.publish(failing_df.toDF("customer_unique_id", "clv_ml_pred"), MONDAY)
    assert_rows_equal(store.read(), [("a", MONDAY, 1.0)])


def test_write_json_replaces_file_atomically(spark, tmp_path):
    path = f"{tmp_path}/metadata.json"
    for version in (1, 2):
        files.write_json(spark, path, {"version": version})
    with pytest.raises(TypeError):
        files.write_json(spark, path, {MONDAY: "JSON has no such keys"})
    assert files.read_json(spark, path) == {"version": 2}


def test_score_snapshot_reads_all_rows_of_latest_snapshot(spark, odd_dir):
    assert_matches_sql(
        score_snapshot(spark, odd_dir), odd_dir, scores_sql.LATEST_SNAPSHOT
    )


def test_reading_missing_snapshot_raises(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read()
    store.publish(scores(spark, ("a", 1.0)), MONDAY)
    with pytest.raises(FileNotFoundError, match=str(TUESDAY)):
        store.read(TUESDAY)


def test_upsert_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["customer_unique_id"], max_change_sets=2)
    expected = {}
    for batch_id in range(6):
        changes = {
            "always": float(batch_id),
            f"new {batch_id}": 1.0,
            f"new {batch_id // 2}": None,
        }
        table.upsert(scores(spark, *changes.items()), batch_id)
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert table.batches() == set(range(6))
    assert len(list(tmp_path.glob("*_full_*"))) == 2


def test_uncommitted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["customer_unique_id"])
    table.upsert(scores(spark, ("a", 1.0)), 0)
    table.upsert(scores(spark, ("a", 2.0), ("b", 2.0)), 1)
    # Remove the _SUCCESS marker to simulate the second upsert failing just before it commits.
    next(tmp_path.glob("*_changes_1/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [("a", 1.0)])
    table.upsert(scores(spark, ("a", 3.0)), 1)
    assert_rows_equal(table.read(), [("a", 3.0)])


def test_orders_upsert_is_idempotent(spark, odd_dir, tmp_path):
    input_files = list_files_with_mtime(odd_dir)
    ingest.orders_upsert(spark, odd_dir, tmp_path)
    assert_matches_sql(
        ingest.orders_upsert(spark, odd_dir, tmp_path),
        odd_dir,
        ingest_sql.MERGED_ORDERS,
    )
    assert list_files_with_mtime(odd_dir) == input_files


def test_completed_stages_rerun_only_after_upstream_changes(spark, tmp_path):
    source = tmp_path / "input.txt"
    source.write_text("first delivery")

    def run_stages(parameter: int, failing_stage: str | None = None) -> list[str]:
        executed = []
        runner = StageRunner(
            Output(spark, tmp_path / "out"), "chain", [str(source)], parameter
        )
        for name in "abc":
            runner.run(
                name,
                (
                    stop
                    if name == failing_stage
                    else lambda name=name: executed.append(name)
                ),
            )
        return executed

    with pytest.raises(Stop):
        run_stages(1, failing_stage="b")
    assert run_stages(1) == ["b", "c"]
    assert run_stages(1) == []
    with pytest.raises(Stop):
        run_stages(2, failing_stage="a")
    assert run_stages(1) == ["a", "b", "c"]
    (tmp_path / "out/_stages/chain/b.json").write_text("")
    assert run_stages(1) == ["b", "c"]
    source.write_text("a corrected delivery")
    assert run_stages(1) == ["a", "b", "c"]


def test_feature_pipeline_resumes_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(feature_operators, "fill_review_scores", stop)
        features.csv_to_customer_features(spark, odd_dir, tmp_path)
    completed_files = list_files_with_mtime(tmp_path / "raw") | list_files_with_mtime(
        tmp_path / "line_items.parquet"
    )
    (tmp_path / "customer_features.parquet").mkdir()
    (tmp_path / "customer_features.parquet/part-0.parquet").write_text(
        "made up: half of a file"
    )

    resumed_df = features.csv_to_customer_features(spark, odd_dir, tmp_path)
    assert_matches_sql(resumed_df, odd_dir, features_sql.FEATURES_FROM_CSV)
    assert completed_files <= list_files_with_mtime(tmp_path)


def test_exported_csv_has_header_and_requested_sort_order(spark, tmp_path):
    rows = [(' a, "b" ', 0.1 + 0.2), ("c", None), ("d", 7.0)]
    assert_rows_equal(
        Output(spark, tmp_path).write_csv(
            "summary", scores(spark, *rows), F.desc("clv_ml_pred")
        ),
        rows,
    )
    (csv_file,) = tmp_path.glob("summary.csv/*.csv")
    assert csv_file.read_text().splitlines()[:2] == [
        "customer_unique_id,clv_ml_pred",
        "d,7.0",
    ]
