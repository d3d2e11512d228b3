"""Tests for CSV ingestion. All malformed records are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage import runtime
from patronage.operators.validation import MissingColumnsError
from patronage.plans import features, features_sql, ingest, ingest_sql
from patronage.sources import csv_files
from patronage.sources.delivery import typed
from patronage.sources.schemas import SOURCE_COLUMNS
from tests import shops
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    stop,
)

REVIEW_HEADER = ",".join(SOURCE_COLUMNS["order_reviews"])
EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "one\ntwo\r\nthree\r",
    "\n\n",
    '"',
    '""\n""',
    " padded ",
    "back\\slash\\",
    "\U0001f600 \x00 \ufeff",
    "# no comment",
    "\uffff alone",
    "quoted, \uffff too",
    'a,\n",\n,"\n',
    "null",
    f"first\n{REVIEW_HEADER}\nlast",
    "a line of a very long text\n" * 60,
]


def write_file(path: Path, records: list[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(record + line_end for record in records).encode())
    return str(path)


@pytest.mark.parametrize(
    ("line_end", "block_bytes"), [("\n", 2**20), ("\n", 257), ("\r\n", 400)]
)
def test_preserves_text_across_input_splits(scattered, tmp_path, line_end, block_bytes):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    rows = [
        ("r", "o", 5, text, text, None, shops.parse_utc("2018-11-04 00:30"))
        for text in EDGE_CASE_TEXTS
    ]
    rows += [("plain", "o", 1, None, None, None, None)] * 40
    path = write_file(
        tmp_path / "reviews.csv",
        ["\ufeff" + REVIEW_HEADER, *map(shops.csv_record, rows)],
        line_end,
    )
    assert_rows_equal(ingest.load_csv_files(scattered, "order_reviews", path), rows)


def test_quarantines_malformed_records_with_location_and_reason(spark, tmp_path):
    write_file(
        tmp_path / "in/a.csv",
        [REVIEW_HEADER, 'r,o,4,"two\nlines",,,', "r,o,4", "", "r,o,4,,,,,"],
    )
    write_file(
        tmp_path / "in/b.csv",
        [REVIEW_HEADER.replace("review_score", "stars"), "r,o,4,,,,"],
    )
    write_file(tmp_path / "in/c.csv", [REVIEW_HEADER])
    report = ingest.ingest_csv_files(
        spark, {"order_reviews": f"{tmp_path}/in/*.csv"}, tmp_path / "out"
    )
    assert_rows_equal(report, [("order_reviews", 3, 1, 1, 4, 2)])
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine/order_reviews.parquet")
    assert_rows_equal(
        quarantine.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        [
            ("a.csv", 3, "wrong_field_count", "r,o,4"),
            ("a.csv", 4, "wrong_field_count", ""),
            ("a.csv", 5, "wrong_field_count", "r,o,4,,,,,"),
            ("b.csv", 1, "refused_header", "r,o,4,,,,"),
        ],
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        ("string", {" NA": " NA", "nan": "nan"}, []),
        ("bigint", {"-07": -7, "+3": 3}, ["1.5", " 1", "1\n", "1 x", "9" * 20]),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "2e3": 2000.0},
            ["1,5", "1.5 ", "1d", "Infinity", "nan", "1e999"],
        ),
        (
            "timestamp",
            {
                text: shops.parse_utc(text)
                for text in (
                    "2016-02-29 23:59:59",
                    "0001-01-01 00:00:00",
                    "9999-12-31 23:59:59",
                )
            },
            [
                "2018-02-30 10:00:00",
                "2018-01-01",
                "2018-01-01T10:00:00",
                "2018-1-1 10:00:00",
                "2018-01-01 24:00:00",
            ],
        ),
    ],
)
def test_casts_invalid_values_to_null(spark, kind, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", "NA", "N/A", "NULL", "NaN"])
    raw_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert_rows_equal(
        raw_df.select("text", typed("text", kind).alias("value")), expected.items()
    )


def test_all_nine_sources_load_from_files(spark, tiny_dir, tmp_path):
    paths = shops.write_landing_csv_files(tiny_dir, tmp_path / "in")
    assert_matches_sql(
        ingest.ingest_csv_files(spark, paths, tmp_path / "out"),
        tiny_dir,
        ingest_sql.LOAD_REPORT,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/order_reviews.parquet"),
        tiny_dir,
        ingest_sql.LOADED_REVIEWS,
    )


def test_features_from_files_match_landing_table_features(spark, tiny_dir, tmp_path):
    actual = features.csv_to_customer_features(
        spark, paths=shops.write_landing_csv_files(tiny_dir, tmp_path)
    )
    assert_matches_sql(actual, tiny_dir, features_sql.FEATURES_FROM_CSV)


@pytest.mark.parametrize("block_bytes", [2**20, 3000])
def test_unbalanced_quote_does_not_affect_other_lines(
    scattered, tmp_path, monkeypatch, block_bytes
):
    scattered.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 300)
    valid_records = ["r,o,5,,,,"] * 1000
    write_file(
        tmp_path / "in/inside.csv",
        [
            REVIEW_HEADER,
            'r,o,4,a 5" screen,,,',
            *valid_records,
            'r,o,3,"two\nlines",,,',
        ],
    )
    write_file(
        tmp_path / "in/unclosed.csv",
        [
            REVIEW_HEADER,
            'r,o,2,"5 screen,,,',
            *valid_records,
            'r,o,1,"a, b",,,',
            *valid_records,
        ],
    )
    reviews = ingest.load_csv_files(
        scattered, "order_reviews", f"{tmp_path}/in", tmp_path / "out"
    )
    expected_counts = [('a 5" screen', 1), ("two\nlines", 1), ("a, b", 1), (None, 3000)]
    assert_rows_equal(reviews.groupBy("review_comment_title").count(), expected_counts)
    quarantine = scattered.read.parquet(
        f"{tmp_path}/out/quarantine/order_reviews.parquet"
    ).drop("file_name")
    assert_rows_equal(quarantine, [(1, "broken_quotes", 'r,o,2,"5 screen,,,')])


def test_parses_files_once_without_staging_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", stop)
    monkeypatch.setattr(runtime, "scratch_folder", stop)
    path = write_file(
        tmp_path / "reviews.csv", [REVIEW_HEADER, 'r,o,4,"two\nlines",,,', "short"]
    )
    assert (
        ingest.load_csv_files(spark, "order_reviews", path, tmp_path / "out").count()
        == 1
    )
    with ingest.read_source(
        spark, "order_reviews", paths={"order_reviews": path}
    ).parsed_once() as parsed:
        assert all(
            "InMemoryTableScan" in get_query_plan(df)
            for df in (parsed.rows, parsed.quarantine)
        )


def test_infers_types_for_files_without_declared_schema(spark, tmp_path):
    header = 'n,N,"a, b",,order_approved_at'
    records = [
        f"{null},{null},{null},{null},{null}"
        for null in ("", "NA", '"N/A"', "NULL", "NaN")
    ]
    write_file(
        tmp_path / "in/1.csv",
        [f"\ufeff{header}", *records, "007,1,2,,2018-01-01 10:00:00", "too,few"],
    )
    write_file(
        tmp_path / "in/2.csv", [header, f'"{2**63 - 1}",{2**63},"2\n",,2018-01-02']
    )
    write_file(tmp_path / "in/3.csv", ["alone"])
    report = ingest.inferred_csv_ingest(
        spark, {"shop_orders": f"{tmp_path}/in"}, tmp_path / "out"
    )
    assert_rows_equal(
        report.drop("source_name"),
        [
            (header, 1, "n", "bigint", 7, 1, 5, 2.0**63),
            (header, 2, "N", "double", 7, 1, 5, 2.0**63),
            (header, 3, "a, b", "string", 7, 1, 5, None),
            (header, 4, "", "string", 7, 1, 7, None),
            (header, 5, "order_approved_at", "timestamp", 7, 1, 6, None),
            ("alone", 1, "alone", "string", 0, 0, 0, None),
        ],
    )
    output_columns = sorted(
        spark.read.parquet(str(path)).columns
        for path in (tmp_path / "out").glob("shop_orders-*")
    )
    assert output_columns == [
        ["alone"],
        ["n", "N_2", "a, b", "_4", "order_approved_at"],
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine/shop_orders.parquet")
        .first()
        .record_text
        == "too,few"
    )


def test_inferred_columns_match_sql_for_all_sources(spark, tiny_dir, tmp_path):
    actual = ingest.inferred_csv_ingest(
        spark, shops.write_landing_csv_files(tiny_dir, tmp_path)
    )
    assert_matches_sql(actual, tiny_dir, ingest_sql.INFERRED_COLUMNS)


def test_rejects_unknown_source(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown source 'refunds'"):
        ingest.ingest_csv_files(spark, {"refunds": str(tmp_path)})


def test_strict_mode_reports_missing_columns_for_all_files(spark, small_dir, empty_dir):
    with pytest.raises(MissingColumnsError) as error:
        ingest.required_columns_check(spark, small_dir, strict=True)
    failed_checks = (
        ingest.required_columns_check(spark, small_dir)
        .where("NOT passed")
        .select("missing_columns")
    )
    assert {",".join(columns) for columns in error.value.missing.values()} == {
        missing for (missing,) in collect_rows(failed_checks)
    }
    assert ingest.required_columns_check(spark, empty_dir, strict=True).isEmpty()
