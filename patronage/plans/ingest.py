"""CSV ingestion and data quality jobs."""

import hashlib
from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import ORDER
from patronage.jobs import job
from patronage.operators import quality
from patronage.operators.joins import union_by_name
from patronage.operators.transactions import detect_changes, get_latest_records
from patronage.runtime import map_concurrently, create_local_dataframe, run_concurrently
from patronage.sources import csv_files
from patronage.sources.delivery import ParsedSource, check_file_columns, parse_source
from patronage.sources.inference import InferredTable, infer_tables
from patronage.sources.output import Output
from patronage.sources.schemas import SOURCE_COLUMNS
from patronage.sources.tables import LANDING_TABLE, read_shop, read_table
from patronage.sources.upsert_table import UpsertTable

# Sources whose timestamp columns are required by downstream stages.
_TIMESTAMPED_SOURCES = ("shop_orders", "order_reviews")
_COLUMN_REPORT_SCHEMA = """source_name string, header string, column_no int, column_name string, column_type string,
    loaded_rows bigint, quarantined_rows bigint, null_values bigint, total double"""


def _get_timestamp_columns(source: str) -> list[str]:
    column_types = SOURCE_COLUMNS[source] if source in _TIMESTAMPED_SOURCES else {}
    return [name for name, dtype in column_types.items() if dtype == "timestamp"]


def read_source(
    spark: SparkSession,
    source: str,
    data_dir: str | None = None,
    paths: Mapping[str, str] | None = None,
) -> ParsedSource:
    """Parse a source from its CSV files if ``paths`` are given, otherwise from the landing table in ``data_dir``."""
    if paths is None:
        return parse_source(read_table(spark, data_dir, LANDING_TABLE), source)
    return csv_files.parse_files(
        csv_files.read_lines(spark.read, paths[source]), source
    )


def write_source(output: Output, source: str, parsed: ParsedSource) -> ParsedSource:
    """Write a source's valid and quarantined records, and return a ``ParsedSource`` backed by the written tables."""
    with parsed.parsed_once():
        rows = output.write_table(source, parsed.rows.drop("record_id"))
        quarantine = output.subfolder("quarantine").write_table(
            source, parsed.quarantine
        )
    return parsed._replace(rows=rows, quarantine=quarantine)


@job
def ingest_csv_files(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into one typed table per source, and report loaded and quarantined row counts.

    ``paths`` maps each source to a file, directory or glob pattern.
    """
    output = Output(spark, output_dir)

    def ingest_source(source: str) -> DataFrame:
        return _ingest_counts(
            source,
            write_source(output, source, read_source(spark, source, paths=paths)),
        )

    counts = union_by_name(*map_concurrently(spark, ingest_source, paths))
    metric_cols = counts.drop("source_name").columns
    return (
        counts.groupBy("source_name")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
        .fillna(0)
    )


def _ingest_counts(source: str, parsed: ParsedSource) -> DataFrame:
    """Return one row of counters per file, loaded row and quarantined record, to be summed in the ingestion report."""
    null_count_expr = (
        " + ".join(f"int({name} IS NULL)" for name in _get_timestamp_columns(source))
        or "0"
    )
    return union_by_name(
        parsed.files.selectExpr("1 AS files", "int(NOT accepted) AS refused_files"),
        parsed.rows.selectExpr(
            "1 AS loaded_rows",
            "0 AS quarantined_rows",
            f"{null_count_expr} AS null_timestamps",
        ),
        parsed.quarantine.selectExpr("1 AS quarantined_rows"),
    ).withColumn("source_name", F.lit(source))


@job
def load_csv_files(
    spark: SparkSession, source: str, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load one source's CSV files into a typed table, quarantining malformed records."""
    return write_source(
        Output(spark, output_dir),
        source,
        read_source(spark, source, paths={source: path}),
    ).rows


@job
def inferred_csv_ingest(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Load CSV files using schema inference, and return a profile of each column.

    ``paths`` maps arbitrary source names to files, directories or glob patterns. A source's files that share a
    header are written to the table ``<source>-<header hash>``.
    """
    output = Output(spark, output_dir)

    def ingest_source(source: str) -> list[tuple]:
        records, _ = csv_files.assemble_records(
            csv_files.read_lines(spark.read, paths[source]), source
        )
        tables, quarantine = infer_tables(records, _get_timestamp_columns(source))
        output.subfolder("quarantine").write_table(source, quarantine)
        return [
            *chain.from_iterable(
                map_concurrently(
                    spark, partial(_write_inferred_table, output, source), tables
                )
            )
        ]

    return create_local_dataframe(
        spark,
        chain.from_iterable(map_concurrently(spark, ingest_source, paths)),
        _COLUMN_REPORT_SCHEMA,
    )


def _write_inferred_table(
    output: Output, source: str, table: InferredTable
) -> list[tuple]:
    """Write a table and return one report row per column, with statistics computed from the written data."""
    df = output.write_table(
        f"{source}-{hashlib.sha256(table.header.encode()).hexdigest()[:12]}", table.rows
    )
    dtypes = [dtype for _, dtype in df.dtypes]
    # Sum integers as decimals to avoid overflow.
    sum_templates = {
        "bigint": "double(sum(cast(c{} AS decimal(38))))",
        "double": "sum(c{})",
    }
    agg_exprs = [
        f"struct(count(c{i}), {sum_templates.get(dtype, 'NULL').format(i)})"
        for i, dtype in enumerate(dtypes)
    ]
    row_count, *stats = (
        df.toDF(*[f"c{i}" for i in range(len(dtypes))])
        .selectExpr("count(*)", *agg_exprs)
        .first()
    )
    return [
        (
            source,
            table.header,
            column_no,
            name,
            dtype,
            row_count,
            table.quarantined,
            row_count - non_nulls,
            total,
        )
        for column_no, (name, dtype, (non_nulls, total)) in enumerate(
            zip(table.names, dtypes, stats, strict=True), 1
        )
    ]


@job
def orders_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landing table's order records as typed rows; unparseable timestamps become null.

    The output is written under ``delivered`` to keep it separate from the existing ``shop_orders`` table.
    """
    output = Output(spark, output_dir).subfolder("delivered")
    return write_source(
        output, "shop_orders", read_source(spark, "shop_orders", data_dir)
    ).rows


@job
def required_columns_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the required columns missing from each input file; in strict mode, raise if any are missing."""
    return check_file_columns(read_table(spark, data_dir, LANDING_TABLE), strict)


@job
def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest incoming record for each order into a stored copy of the orders table.

    Only new and changed orders are written, so the upsert is idempotent. ``change_type``
    records how each order last changed.
    """
    output = Output(spark, output_dir)
    target = UpsertTable(spark, output.path("merged_orders"), [ORDER])

    def initialize_target() -> None:
        if not target.batches():
            target.upsert(
                read_table(spark, data_dir, "shop_orders").withColumn(
                    "change_type", F.lit("unchanged")
                ),
                0,
            )

    _, incoming = run_concurrently(
        spark, initialize_target, lambda: read_source(spark, "shop_orders", data_dir)
    )
    latest_orders = get_latest_records(incoming.rows, ORDER, "record_id")
    target.upsert(
        detect_changes(latest_orders, target.read(), ORDER), max(target.batches()) + 1
    )
    return target.read()


@job
def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the feature jobs would silently drop, skip or double-count."""
    return quality.run_quality_checks(*read_shop(spark, data_dir))
