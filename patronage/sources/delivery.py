"""Validate a delivery of CSV records and cast its fields to their declared types.

A delivery has one row per record: ``source_name``, ``file_name``, ``record_no`` (0 for the
header), ``record_text``, and a ``record_id`` that sorts in arrival order. It is read from a
landing table, or from files via `patronage.sources.csv_files`.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import ntz_to_utc_timestamp
from patronage.operators.joins import broadcast_if_small
from patronage.operators.validation import REQUIRED_COLUMNS, MissingColumnsError
from patronage.sources.csv_syntax import (
    BYTE_ORDER_MARK,
    is_well_formed_record,
    split_fields,
    unquoted,
)
from patronage.sources.schemas import SOURCE_COLUMNS

# Strings treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Patterns a field must match to be cast to each type. Spark's built-in casts are more permissive.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

REFUSED_HEADER = "refused_header"
BROKEN_QUOTES = "broken_quotes"
WRONG_FIELD_COUNT = "wrong_field_count"
QUARANTINE_COLUMNS = ("file_name", "record_no", "reason", "record_text")


class ParsedSource(NamedTuple):
    """Parse result for one source: typed rows, quarantined records and each file's acceptance status."""

    rows: DataFrame
    quarantine: DataFrame
    files: DataFrame
    # Shared parent DataFrame of ``rows`` and ``quarantine``.
    outcomes: DataFrame

    @contextmanager
    def parsed_once(self) -> Iterator["ParsedSource"]:
        """Cache ``outcomes`` within the context so reading ``rows`` and ``quarantine`` parses each record once."""
        self.outcomes.persist()
        try:
            yield self
        finally:
            self.outcomes.unpersist()


def declared_header(source: str) -> str:
    """Return the expected CSV header for a known source."""
    if source not in SOURCE_COLUMNS:
        raise ValueError(
            f"Unknown source {source!r}; the sources are {', '.join(SOURCE_COLUMNS)}"
        )
    return ",".join(SOURCE_COLUMNS[source])


def describe_files(records: DataFrame) -> DataFrame:
    """Return one row per delivered file with its header and data record count."""
    header = F.when(F.col("record_no") == 0, F.col("record_text")).alias("header")
    # Pre-aggregate data records to one count per file before aggregating any strings.
    record_counts = records.groupBy("source_name", "file_name", header).count()
    return record_counts.groupBy("source_name", "file_name").agg(
        F.regexp_replace(
            F.coalesce(F.max("header"), F.lit("")), f"^{BYTE_ORDER_MARK}", ""
        ).alias("header"),
        F.sum(F.when(F.col("header").isNull(), F.col("count")).otherwise(0)).alias(
            "data_records"
        ),
    )


def with_fields(
    records: DataFrame,
    expected_field_count: Column | int,
    accepted: Column | None = None,
) -> DataFrame:
    """Add ``fields`` and a quarantine ``reason`` to data records, keeping the raw text only for invalid ones."""
    text = F.col("record_text")
    reason = F.when(~is_well_formed_record(text), BROKEN_QUOTES).when(
        F.size("fields") != expected_field_count, WRONG_FIELD_COUNT
    )
    if accepted is not None:
        reason = F.when(accepted, reason).otherwise(REFUSED_HEADER)
    # Use a generator so the split runs once per record; a plain expression would be inlined into later filters.
    validated_records = records.withColumn(
        "fields", F.explode(F.array(split_fields(text)))
    ).withColumn("reason", reason)
    return validated_records.withColumn(
        "record_text", F.when(F.col("reason").isNotNull(), text)
    )


def parse_source(
    records: DataFrame, source: str, files: DataFrame | None = None
) -> ParsedSource:
    """Parse one source's records using its declared schema, preserving ``record_id`` in ``rows``.

    A file with a mismatched header is rejected entirely; ``files`` can supply precomputed ``accepted``
    flags. Records with an unclosed quote or the wrong number of fields are quarantined.
    Fields that are invalid for their type become null.
    """
    header = declared_header(source)
    columns = SOURCE_COLUMNS[source]
    records = records.where(F.col("source_name") == source)
    if files is None:
        accepted = (F.col("header") == header).alias("accepted")
        files = broadcast_if_small(
            describe_files(records).select("file_name", accepted)
        )
    validated_records = with_fields(
        records.where("record_no != 0").join(files, "file_name"),
        len(columns),
        F.col("accepted"),
    )
    untyped_rows = validated_records.withColumns(
        {name: unquoted(F.get("fields", index)) for index, name in enumerate(columns)}
    )
    outcomes = untyped_rows.select(
        "record_id",
        *QUARANTINE_COLUMNS,
        *[typed(*column) for column in columns.items()],
    )
    return ParsedSource(
        rows=outcomes.where("reason IS NULL").select("record_id", *columns),
        quarantine=outcomes.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
        files=files,
        outcomes=outcomes,
    )


def typed(name: str, kind: str) -> Column:
    """Cast a string column to type ``kind``, returning null for missing or invalid values. Timestamps are UTC."""
    text = F.col(name)
    if kind == "string":
        return F.when(~text.isin(*NULL_MARKERS), text).alias(name)
    value = (
        ntz_to_utc_timestamp(text.try_cast("timestamp_ntz"))
        if kind == "timestamp"
        else text.try_cast(kind)
    )
    is_valid = text.rlike(rf"\A{TYPE_PATTERNS[kind]}\z")
    if kind == "double":
        is_valid &= F.abs(value) < math.inf
    return F.when(is_valid, value).alias(name)


def check_file_columns(records: DataFrame, strict: bool = False) -> DataFrame:
    """Report required columns missing from each file's header. In strict mode, raise if any are missing."""
    required_columns = F.coalesce(
        *[
            F.when(F.col("source_name") == source, F.lit(list(names)))
            for source, names in REQUIRED_COLUMNS.items()
        ],
        F.array().cast("array<string>"),
    )
    missing = F.array_join(
        F.array_except(required_columns, F.split("header", ",")), ","
    )
    report = describe_files(records).select(
        "source_name",
        "file_name",
        missing.alias("missing_columns"),
        (missing == "").alias("passed"),
        "data_records",
    )
    if strict:
        _raise_for_missing_columns(report)
    return report


def _raise_for_missing_columns(report: DataFrame) -> None:
    # Group files with the same missing columns to keep the error message short regardless of file count.
    failure_groups = report.where("NOT passed").groupBy(
        "source_name", "missing_columns"
    )
    missing = {}
    for source, columns, example_file, count in sorted(
        failure_groups.agg(F.min("file_name"), F.count("*")).collect()
    ):
        suffix = f" and {count - 1} more" if count > 1 else ""
        missing[f"{source} file {example_file}{suffix}"] = columns.split(",")
    if missing:
        raise MissingColumnsError(missing)
