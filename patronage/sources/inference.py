"""Schema inference for delivered CSV records that have no declared schema."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import broadcast_if_small
from patronage.runtime import materialize_table, run_concurrently
from patronage.sources.csv_syntax import split_fields, unquoted
from patronage.sources.delivery import (
    QUARANTINE_COLUMNS,
    describe_files,
    typed,
    with_fields,
)

# Candidate types, narrowest first. Each column gets the first type that can represent all its values.
_TYPES = ("bigint", "double", "string")


class InferredTable(NamedTuple):
    """Inference result for one header: original column names, typed rows and quarantined record count."""

    header: str
    names: Sequence[str]
    rows: DataFrame
    quarantined: int


def infer_tables(
    records: DataFrame, time_columns: Collection[str] = ()
) -> tuple[list[InferredTable], DataFrame]:
    """Return one inferred table per distinct header in a source, along with the quarantined records.

    Types are inferred from all values, and columns without values default to string. ``time_columns`` are always
    parsed as UTC timestamps. In ``rows``, empty and duplicate column names are suffixed with their position.
    """
    names = F.transform(split_fields(F.col("header")), unquoted).alias("names")
    files = broadcast_if_small(
        describe_files(records.where("record_no = 0")).select(
            "file_name", "header", names
        )
    )
    validated_records = with_fields(
        records.where("record_no != 0").join(files, "file_name"), F.size("names")
    )
    parsed_records = materialize_table(
        validated_records.select("header", "fields", *QUARANTINE_COLUMNS)
    )
    valid_records = parsed_records.where("reason IS NULL")
    quarantine = parsed_records.where("reason IS NOT NULL")

    values = valid_records.select("header", F.posexplode("fields")).withColumn(
        "value", unquoted(F.col("col"))
    )
    narrowest_rank = F.coalesce(
        *[
            F.when(typed("value", data_type).isNotNull(), rank)
            for rank, data_type in enumerate(_TYPES)
        ]
    )
    header_rows, type_ranks, quarantine_counts = run_concurrently(
        records.sparkSession,
        files.select("header", "names").distinct().collect,
        values.groupBy("header", "pos")
        .agg(F.max(narrowest_rank).alias("rank"))
        .dropna()
        .collect,
        quarantine.groupBy("header").count().collect,
    )
    inferred_types = defaultdict(
        lambda: "string",
        {(header, index): _TYPES[rank] for header, index, rank in type_ranks},
    )

    def build_table(header: str, names: Sequence[str]) -> InferredTable:
        string_columns = [
            unquoted(F.col("fields")[index]).alias(f"_{index}")
            for index in range(len(names))
        ]
        types = [
            "timestamp" if name in time_columns else inferred_types[header, index]
            for index, name in enumerate(names)
        ]
        rows = valid_records.where(F.col("header") == header).select(*string_columns)
        rows = rows.select(*map(typed, rows.columns, types)).toDF(
            *_sanitize_column_names(names)
        )
        return InferredTable(
            header, names, rows, dict(quarantine_counts).get(header, 0)
        )

    return [build_table(*header_row) for header_row in header_rows], quarantine.select(
        *QUARANTINE_COLUMNS
    )


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Make column names non-empty and case-insensitively unique, as Spark requires when writing."""
    used_names = {"": ""}
    for position, name in enumerate(names, 1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names[name.lower()] = name
    return list(used_names.values())[1:]
