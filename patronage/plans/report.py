"""Metric tables for the management report."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import EXPERIMENT_ARM, SCORE, SCORE_DATE, SEGMENT, TIER
from patronage.jobs import job
from patronage.operators.joins import union_by_name
from patronage.operators.scores import histogram
from patronage.operators.tiers import tier_matrix
from patronage.plans.experiments import allocation_by_tier
from patronage.plans.scores import snapshot_accuracy
from patronage.plans.segments import segment_sizes
from patronage.plans.tiers import labeled_customers
from patronage.runtime import map_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output
from patronage.sources.tables import read_latest_scores

DISTRIBUTION_BINS = 100


@job
def report_deck_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the five report sections and return their metrics in long format, one row per cell."""
    output = Output(spark, output_dir).subfolder("report")
    section_builders: dict[str, Callable[[], DataFrame]] = {
        "segments": lambda: _unpivot_metrics(
            segment_sizes(spark, data_dir), SEGMENT, "customers"
        ),
        "accuracy": lambda: _unpivot_metrics(
            snapshot_accuracy(spark, data_dir, settings), SCORE_DATE, "mae", "spearman"
        ),
        "distribution": lambda: _unpivot_metrics(
            histogram(
                read_latest_scores(spark, data_dir), F.col(SCORE), DISTRIBUTION_BINS
            ),
            "bin",
            "customers",
        ),
        "matrix": lambda: _select_report_cells(
            tier_matrix(labeled_customers(spark, data_dir)), SEGMENT, TIER, "avg_clv"
        ),
        "allocation": lambda: _select_report_cells(
            allocation_by_tier(spark, data_dir),
            TIER,
            EXPERIMENT_ARM,
            "mean_per_segment",
        ),
    }

    def write_section(section: str) -> DataFrame:
        return output.write_table(section, section_builders[section]()).select(
            F.lit(section).alias("section"), "*"
        )

    return union_by_name(*map_concurrently(spark, write_section, section_builders))


def _select_report_cells(
    df: DataFrame, row_key: str, column_key: str, value_col: str
) -> DataFrame:
    """Project a long-format DataFrame to ``row_key``, ``column_key`` and ``cell_value``."""
    return df.selectExpr(
        f"string({row_key}) AS row_key",
        f"{column_key} AS column_key",
        f"double({value_col}) AS cell_value",
    )


def _unpivot_metrics(df: DataFrame, row_key: str, *metric_cols: str) -> DataFrame:
    """Unpivot a DataFrame with one column per metric into one row per report cell."""
    return _select_report_cells(
        df.unpivot(row_key, list(metric_cols), "figure", "value"),
        row_key,
        "figure",
        "value",
    )
