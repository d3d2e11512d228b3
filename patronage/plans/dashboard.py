"""Queries for the customer dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, SCORE, SEGMENT
from patronage.jobs import job
from patronage.operators import dashboard
from patronage.operators.joins import join_summary, union_by_name
from patronage.operators.scores import clipped_score, histogram
from patronage.plans.features import load_or_build_features, read_stored_features
from patronage.runtime import map_concurrently, materialize, run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output
from patronage.sources.tables import read_latest_scores, read_segments

HISTOGRAM_BINS = 50


def _read_scored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer view from segments and scores only, since the filters do not need features."""
    return dashboard.build_customer_view(
        read_segments(spark, data_dir), read_latest_scores(spark, data_dir)
    )


@job
def dashboard_customer_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's segment, ten features and latest score."""
    tables = run_concurrently(
        spark,
        lambda: read_segments(spark, data_dir),
        lambda: load_or_build_features(spark, data_dir, settings),
        lambda: read_latest_scores(spark, data_dir),
    )
    return dashboard.build_customer_view(*tables)


@job
def dashboard_filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard filter options: the distinct segments and the score range."""
    return dashboard.get_filter_options(_read_scored_segments(spark, data_dir))


@job
def dashboard_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter customers by segment and score range. By default, keep all that have a segment and a score."""
    return dashboard.filter_customers(
        _read_scored_segments(spark, data_dir), settings.selection
    )


@job
def dashboard_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute KPIs for the selection: customer count, mean CLV and the top decile's share of CLV."""
    return dashboard.compute_kpis(
        _read_scored_segments(spark, data_dir), settings.selection
    )


@job
def dashboard_histogram(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a histogram of the selected customers' scores."""
    return histogram(
        materialize(dashboard_selection(spark, data_dir, settings).select(SCORE)),
        F.col(SCORE),
        bins,
    )


@job
def dashboard_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a reproducible random sample of the selection for the frequency vs. spend scatter plot."""
    selected = dashboard.filter_customers(
        dashboard_customer_view(spark, data_dir, settings), settings.selection
    )
    return dashboard.scatter_sample(selected, settings.sample_size, settings.seed)


@job
def customer_lookup(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Look up the segment, score and behavioral features of the given customers, ignoring unknown keys.

    With a stored feature table, the key filter is pushed down to every scan.
    """
    return dashboard.look_up_customers(
        dashboard_customer_view(spark, data_dir, settings), keys
    )


@job
def dashboard_page_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the KPIs, histogram and sample for each selection, using only stored tables.

    Covers the saved selections and ``settings.selection``, which is named ``default``. Each gets a directory
    under ``dashboard``. Returns each selection's customers with its KPIs and a ``sampled`` flag.
    """
    output = Output(spark, output_dir)
    features = read_stored_features(spark, data_dir, settings).select(
        CUSTOMER_UNIQUE_ID, "frequency", "monetary"
    )
    segments = read_segments(spark, data_dir)
    scores = read_latest_scores(spark, data_dir)
    view = materialize(dashboard.build_customer_view(segments, features, scores))
    selections = {"default": settings.selection, **settings.saved_selections}

    def build_page(name: str) -> DataFrame:
        page_output = output.subfolder(f"dashboard/{name}")
        selected = dashboard.filter_customers(view, selections[name])
        kpis, sample, _ = run_concurrently(
            spark,
            lambda: page_output.write_table(
                "figures", dashboard.compute_kpis(view, selections[name])
            ),
            lambda: page_output.write_table(
                "sample",
                dashboard.scatter_sample(selected, settings.sample_size, settings.seed),
            ),
            lambda: page_output.write_table(
                "histogram", histogram(selected, F.col(SCORE), HISTOGRAM_BINS)
            ),
        )
        with_sample_flag = selected.join(
            sample.select(CUSTOMER_UNIQUE_ID, F.lit(True).alias("sampled")),
            CUSTOMER_UNIQUE_ID,
            "left",
        )
        kpi_columns = ("customers", "avg_clv", "top10_share")
        output_columns = (
            CUSTOMER_UNIQUE_ID,
            SEGMENT,
            "frequency",
            "monetary",
            SCORE,
            clipped_score().alias("plot_size"),
            *kpi_columns,
        )
        with_kpis = join_summary(
            with_sample_flag.fillna({"sampled": False}), kpis.select(*kpi_columns)
        )
        return with_kpis.select(
            F.lit(name).alias("selection"), *output_columns, "sampled"
        )

    return union_by_name(*map_concurrently(spark, build_page, selections))
