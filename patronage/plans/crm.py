"""Incremental change feed that syncs a CRM with the scoring runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, SCORE_DATE, TIER
from patronage.jobs import job
from patronage.operators.experiments import offer_columns
from patronage.operators.scores import get_snapshot_scores, get_snapshot_dates
from patronage.operators.tiers import diff_audiences, label_customers
from patronage.runtime import map_concurrently, create_local_dataframe
from patronage.settings import DEFAULTS, Settings
from patronage.sources import files
from patronage.sources.output import Output
from patronage.sources.tables import read_segments, read_snapshots, table_path

_AUDIENCE_ATTRIBUTES_SCHEMA = (
    f"{TIER} string, policy_code string, segment_strategy string"
)
_CHANGE_SCHEMA = f"{SCORE_DATE} date, {CUSTOMER_UNIQUE_ID} string, change_type string, previous_tier string, {_AUDIENCE_ATTRIBUTES_SCHEMA}"


@job
def crm_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the CRM inserts, updates and deletes of customer tiers and offers for each new scoring run.

    Changes are written to ``crm_changes/<date>.parquet`` and committed once ``crm_exports.json`` lists the date.
    Dates up to the last committed one are never re-exported. The audience is saved with the changes, so a later
    run needs only its own snapshot. Returns the full feed to date.
    """
    output = Output(spark, output_dir)
    audience_output = output.subfolder("crm_audience")
    feed_output = output.subfolder("crm_changes")
    manifest_path = output.path("crm_exports.json")
    exported_dates = [
        date.fromisoformat(day)
        for day in (files.read_json(spark, manifest_path) or {"dates": []})["dates"]
    ]
    segments = read_segments(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    pending_dates = get_snapshot_dates(
        snapshots.where(F.col(SCORE_DATE) > exported_dates[-1])
        if exported_dates
        else snapshots
    )
    empty_audience = create_local_dataframe(
        spark, [], f"{CUSTOMER_UNIQUE_ID} string, {_AUDIENCE_ATTRIBUTES_SCHEMA}"
    )

    def write_audience(day: date) -> DataFrame:
        labeled = label_customers(
            segments, get_snapshot_scores(snapshots, day), settings.strategies
        ).dropna(subset=TIER)
        with_offers = labeled.select(
            "*", *offer_columns(settings.offers, settings.standard_offer)
        )
        return audience_output.write_table(
            str(day), with_offers.select(*empty_audience.columns)
        )

    previous_audience = (
        audience_output.read_table(str(exported_dates[-1]))
        if exported_dates
        else empty_audience
    )
    for day, audience in zip(
        pending_dates,
        map_concurrently(spark, write_audience, pending_dates),
        strict=True,
    ):
        feed_output.write_table(
            str(day), diff_audiences(previous_audience, audience, day)
        )
        previous_audience, exported_dates = audience, [*exported_dates, day]
        files.write_json(spark, manifest_path, {"dates": exported_dates})
    return spark.read.schema(_CHANGE_SCHEMA).parquet(
        *[table_path(feed_output.folder, str(day)) for day in exported_dates]
    )
