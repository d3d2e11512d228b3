"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import KMEANS_SEGMENT, CUSTOMER_UNIQUE_ID, SCORE, SEGMENT
from patronage.operators.scores import get_snapshot_scores
from patronage.operators.validation import validate_required_columns
from patronage.runtime import map_concurrently
from patronage.shop import SalesTables, ShopTables
from patronage.sources import files

SALES_TABLES = ("order_items", "shop_orders", "shop_customers")
SHOP_TABLES = (*SALES_TABLES, "order_payments", "order_reviews")
LANDING_TABLE = "csv_records"
FEATURE_TABLE = "customer_features"
FEATURE_HISTORY = "feature_history"
SNAPSHOT_TABLE = "score_snapshots"
KMEANS_TABLE = "kmeans_segments"
DENSITY_TABLE = "density_segments"
ALLOCATION_TABLE = "allocation"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return bool(files.glob_paths(spark, table_path(data_dir, name)))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables concurrently, raising a single error that lists all missing required columns."""
    tables = map_concurrently(
        spark, lambda name: spark.read.parquet(table_path(data_dir, name)), names
    )
    validate_required_columns(dict(zip(names, tables, strict=True)))
    return tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def read_sales(spark: SparkSession, data_dir: str) -> SalesTables:
    return SalesTables(*read_tables(spark, data_dir, *SALES_TABLES))


def read_shop(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(*read_tables(spark, data_dir, *SHOP_TABLES))


def _read_first_existing_table(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    for name in names:
        if has_table(spark, data_dir, name):
            return read_table(spark, data_dir, name)
    raise FileNotFoundError(f"{data_dir} has none of the tables {', '.join(names)}")


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each customer's segment from the CRM table, falling back to the k-means output if it does not exist."""
    df = _read_first_existing_table(spark, data_dir, "crm_segments", KMEANS_TABLE)
    return df.select(
        CUSTOMER_UNIQUE_ID,
        F.col(SEGMENT if SEGMENT in df.columns else KMEANS_SEGMENT).alias(SEGMENT),
    )


def read_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read enrolled campaign members with their observed revenue, falling back to the latest allocation."""
    return _read_first_existing_table(
        spark, data_dir, "campaign_members", ALLOCATION_TABLE
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all score snapshots, replacing NaN with null because Spark sorts NaN above every number."""
    return read_table(spark, data_dir, SNAPSHOT_TABLE).replace(
        float("nan"), None, SCORE
    )


def read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-null scores from the latest snapshot."""
    return get_snapshot_scores(read_snapshots(spark, data_dir))
