"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_TASKS = 200_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with temporary columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def byte_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def total_bytes(docs: DataFrame, row_overhead: int = 0) -> int:
    """Sum `byte_size` plus a fixed per-row overhead over all documents."""
    return docs.agg(F.sum(byte_size() + row_overhead)).first()[0] or 0


def group_by_partition_id(
    df: DataFrame, partition_col: str, num_groups: int
) -> GroupedData:
    """Group by an ``int`` column with values below ``num_groups``.

    Groups are assigned to partitions round-robin to avoid the skew that hash partitioning would cause.
    """
    return df.repartitionById(min(num_groups, _MAX_TASKS), partition_col).groupBy(
        partition_col
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null ids with a hash of the text, as `exclude_documents` expects."""
    return docs.select(_row_key().alias("doc_id"), "text")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on document id, preserving all columns."""
    excluded_ids = excluded_docs.select("doc_id").alias("gone")
    return docs.alias("kept").join(
        excluded_ids, _row_key("kept.") == F.col("gone.doc_id"), "left_anti"
    )


def _row_key(prefix: str = "") -> Column:
    return F.coalesce(
        F.col(f"{prefix}doc_id").cast("long"), F.xxhash64(f"{prefix}text")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return their ``doc_id``, ``text`` and binary ``label``.

    Null labels are ignored. If an id has multiple labels, the maximum is used.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
