"""Group WARC records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import salted_lookup_join, union_by_name
from patronage.runtime import materialize_table

# Primary records hold the captured content; auxiliary records describe the capture.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, the ``response`` record, and ``requests`` and ``metadata`` arrays.

    A capture consists of a response, revisit or resource record, which supplies its id, and the request and metadata
    records linked to it by WARC-Concurrent-To. Crawlers differ in which record references which, so links are
    followed in both directions for up to two hops. Records may appear in any order and in different archives.

    An auxiliary record linked to several captures goes to the nearest, with ties broken by lowest id. An unlinked one
    becomes a capture with a null ``response``. Records are deduplicated, and a missing id is replaced by a content
    hash. Other record types are dropped.
    """
    record_json = F.to_json(F.struct(*records.drop("archive").columns))
    record_key = F.coalesce("record_id", F.concat(F.lit("md5:"), F.md5(record_json)))
    capture_records = records.where(
        F.col("record_type").isin(*PRIMARY_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
    )
    keyed_records = materialize_table(
        capture_records.select(record_key.alias("name"), F.struct("*").alias("record"))
    )
    primary_records = keyed_records.where(
        _has_record_type(*PRIMARY_RECORD_TYPES)
    ).withColumn("capture_id", F.col("name"))

    directed_edges = keyed_records.select(
        "name", F.explode("record.concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "name"))
    direct_matches = materialize_table(
        _find_candidate_captures(
            primary_records.select("name", "capture_id").distinct(), edges, steps=1
        )
    )
    indirect_matches = _find_candidate_captures(
        direct_matches.select("name", "offer.capture_id"), edges, steps=2
    )
    auxiliary_records = (
        union_by_name(
            keyed_records.where(_has_record_type(*AUXILIARY_RECORD_TYPES)),
            direct_matches,
            indirect_matches,
        )
        .groupBy("name")
        .agg(
            F.min("record").alias("record"),
            F.coalesce(F.min("offer")["capture_id"], "name").alias("capture_id"),
        )
        .where(F.col("record").isNotNull())
    )

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(_has_record_type(record_type), F.col("record")))
        )

    response = F.min(
        F.when(_has_record_type(*PRIMARY_RECORD_TYPES), F.col("record"))
    ).alias("response")
    aggregations = (
        response,
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    return (
        union_by_name(primary_records, auxiliary_records)
        .groupBy("capture_id")
        .agg(*aggregations)
    )


def _has_record_type(*record_types: str) -> Column:
    return F.col("record.record_type").isin(*record_types)


def _find_candidate_captures(
    members: DataFrame, edges: DataFrame, steps: int
) -> DataFrame:
    """For each record linked to a capture member, return the lowest capture id and the hop count ``steps``."""
    linked = salted_lookup_join(
        edges, members.withColumnRenamed("name", "other"), ["other"]
    )
    candidate = F.struct(
        F.lit(steps).alias("steps"), F.min("capture_id").alias("capture_id")
    )
    return linked.groupBy("name").agg(candidate.alias("offer"))


def with_originals(captures: DataFrame) -> DataFrame:
    """Add the ``original`` capture that stores each revisit's payload; null for non-revisits and missing originals."""
    materialized = materialize_table(
        captures.select("capture_id", "response", "requests", "metadata")
    )
    original_id = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    originals = materialized.select(
        F.col("capture_id").alias("wanted"), F.struct("*").alias("original")
    )
    revisits = salted_lookup_join(
        materialized.where(original_id.isNotNull()).withColumn("wanted", original_id),
        originals,
        ["wanted"],
        "left",
    )
    return union_by_name(
        materialized.where(original_id.isNull()), revisits.drop("wanted")
    )


def get_metadata_value(metadata: Column, name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records, or null if it is missing."""
    fields = F.flatten(F.array_compact(metadata["fields"]))
    return F.get(
        F.filter(fields, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]
