"""Resample sources to match target weights, using only DataFrame operations.

All documents in a source have the same expected number of copies, which is usually fractional. The fractions are
rounded by size-weighted pivotal sampling (Deville and Tillé, 1998). Each step pools the fractional word
allocations of two documents and assigns one of them as much as its size allows, with probabilities that preserve both
expected values. This resolves one document, and the other is paired with the next. Each step preserves the word total.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.corpus import word_count
from patronage.operators.joins import salted_lookup_join, union_by_name
from patronage.runtime import materialize_table


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code point order with nulls last."""
    order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct()
    partitioned = materialize_table(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id())
    )
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_rows.alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = F.lit([float(value) for value in pattern])[
        (rank % len(pattern)).cast("int")
    ]
    return partitioned.join(offsets, "range").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every input row.

    Sizes are word counts. A budget of ``share`` times the corpus size is split across sources by ``weights``, a table
    of ``source`` and ``weight``. Sources missing from that table get a target of 0, and null is a regular source.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources
    by weight. A source's sampled word count differs from its target by at most half its longest document. The result
    depends on the seed but not on partitioning.

    A null or blank text has size 0 and no copies. Rows with the same source and id, even null, are rounded together.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "share must not be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    # Wrap the join keys in structs, whose fields compare null-safely, so null sources and ids still match.
    join_keys = F.struct("source").alias("origin"), F.struct("doc_id").alias("unit")
    doc_sizes = materialize_table(docs.select(*join_keys, word_count().alias("size")))
    targets = _compute_source_targets(doc_sizes, weights, share, max_copies)
    units = (
        doc_sizes.where(F.col("size") > 0)
        .groupBy("origin", "unit")
        .agg(F.sum("size").alias("size"))
    )
    fractional_units = salted_lookup_join(
        units, targets.where(F.col("rate") % 1 > 0), ["origin"]
    )
    max_source_rows = targets.agg(F.max("rows")).first()[0] or 1
    rounded_up = _round_fractional_copies(
        fractional_units, max_source_rows, seed, fan_in
    ).withColumn("extra", F.lit(1))
    copies = F.when(
        F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))
    ).otherwise(0)
    return salted_lookup_join(
        doc_sizes.join(rounded_up, ["origin", "unit"], "left"), targets, ["origin"]
    ).select(
        "unit.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its copy count in a plan from `plan_mix`, preserving the input columns."""
    copy_counts = (
        plan.where(F.col("copies") > 0).select("doc_id", "source", "copies").distinct()
    )
    rows = docs.select(F.struct("*").alias("document"))
    join_condition = [
        F.col(f"document.{key}").eqNullSafe(F.col(key)) for key in ("doc_id", "source")
    ]
    replicated = rows.join(copy_counts, join_condition).select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select("document.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each source's ``rows``, ``source_size``, ``target`` and ``rate`` (expected copies per document)."""
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    totals = doc_sizes.groupBy("origin").agg(
        F.count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    sources = materialize_table(totals.join(source_weights, "origin", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_copies * F.col("source_size")

    # Water-filling: raise the level (words per unit of weight) until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            break
        level = next_level

    target = F.least(cap.cast("double"), weight * level)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "origin", "rows", "source_size", target.alias("target"), rate.alias("rate")
    )


def _round_fractional_copies(
    units: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the sampling units whose fractional copy is rounded up.

    Runs as a tree reduction. Each source's units are hashed into leaves of about ``fan_in`` units. Every node resolves
    all but one of its inputs and passes that one to its parent, so groups stay small regardless of source size.
    """
    leaf = F.pmod(F.xxhash64(F.lit(seed), "unit"), F.ceil(F.col("rows") / fan_in))
    candidate = F.struct(
        "size", "unit", (F.col("size") * (F.col("rate") % 1)).alias("words")
    )
    pending = units.select("origin", leaf.alias("node"), candidate.alias("claim"))
    selected = []
    for depth in count(1):
        # Process long documents first, because they take the most pivot steps to resolve.
        candidates = F.sort_array(F.collect_list("claim"), asc=False).alias("claims")
        nodes = pending.groupBy("origin", "node").agg(candidates)
        sampled = materialize_table(
            nodes.select(
                "origin",
                "node",
                _pivotal_sample(F.col("claims"), seed, depth).alias("end"),
            )
        )
        selected.append(
            sampled.select("origin", F.explode("end.winners").alias("unit"))
        )
        pending = sampled.select(
            "origin", F.floor(F.col("node") / fan_in).alias("node"), "end.claim"
        )
        if fan_in**depth >= max_source_rows:
            break
    # The last candidate of each source cannot be paired, so round it to the nearest whole copy.
    last_selected = pending.where(
        2 * F.col("claim.words") >= F.col("claim.size")
    ).select("origin", "claim.unit")
    return union_by_name(*selected, last_selected)


def _pivotal_sample(candidates: Column, seed: int, depth: int) -> Column:
    """Run pivotal sampling over an array; return the selected units (``winners``) and unresolved one (``claim``)."""

    def pivot_step(acc: Column, incoming: Column) -> Column:
        current = acc["claim"]
        pooled = current["words"] + incoming["words"]
        upper = F.least(pooled, current["size"])
        lower = F.greatest(pooled - incoming["size"], F.lit(0.0))
        uniform = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit(depth), incoming["unit"]), 11
        ) * math.ldexp(1, -53)
        current_receives = uniform * (upper - lower) < current["words"] - lower

        def allocate(recipient: Column, donor: Column) -> Column:
            rounded_up = _state(
                F.array_append(acc["winners"], recipient["unit"]),
                donor,
                pooled - recipient["size"],
            )
            return F.when(pooled >= recipient["size"], rounded_up).otherwise(
                _state(acc["winners"], recipient, pooled)
            )

        return F.when(current_receives, allocate(current, incoming)).otherwise(
            allocate(incoming, current)
        )

    initial_state = _state(
        F.slice(candidates["unit"], 1, 0), candidates[0], candidates[0]["words"]
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivot_step
    )


def _state(selected: Column, candidate: Column, words: Column) -> Column:
    return F.struct(
        selected.alias("winners"), candidate.withField("words", words).alias("claim")
    )
