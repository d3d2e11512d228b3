"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated, then bucketed using the pigeonhole principle (Manku, Jain and Das Sarma, 2007),
which has no false negatives. Candidates within each bucket are compared using bit slicing.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import split_batches_by_text_size, rebatch_by_key
from patronage.llm.bit_slices import BITS, pack_bits, find_hamming_pairs, unpack_bits
from patronage.llm.components import LINK_SCHEMA, connected_components, union_components
from patronage.llm.corpus import select_texts
from patronage.llm.ragged import lengths_to_offsets, offsets_to_row_indices, run_offsets
from patronage.llm.tiles import assign_tiles
from patronage.operators.joins import salted_lookup_join
from patronage.runtime import materialize_table

HASH_SEED = 42
# Maximum expected number of unrelated fingerprints per bucket. Keys widen as the corpus grows to stay within it.
_BUCKET_ROWS = 2048


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for every row.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, counting duplicates, after
    ASCII lowercasing. A text with too few words forms a single shingle; a null or blank text has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            bits = np.array([_majority_bits(text, shingle_words) for text in texts])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pack_bits(bits).ravel().view(np.int64),
                }
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    return unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = 4, tile_rows: int = 16_384
) -> DataFrame:
    """Link fingerprints at most ``radius`` bits apart and add ``component_id``, each connected component's minimum id.

    Rows with a null id create no edges. They get the component of an identical fingerprint, or null if there is none.
    """
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"radius must lie between 0 and {BITS // 2 - 1}")
    distinct_df = materialize_table(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .dropna()
    )
    masks = [
        F.lit(mask).cast("long")
        for mask in build_key_masks(distinct_df.count(), radius)
    ]
    bucket_keys = F.array(
        *[F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)) for mask in masks]
    )
    bucketed_df = distinct_df.select(
        "*", F.explode(bucket_keys).alias("bucket"), F.lit(True).alias("resident")
    )
    tiled_df = assign_tiles(bucketed_df, tile_rows).select(
        F.xxhash64("bucket", "tile").alias("tile"),
        "node",
        "fingerprint",
        "probe",
        "target",
    )
    partitioned_df = tiled_df.repartition("tile").sortWithinPartitions("tile", "node")
    components_df = connected_components(
        partitioned_df.mapInArrow(partial(_find_spanning_links, radius), LINK_SCHEMA)
    )
    lookup_df = distinct_df.join(components_df, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return salted_lookup_join(
        fingerprints_df, lookup_df, ["fingerprint"], "left"
    ).select("doc_id", "fingerprint", "component_id")


def build_key_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    With the bits split into ``radius + k`` blocks, at least ``k`` blocks must match, so every combination of ``k``
    blocks is a bucket key. ``k`` grows with ``num_fingerprints`` to limit the bucket size.
    """
    key_blocks = 1
    while num_fingerprints > _BUCKET_ROWS * 2 ** (
        BITS * key_blocks / (radius + key_blocks)
    ):
        key_blocks += 1
    bounds = [
        BITS * block // (radius + key_blocks)
        for block in range(radius + key_blocks + 1)
    ]
    block_masks = [2**high - 2**low for low, high in pairwise(bounds)]
    return (
        np.array(
            [sum(masks) for masks in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_spanning_links(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the preceding targets in its tile and emit an edge from each non-root node to its root."""
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = np.asarray(batch["fingerprint"]).view(np.uint64)
        probes = np.flatnonzero(batch["probe"])
        targets = np.flatnonzero(batch["target"])
        target_offsets = lengths_to_offsets(np.asarray(batch["target"]))
        tile_offsets = run_offsets(np.asarray(batch["tile"]))
        starts = target_offsets[
            tile_offsets[offsets_to_row_indices(tile_offsets)[probes]]
        ]
        nodes, node_indices = np.unique(batch["node"], return_inverse=True)
        roots = np.arange(len(nodes))
        for probe, target in find_hamming_pairs(
            fingerprints[probes],
            fingerprints[targets],
            starts,
            target_offsets[probes],
            radius,
        ):
            roots = union_components(
                roots, node_indices[probes[probe]], node_indices[targets[target]]
            )
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Null and blank texts share fingerprint 0 and are therefore duplicates of each other.
    """
    return link_fingerprints(
        materialize_table(compute_fingerprints(docs, shingle_words)), radius
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row with the smallest id per cluster, preserving all columns. Rows with a null id are always kept."""
    clusters_df = cluster_near_duplicates(docs, shingle_words, radius)
    duplicates_df = (
        clusters_df.where(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .alias("later")
    )
    has_id = F.col("doc_id").isNotNull()
    # The anti join and dropDuplicates use the same key, so the texts are shuffled only once.
    retained_df = (
        docs.where(has_id)
        .alias("kept")
        .join(duplicates_df, F.col("kept.doc_id") == F.col("later.doc_id"), "left_anti")
    )
    return retained_df.dropDuplicates(["doc_id"]).union(docs.where(~has_id))
