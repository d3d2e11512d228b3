"""Near-duplicate detection for embeddings, using an exact similarity join with pigeonhole filtering on subspaces.

Identical vectors are deduplicated first. The distinct vectors are range-joined per cell in each block of `Subspaces`.
Candidate pairs are verified in the task that generates them, and an edge is counted only in the first block that finds
it. The full candidate set is therefore never materialized, and tasks emit only counts and one edge per vector.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import connected_components, union_components
from patronage.llm.subspaces import Subspaces, range_join
from patronage.llm.tiles import assign_tiles
from patronage.operators.joins import salted_lookup_join
from patronage.runtime import materialize_table

# Maximum number of coordinates sampled to build the cells. The cell layout affects performance, never the result.
MAX_SAMPLE_VALUES = 1 << 23
_SAMPLES_PER_CELL = 64
_CELL_BITS = 32
_VECTORS_PER_BATCH = 1024


def cluster_similar_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    block_dims: int = 8,
    cell_rows: int = 8192,
    seed: int = 42,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if their vectors have the same dimension and a similarity of at least ``cosine`` in double
    precision. There are no false negatives. ``component_id`` is the smallest id in the connected component, and the
    row with that id is marked as kept. Identical vectors and duplicate rows are linked like any others. A row has no
    links if its id or vector is null, or if the vector is empty, all zeros or has a null or non-finite element.
    """
    if not -1 <= cosine < 1:
        raise ValueError("cosine must be at least -1 and below 1")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    is_valid = F.coalesce(is_valid, F.lit(False))
    distinct = materialize_table(
        rows.where(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    edges = materialize_table(
        _find_links(distinct, cosine, block_dims, cell_rows, seed)
    )
    components = connected_components(
        edges.where(F.col("node") != F.col("parent")).select("node", "parent")
    )
    clusters = (
        distinct.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    valid = salted_lookup_join(rows.where(is_valid), clusters, ["embedding"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid = rows.where(~is_valid).select(
        "vec_id", F.lit(0).cast("long"), F.col("vec_id").alias("component_id")
    )
    return valid.union(invalid).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _find_links(
    distinct: DataFrame, min_cosine: float, block_dims: int, cell_rows: int, seed: int
) -> DataFrame:
    """Return, per tile, each linked ``node`` with its neighbour count (``links``) and local root (``parent``)."""
    n_vectors, dims = distinct.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    n_cells = min(
        n_vectors / cell_rows, MAX_SAMPLE_VALUES / (2 * _SAMPLES_PER_CELL * dims)
    )
    depth = math.ceil(math.log2(max(n_cells, 1)))
    sample = (
        distinct.orderBy(F.xxhash64("node")).limit(_SAMPLES_PER_CELL << depth).toArrow()
    )
    spaces = Subspaces(
        _to_scaled_matrix(sample["embedding"], dims),
        min_cosine,
        block_dims,
        depth,
        seed,
    )

    schema = distinct.select(
        "*", F.lit(0).cast("long").alias("bucket"), F.lit(True).alias("resident")
    ).schema
    assignments = distinct.mapInArrow(partial(_assign_cells, spaces, dims), schema)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, spaces, dims, min_cosine)

    tiles = assign_tiles(assignments, 4 * cell_rows).groupBy("bucket", "tile")
    return tiles.applyInArrow(join_tile, "node long, parent long, links long")


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each by a power of two so squares cannot overflow."""
    matrix = np.zeros((len(embeddings), dims))
    matrix[np.arange(dims) < np.asarray(pc.list_value_length(embeddings))[:, None]] = (
        pc.list_flatten(embeddings)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_cells(
    spaces: Subspaces, dims: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            chunk = batch[start : start + _VECTORS_PER_BATCH]
            for block, points in enumerate(
                spaces.project(_to_scaled_matrix(chunk["embedding"], dims))
            ):
                rows, cells, is_resident = spaces.cells(block, points)
                assignments = chunk.take(rows).append_column(
                    "bucket", pa.array(block << _CELL_BITS | cells)
                )
                yield assignments.append_column("resident", pa.array(is_resident))


def _join_tile(
    tile: pa.Table, spaces: Subspaces, dims: int, min_cosine: float
) -> pa.Table:
    tile = tile.sort_by("node")
    block = tile["bucket"][0].as_py() >> _CELL_BITS
    nodes, copies, is_resident = (
        np.asarray(tile[name]) for name in ("node", "copies", "resident")
    )
    vectors = _to_scaled_matrix(tile["embedding"], dims)
    lengths = np.asarray(pc.list_value_length(tile["embedding"]))
    projections = spaces.project(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    probes = np.flatnonzero(tile["probe"])
    targets = np.flatnonzero(tile["target"])
    for pairs in range_join(projections[block], probes, targets, spaces.budgets[block]):
        # A pair of resident vectors appears in both probe/target orders, so keep only one.
        pairs = pairs.where(
            ~is_resident[pairs.left, None] | (pairs.left[:, None] < pairs.right)
        )
        cosines = pairs.products(vectors) / np.outer(
            norms[pairs.left], norms[pairs.right]
        )
        pairs = pairs.where(
            (cosines >= min_cosine)
            & (lengths[pairs.left, None] == lengths[pairs.right])
        )
        for points, max_sq_distance in zip(
            projections[:block], spaces.budgets, strict=False
        ):
            pairs = pairs.where(pairs.squared_distances(points) > max_sq_distance)
        link_counts[pairs.left] += np.einsum(
            "ij,j->i", pairs.marks, copies[pairs.right]
        )
        link_counts[pairs.right] += np.einsum(
            "ij,i->j", pairs.marks, copies[pairs.left]
        )
        left_idx, right_idx = np.nonzero(
            pairs.marks & (roots[pairs.left, None] != roots[pairs.right])
        )
        roots = union_components(roots, pairs.left[left_idx], pairs.right[right_idx])
    return pa.table(
        {"node": nodes, "parent": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
