"""Spatial partitioning of sites into cells, and routing of search requests between cells.

Each cell is one row that stores its sites as Arrow IPC bytes, and search requests are batched into shuffle blocks in
the same format. This avoids shuffling, sorting and converting one row per site on each of the many passes.
"""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.models.arrays import matrix
from patronage.models.density import geometry
from patronage.operators.joins import broadcast_if_small
from patronage.runtime import materialize, materialize_table, choose_partition_count

MIN_CELL_SITES = 2_048
MAX_VISITORS = 50_000
CELL_SCHEMA = "cell long, sites binary, outline binary"
SHUFFLE_BLOCK_SCHEMA = "cell long, first_site long, size long, sites binary"
_SAMPLE_SITES_PER_CELL = 32
# It takes at least this many shuffle blocks to fill a search task, so they can be distributed evenly.
_SHUFFLE_BLOCKS_PER_TASK = 8


def place(
    sites: DataFrame, columns: Sequence[str], site_count: int, min_cell_sites: int
) -> DataFrame:
    """Partition sites into cells, giving each a ``cell`` ID, a unique ``site`` ID and a ``block`` of nearby sites.

    Cell count and cell size both scale with the square root of the site count. Splits are computed
    from a small sample per cell and only affect how work is distributed, never the result.
    """
    target_cell_count = min(site_count / min_cell_sites, math.sqrt(site_count) / 4)
    sample_size = math.ceil(target_cell_count) * _SAMPLE_SITES_PER_CELL
    sample = (
        sites.sample(min(1.0, sample_size / site_count), seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    kd_tree, leaves = geometry.build_kd_tree(
        matrix(sample, columns), 3 * _SAMPLE_SITES_PER_CELL // 2
    )

    @F.arrow_udf("long")
    def assign_cell(*coordinates: pa.Array) -> pa.Array:
        return pa.array(geometry.assign_leaves(kd_tree, np.column_stack(coordinates)))

    def index_and_serialize(cell: pa.Table) -> pa.Table:
        sorted_sites = cell.sort_by([(name, "ascending") for name in columns])
        id_offset = np.asarray(cell["cell"]) << 32
        indexed_sites = sorted_sites.append_column(
            "site", pa.array(id_offset + np.arange(len(cell)))
        )
        block_ids = id_offset + geometry.assign_block_ids(matrix(sorted_sites, columns))
        return serialize_cell(
            indexed_sites.append_column("block", pa.array(block_ids)), columns
        )

    assigned_df = sites.withColumn("cell", assign_cell(*columns))
    return materialize_table(
        _group_by_cell(assigned_df, len(leaves)).applyInArrow(
            index_and_serialize, CELL_SCHEMA
        )
    )


def serialize_cell(cell_sites: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Serialize a cell into one row containing its sites and its `outline` summary."""
    coordinates = _coordinate_matrix(cell_sites, columns)
    bounds = {
        f"min_{name}": [low]
        for name, low in zip(columns, coordinates.min(axis=1), strict=True)
    }
    bounds |= {
        f"max_{name}": [high]
        for name, high in zip(columns, coordinates.max(axis=1), strict=True)
    }
    summary = pa.table(
        {name: cell_sites[name][:1] for name in cell_sites.column_names} | bounds
    )
    return pa.table(
        {
            "cell": summary["cell"],
            "sites": [_serialize_rows(cell_sites)],
            "outline": [_serialize_rows(summary)],
        }
    )


def deserialize_rows(packed: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more Arrow IPC payloads into a single table."""
    return pa.concat_tables(
        [pa.ipc.open_stream(value.as_py()).read_all() for value in packed]
    ).combine_chunks()


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def explode_sites(cells: DataFrame, cell_count: int, schema: StructType) -> DataFrame:
    """Explode cells into one row per site, selecting the columns in ``schema``."""
    return map_cells(
        cells, cell_count, lambda cell_sites: cell_sites.select(schema.names), schema
    )


def outline(
    cells: DataFrame, columns: Sequence[str], **extra_columns: Column
) -> pa.Table:
    """Collect one summary row per cell: its bounding box, its first site as a landmark, and any extra columns.

    Landmarks are grouped into separate blocks with negative IDs.
    """
    summaries = (
        cells.withColumns(extra_columns).select("outline", *extra_columns).toArrow()
    )
    landmarks = deserialize_rows(summaries["outline"]).drop_columns("block")
    for name in extra_columns:
        landmarks = landmarks.append_column(name, summaries[name].combine_chunks())
    return landmarks.append_column(
        "block", pa.array(-1 - geometry.assign_block_ids(matrix(landmarks, columns)))
    )


def boxes(summaries: pa.Table, columns: Sequence[str]) -> geometry.Boxes:
    """Extract the cell bounding boxes from the summaries returned by `outline`."""
    return geometry.Boxes(
        *(
            _coordinate_matrix(summaries, [f"{bound}_{name}" for name in columns])
            for bound in ("min", "max")
        )
    )


def build_blocks(sites: pa.Table, columns: Sequence[str]) -> geometry.Blocks:
    """Group sites by the block IDs assigned in `place`."""
    return geometry.group_into_blocks(
        _coordinate_matrix(sites, columns), np.asarray(sites["block"])
    )


def build_search_blocks(
    queries: pa.Table, targets: pa.Table, columns: Sequence[str]
) -> list[geometry.Blocks]:
    """Build query and target blocks, skipping constant columns because they do not affect distances."""
    ranges = np.ptp(
        np.hstack(
            [_coordinate_matrix(queries, columns), _coordinate_matrix(targets, columns)]
        ),
        axis=1,
    )
    varying_columns = [
        name for name, value_range in zip(columns, ranges, strict=True) if value_range
    ] or columns
    return [
        build_blocks(queries, varying_columns),
        build_blocks(targets, varying_columns),
    ]


def _coordinate_matrix(sites: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.array([np.asarray(sites[name]) for name in columns], dtype=np.float64)


def with_landmarks(cell_sites: pa.Table, summaries: pa.Table) -> pa.Table:
    """Append the other cells' landmarks to a cell's sites, giving an upper bound on the search radius."""
    landmarks = summaries.filter(
        np.asarray(summaries["cell"]) != cell_sites["cell"][0].as_py()
    )
    return pa.concat_tables(
        [cell_sites, landmarks.select(cell_sites.column_names)],
        promote_options="default",
    )


def build_shuffle_blocks(
    sites: pa.Table, rows: np.ndarray, target_cells: np.ndarray
) -> pa.Table:
    """Serialize the selected rows of ``sites`` into size-limited shuffle blocks, grouped by target cell."""
    order = np.argsort(target_cells, kind="stable")
    max_rows = math.ceil(MAX_VISITORS / _SHUFFLE_BLOCKS_PER_TASK)
    rows, target_cells = rows[order], target_cells[order]
    starts = np.flatnonzero(
        (np.arange(len(rows)) - np.searchsorted(target_cells, target_cells)) % max_rows
        == 0
    )
    sizes = np.diff(starts, append=len(rows))
    payloads = [
        _serialize_rows(sites.take(rows[start : start + size]))
        for start, size in zip(starts, sizes, strict=True)
    ]
    metadata = {
        "cell": target_cells[starts],
        "first_site": np.asarray(sites["site"])[rows[starts]],
        "size": sizes,
    }
    return pa.table({**metadata, "sites": pa.array(payloads, pa.binary())})


def build_search_requests(
    sites: pa.Table, rows: np.ndarray, target_cells: np.ndarray, radii: np.ndarray
) -> pa.Table:
    """Build shuffle blocks that route the selected sites to their target cells, each with its search radius."""
    return build_shuffle_blocks(
        sites.append_column("reach", pa.array(radii)), rows, target_cells
    )


def _group_by_cell(rows: DataFrame, cell_count: int, *keys: str) -> GroupedData:
    """Group by cell with enough partitions for compute-heavy work, since AQE sizes partitions by bytes alone."""
    partition_count = choose_partition_count(
        rows.sparkSession, cell_count, min_rows=1, max_rows=8
    )
    return rows.repartition(partition_count, "cell", *keys).groupBy("cell", *keys)


def map_cells(
    cells: DataFrame,
    cell_count: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the sites of each cell."""
    groups = _group_by_cell(cells.select("cell", "sites"), cell_count)
    return groups.applyInArrow(
        lambda cell: func(deserialize_rows(cell["sites"])), schema
    )


def update(
    cells: DataFrame,
    cell_count: int,
    updates: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cell's sites and its matching rows in ``updates``, which may be empty."""
    # Re-alias the columns to avoid self-join ambiguity when the updates are derived from the cells.
    groups = [
        _group_by_cell(df, cell_count)
        for df in (cells.select("cell", "sites"), updates.toDF(*updates.columns))
    ]
    return (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(
            lambda cell, rows: func(deserialize_rows(cell["sites"]), rows), schema
        )
    )


def search(
    cells: DataFrame,
    cell_count: int,
    plan_requests: Callable[[pa.Table], pa.Table],
    handle_requests: Callable[[pa.Table, pa.Table], pa.Table],
    response_schema: str,
) -> DataFrame:
    """Run a cross-cell search: call ``plan_requests`` on each cell, then ``handle_requests`` on each target cell.

    Requests use the format of `build_search_requests`. To limit skew, cells with many requests are
    salted and replicated so that no task receives much more than `MAX_VISITORS` queries.
    """
    requests = materialize(
        map_cells(cells, cell_count, plan_requests, SHUFFLE_BLOCK_SCHEMA)
    )
    replica_counts = requests.groupBy("cell").agg(
        F.ceil(F.sum("size") / MAX_VISITORS).alias("copies")
    )
    replica_lookup = broadcast_if_small(replica_counts)

    def group_by_salted_cell(rows: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = rows.join(replica_lookup, "cell").select(
            "cell", F.expr(salt_expr).alias("copy"), "sites"
        )
        return _group_by_cell(salted_df, cell_count, "copy")

    def search_cell(request_blocks: pa.Table, target_cell: pa.Table) -> pa.Table:
        return handle_requests(
            deserialize_rows(request_blocks["sites"]),
            deserialize_rows(target_cell["sites"]),
        )

    request_groups = group_by_salted_cell(
        requests, "pmod(xxhash64(first_site), copies)"
    )
    cell_groups = group_by_salted_cell(cells, "explode(sequence(0L, copies - 1))")
    return request_groups.cogroup(cell_groups).applyInArrow(
        search_cell, response_schema
    )
