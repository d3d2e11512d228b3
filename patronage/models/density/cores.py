"""Core distances computed by distributed k-nearest-neighbour search. All distances are squared."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.models.arrays import list_column, list_column_to_matrix
from patronage.models.density import cells, geometry
from patronage.runtime import materialize_table


def with_core_distances(
    cells_df: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Add ``core``, each site's distance to its ``k``-th nearest other point, counting duplicate points."""
    summaries = cells.outline(cells_df, columns)
    cell_ids = np.asarray(summaries["cell"])
    boxes = cells.boxes(summaries, columns)

    def merge_nearest(*distance_arrays: np.ndarray) -> np.ndarray:
        return np.partition(np.hstack(distance_arrays), k, axis=1)[:, : k + 1]

    def find_nearest(
        queries: pa.Table, targets: pa.Table, radii: np.ndarray
    ) -> np.ndarray:
        """Return each query's k + 1 smallest distances to the targets, including any self-match, largest last."""
        repeated_rows = np.repeat(
            np.arange(len(targets)), np.minimum(targets["weight"], k + 1)
        )
        query_blocks, target_blocks = cells.build_search_blocks(
            queries, targets.take(repeated_rows), columns
        )
        distances = np.full((len(queries), k + 1), np.inf)

        def get_radii(rows: np.ndarray) -> np.ndarray:
            return np.minimum(distances[rows, -1], radii[rows])

        for rows, blocks in geometry.iter_nearest_boxes(
            query_blocks, target_blocks.boxes, get_radii
        ):
            distances[rows] = merge_nearest(
                distances[rows],
                geometry.distances(query_blocks, rows, target_blocks, blocks),
            )
        return distances

    def plan_requests(sites: pa.Table) -> pa.Table:
        candidates = sites if len(sites) > k else cells.with_landmarks(sites, summaries)
        radii = find_nearest(sites, candidates, np.full(len(sites), np.inf))[:, -1]
        rows, box_ids = geometry.find_boxes_in_radius(
            cells.build_blocks(sites, columns), boxes, radii
        )
        is_remote = cell_ids[box_ids] != sites["cell"][0].as_py()
        return cells.build_search_requests(
            sites.select(["site", "block", *columns]),
            rows[is_remote],
            cell_ids[box_ids[is_remote]],
            radii,
        )

    def handle_requests(queries: pa.Table, sites: pa.Table) -> pa.Table:
        distances = find_nearest(queries, sites, np.asarray(queries["reach"]))
        results = pa.table({"site": queries["site"], "found": list_column(distances)})
        return cells.build_shuffle_blocks(
            results, np.arange(len(results)), np.asarray(queries["site"]) >> 32
        )

    def merge_responses(sites: pa.Table, cell_responses: pa.Table) -> pa.Table:
        """Merge each site's local nearest-neighbour distances with those returned by other cells."""
        distances = find_nearest(sites, sites, np.full(len(sites), np.inf))
        for payload in cell_responses["sites"]:
            results = cells.deserialize_rows([payload])
            rows = np.searchsorted(sites["site"], results["site"])
            distances[rows] = merge_nearest(
                distances[rows], list_column_to_matrix(results["found"])
            )
        return cells.serialize_cell(
            sites.append_column("core", pa.array(distances[:, -1])), columns
        )

    responses = cells.search(
        cells_df,
        len(summaries),
        plan_requests,
        handle_requests,
        cells.SHUFFLE_BLOCK_SCHEMA,
    )
    return materialize_table(
        cells.update(
            cells_df, len(summaries), responses, merge_responses, cells.CELL_SCHEMA
        )
    )
