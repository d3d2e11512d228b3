"""Minimum spanning tree of the sites under mutual reachability distance. All distances are squared."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.models.arrays import list_column
from patronage.models.density import cells, chains, geometry
from patronage.operators.joins import MAX_BROADCAST_ROWS
from patronage.runtime import IterativeCheckpoint

# A fragment with landmarks in more cells than this gets a shared radius before the cross-cell search.
WIDE_FRAGMENT_CELLS = 16
_LINK_SCHEMA = "fragment long, length double, target long, row long"
_CELL_SCHEMA = f"{cells.CELL_SCHEMA}, fragments array<long>, weights array<long>"
_NO_ANCHOR = -1


def build_spanning_tree(
    cells_df: DataFrame,
    schema: StructType,
    columns: Sequence[str],
    min_cluster_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Build the spanning tree with Boruvka's algorithm and return the sites, as rows of ``schema``, and the trunk.

    Each iteration merges every fragment (connected component) with its nearest neighbour, at least
    halving the fragment count. A fragment smaller than ``min_cluster_size`` can never split a cluster,
    so its links are only summarized: each site records the ``anchor`` site it attaches to and the
    distance ``level`` at which it attaches. The trunk holds the links (``fragment``, ``root``,
    ``length``) of larger fragments, at most about one per ``min_cluster_size`` points.
    """

    def initialize_fragments(sites: pa.Table) -> pa.Table:
        anchors = np.full(len(sites), _NO_ANCHOR)
        return _serialize_cell_with_fragments(
            sites, columns, fragment=sites["site"], level=sites["core"], anchor=anchors
        )

    def merge_fragments(sites: pa.Table, merges: pa.Table) -> pa.Table:
        fragment, level, anchor = (
            np.asarray(sites[name]) for name in ("fragment", "level", "anchor")
        )
        merges = merges.sort_by("fragment")
        rows = np.searchsorted(merges["fragment"], fragment)
        size, length, root = (
            np.asarray(merges[name])[rows] for name in ("size", "length", "root")
        )
        is_large = size >= min_cluster_size
        needs_update = (root != fragment) & (anchor == _NO_ANCHOR)
        level = np.where(needs_update & ~is_large, np.maximum(level, length), level)
        return _serialize_cell_with_fragments(
            sites,
            columns,
            fragment=root,
            level=level,
            anchor=np.where(needs_update & is_large, fragment, anchor),
        )

    checkpoint = IterativeCheckpoint()
    cell_count = cells_df.count()
    cells_df = checkpoint.replace(
        cells.map_cells(cells_df, cell_count, initialize_fragments, _CELL_SCHEMA)
    )
    is_trunk_link = (F.col("size") >= min_cluster_size) & (
        F.col("root") != F.col("fragment")
    )
    trunk_dfs = []
    fragment_count = cells_df.agg(F.sum(F.size("fragments"))).first()[0]
    while True:
        outline = cells.outline(
            cells_df,
            columns,
            lowest=F.array_min("fragments"),
            highest=F.array_max("fragments"),
        )
        if np.min(outline["lowest"]) == np.max(outline["highest"]):
            break
        weights_df = cells_df.select(
            "cell",
            F.inline(F.arrays_zip("fragments", "weights")).alias("fragment", "weight"),
        )
        links_df = _select_shortest_links(
            weights_df, _find_candidate_links(cells_df, columns, outline)
        )
        merges_df, fragment_count = chains.with_roots(
            links_df, fragment_count, cell_count
        )
        trunk_dfs.append(
            merges_df.where(is_trunk_link).select("fragment", "root", "length")
        )
        updates_df = weights_df.drop("weight").join(
            (
                F.broadcast(merges_df)
                if fragment_count <= MAX_BROADCAST_ROWS
                else merges_df
            ),
            "fragment",
        )
        cells_df = checkpoint.replace(
            cells.update(
                cells_df, cell_count, updates_df, merge_fragments, _CELL_SCHEMA
            )
        )

    extra_fields = StructType.fromDDL("fragment long, level double, anchor long")
    sites_df = checkpoint.replace(
        cells.explode_sites(cells_df, cell_count, StructType([*schema, *extra_fields]))
    )
    anchor = F.coalesce(F.nullif("anchor", F.lit(_NO_ANCHOR)), "fragment")
    return sites_df.withColumn("anchor", anchor), reduce(DataFrame.union, trunk_dfs)


def _serialize_cell_with_fragments(
    sites: pa.Table,
    columns: Sequence[str],
    **column_updates: np.ndarray | pa.ChunkedArray,
) -> pa.Table:
    """Apply column updates to a cell's sites and serialize them as one row with ``fragments`` and ``weights``."""
    sites = pa.table(
        {name: sites[name] for name in sites.column_names} | column_updates
    )
    fragments, fragment_idx = np.unique(sites["fragment"], return_inverse=True)
    weights = np.bincount(fragment_idx, weights=sites["weight"]).astype(np.int64)
    cell_row = cells.serialize_cell(sites, columns).append_column(
        "fragments", list_column(fragments[None])
    )
    return cell_row.append_column("weights", list_column(weights[None]))


def _find_candidate_links(
    cells_df: DataFrame, columns: Sequence[str], outline: pa.Table
) -> DataFrame:
    """Return candidate outgoing links for each fragment, guaranteed to include its shortest one."""
    cell_ids = np.asarray(outline["cell"])
    boxes = cells.boxes(outline, columns)
    min_fragment = np.asarray(outline["lowest"])
    max_fragment = np.asarray(outline["highest"])
    shared_radii = _compute_shared_radii(cells_df, columns, outline)

    def build_requests(sites: pa.Table) -> pa.Table:
        fragments, fragment_idx = np.unique(sites["fragment"], return_inverse=True)
        radii = np.array(
            [shared_radii.get(fragment, np.inf) for fragment in fragments.tolist()]
        )
        links = _search_links(sites, sites, columns, radii[fragment_idx])
        radii = _tighten_radii_with_landmarks(
            np.minimum(links["length"], radii), fragment_idx, sites, outline, columns
        )
        site_radii = radii[fragment_idx]
        # A link is never shorter than the core distance of either endpoint.
        site_radii[np.asarray(sites["core"]) > site_radii] = -1.0

        local_cell_id = sites["cell"][0].as_py()
        points = cells.build_blocks(sites, columns)
        block_fragments = _sole_fragments(np.asarray(sites["fragment"])[points.rows])

        def lower_bound(blocks: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
            same_fragment = (min_fragment[target_cells] == block_fragments[blocks]) & (
                max_fragment[target_cells] == block_fragments[blocks]
            )
            return np.where(
                same_fragment | (cell_ids[target_cells] == local_cell_id), np.inf, 0.0
            )

        rows, target_cells = geometry.find_boxes_in_radius(
            points, boxes, site_radii, lower_bound
        )
        query_fragments = fragments[fragment_idx[rows]]
        has_other_fragment = (min_fragment[target_cells] != query_fragments) | (
            max_fragment[target_cells] != query_fragments
        )
        # Within the local cell, only the site with its fragment's shortest link needs a request.
        rows = np.concatenate([rows[has_other_fragment], links["row"]])
        target_cells = np.concatenate(
            [
                cell_ids[target_cells[has_other_fragment]],
                np.full(len(links), local_cell_id),
            ]
        )
        return cells.build_search_requests(
            sites.select(["site", "block", "core", "fragment", *columns]),
            rows,
            target_cells,
            site_radii,
        )

    def handle_requests(requests: pa.Table, sites: pa.Table) -> pa.Table:
        return _search_links(requests, sites, columns, np.asarray(requests["reach"]))

    return cells.search(
        cells_df, len(outline), build_requests, handle_requests, _LINK_SCHEMA
    )


def _compute_shared_radii(
    cells_df: DataFrame, columns: Sequence[str], outline: pa.Table
) -> dict[int, float]:
    """Return a search radius for each wide fragment: its shortest link found without a cross-cell search.

    Without this bound, the fragment's interior cells would search as far as the nearest site of another fragment.
    """
    fragments, landmark_counts = np.unique(outline["fragment"], return_counts=True)
    wide_fragments = fragments[landmark_counts > WIDE_FRAGMENT_CELLS]
    if not len(wide_fragments):
        return {}

    def compute_local_radii(sites: pa.Table) -> pa.Table:
        fragments, fragment_idx = np.unique(sites["fragment"], return_inverse=True)
        radii = np.where(np.isin(fragments, wide_fragments), np.inf, -1.0)
        links = _search_links(sites, sites, columns, radii[fragment_idx])
        radii = _tighten_radii_with_landmarks(
            np.minimum(links["length"], radii), fragment_idx, sites, outline, columns
        )
        return pa.table({"fragment": fragments, "length": radii}).filter(radii >= 0)

    local_radii_df = cells.map_cells(
        cells_df, len(outline), compute_local_radii, "fragment long, length double"
    )
    return dict(local_radii_df.groupBy("fragment").min("length").collect())


def _tighten_radii_with_landmarks(
    radii: np.ndarray,
    fragment_idx: np.ndarray,
    sites: pa.Table,
    outline: pa.Table,
    columns: Sequence[str],
) -> np.ndarray:
    """Tighten the search radii of a cell's fragments using links from one site per block to the landmarks."""
    rows = np.unique(sites["block"], return_index=True)[1]
    links = _search_links(
        sites.take(rows),
        outline.select(sites.column_names),
        columns,
        radii[fragment_idx[rows]],
    )
    landmark_radii = np.full(len(radii), np.inf)
    landmark_radii[np.unique(fragment_idx[rows])] = links["length"]
    return np.minimum(radii, landmark_radii)


def _sole_fragments(fragments: np.ndarray) -> np.ndarray:
    """Return the fragment id of each row, or -1 if the row contains multiple fragments."""
    return np.where(np.ptp(fragments, axis=1) == 0, fragments[:, 0], -1)


def _search_links(
    queries: pa.Table, targets: pa.Table, columns: Sequence[str], radii: np.ndarray
) -> pa.Table:
    """Return the length, target and query row of each query fragment's shortest link within ``radii``, in id order."""
    core_distances = np.asarray(queries["core"])
    query_fragments = np.asarray(queries["fragment"])
    fragments, best_rows, fragment_idx = np.unique(
        query_fragments, return_index=True, return_inverse=True
    )
    min_lengths = np.full(len(fragments), np.inf)
    if len(fragments) == 1:
        targets = targets.filter(np.asarray(targets["fragment"]) != fragments[0])
    if not len(targets) or (core_distances > radii).all():
        return pa.table(
            {
                "fragment": fragments,
                "length": min_lengths,
                "target": fragments,
                "row": best_rows,
            }
        )

    query_points, target_points = cells.build_search_blocks(queries, targets, columns)
    target_core_distances, target_fragments = (
        np.asarray(targets[name])[target_points.rows] for name in ("core", "fragment")
    )
    query_block_fragments = _sole_fragments(query_fragments[query_points.rows])
    target_block_fragments = _sole_fragments(target_fragments)
    min_core_distances = target_core_distances.min(axis=1)

    def current_radii(rows: np.ndarray) -> np.ndarray:
        limit = np.minimum(min_lengths[fragment_idx[rows]], radii[rows])
        return np.where(core_distances[rows] <= limit, limit, -1.0)

    def lower_bound(blocks: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        return np.where(
            (query_block_fragments[blocks] == target_block_fragments[boxes])
            & (target_block_fragments[boxes] >= 0),
            np.inf,
            min_core_distances[boxes],
        )

    best_lengths = np.full(len(query_fragments), np.inf)
    best_targets = query_fragments.copy()
    for rows, blocks in geometry.iter_nearest_boxes(
        query_points, target_points.boxes, current_radii, lower_bound
    ):
        lengths = geometry.distances(query_points, rows, target_points, blocks)
        endpoint_fragments = target_fragments[blocks]
        np.maximum(lengths, target_core_distances[blocks], out=lengths)
        np.putmask(lengths, endpoint_fragments == query_fragments[rows, None], np.inf)
        candidate_lengths = np.maximum(lengths.min(axis=1), core_distances[rows])
        np.minimum.at(min_lengths, fragment_idx[rows], candidate_lengths)
        is_shortest = candidate_lengths == min_lengths[fragment_idx[rows]]
        rows, candidate_lengths = rows[is_shortest], candidate_lengths[is_shortest]
        candidate_targets = np.where(
            lengths[is_shortest] <= candidate_lengths[:, None],
            endpoint_fragments[is_shortest],
            np.iinfo(np.int64).max,
        ).min(axis=1)
        is_better = (candidate_lengths < best_lengths[rows]) | (
            candidate_targets < best_targets[rows]
        )
        best_lengths[rows[is_better]], best_targets[rows[is_better]] = (
            candidate_lengths[is_better],
            candidate_targets[is_better],
        )

    tied_rows = np.flatnonzero(best_lengths == min_lengths[fragment_idx])
    ranked_rows = tied_rows[
        np.lexsort((best_targets[tied_rows], fragment_idx[tied_rows]))
    ]
    best_rows = ranked_rows[
        np.searchsorted(fragment_idx[ranked_rows], np.arange(len(fragments)))
    ]
    return pa.table(
        {
            "fragment": fragments,
            "length": min_lengths,
            "target": best_targets[best_rows],
            "row": best_rows,
        }
    )


def _select_shortest_links(
    weights_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return each fragment's ``size`` and its shortest link's ``length`` and ``target``, breaking ties by lowest target."""
    sizes_df = weights_df.groupBy("fragment").agg(F.sum("weight").alias("size"))
    shortest_links_df = candidates_df.groupBy("fragment").agg(
        F.min(F.struct("length", "target")).alias("link")
    )
    return sizes_df.join(shortest_links_df, "fragment").select(
        "fragment", "size", "link.*"
    )
