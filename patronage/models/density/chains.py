"""Root resolution by pointer jumping. Each chain of edges ends in two fragments that point to each other."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import salted_lookup_join
from patronage.runtime import materialize

LINKS_PER_TASK = 100_000
_PASSTHROUGH_COLUMNS = ("fragment", "size", "length")
_POINTER_SCHEMA = (
    "fragment long, size long, length double, target long, root long, settled boolean"
)


def with_roots(
    links: DataFrame, max_edges: int, cell_count: int
) -> tuple[DataFrame, int]:
    """Return the edges with ``target`` replaced by their chain's ``root``, along with the edge count.

    The root is the lower fragment ID in the chain's terminal 2-cycle. Paths are first compressed locally
    within ranges of neighbouring cells. Pointers that leave their range then use pointer jumping until
    they reach the cycle. Each pointer tracks the lower ID of the last two fragments on its path.
    """
    cells_per_range = max(1, math.floor(cell_count * LINKS_PER_TASK / max_edges))
    cell_ranges = links.withColumn(
        "run", F.floor(F.shiftright("fragment", 32) / cells_per_range)
    ).groupBy("run")
    pointers = materialize(
        cell_ranges.applyInArrow(_compress_local_paths, _POINTER_SCHEMA)
    )
    while True:
        converged, edge_count = pointers.agg(F.every("settled"), F.count("*")).first()
        if converged:
            return pointers.select(*_PASSTHROUGH_COLUMNS, "root"), edge_count
        next_hops = pointers.selectExpr(
            "fragment AS target", "struct(target, root, settled) AS ahead"
        )
        settled_expr = "ahead.settled OR ahead.target = fragment AS settled"
        # Salt the join to handle skew: long chains converge, so many pointers may share a target.
        joined_df = salted_lookup_join(pointers, next_hops, ["target"])
        pointers = materialize(
            joined_df.selectExpr(
                *_PASSTHROUGH_COLUMNS, "ahead.target", "ahead.root", settled_expr
            )
        )


def _compress_local_paths(links: pa.Table) -> pa.Table:
    """Point each fragment at the target of its chain's last edge within this cell range."""
    links = links.sort_by("fragment")
    fragments = np.asarray(links["fragment"])
    targets = np.asarray(links["target"])
    next_rows = np.searchsorted(fragments, targets) % len(fragments)
    is_local = fragments[next_rows] == targets
    in_cycle = is_local & (targets[next_rows] == fragments)
    last_rows = np.where(is_local & ~in_cycle, next_rows, np.arange(len(fragments)))
    while (last_rows[last_rows] != last_rows).any():
        last_rows = last_rows[last_rows]
    roots = np.minimum(fragments, targets)
    pointers = {
        "target": targets[last_rows],
        "root": roots[last_rows],
        "settled": in_cycle[last_rows],
    }
    return pa.table({name: links[name] for name in _PASSTHROUGH_COLUMNS} | pointers)
