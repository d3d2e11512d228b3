import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa

from patronage.llm.batches import rebatch_by_key
from patronage.llm.components import LINK_SCHEMA, connected_components
from patronage.llm.tiles import assign_tiles
from patronage.runtime import create_local_dataframe
from tests.llm.corpora import smallest_reachable
from tests.support import assert_rows_equal, collect_rows


def test_connected_components_handles_chain_and_star_graphs_across_partitions(
    scattered,
):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (9000, leaf) for leaf in range(1000, 1300)
    ] * 2
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_dataframe(scattered, edges, LINK_SCHEMA)
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_tiles_have_bounded_size_and_cover_each_probe_target_pair_once(spark):
    rows = [(1, node, node % 3 == 0) for node in range(700)] + [
        (2, 5, True),
        (2, 6, False),
        (3, 7, False),
    ]
    tiled_df = assign_tiles(
        create_local_dataframe(spark, rows, "bucket long, node long, resident boolean"),
        tile_rows=100,
    )
    probes = defaultdict(list)
    targets = defaultdict(list)
    for bucket, node, _, tile, is_probe, is_target in collect_rows(tiled_df):
        probes[bucket, tile] += [node] * is_probe
        targets[bucket, tile] += [node] * is_target
    pair_counts = Counter(
        (key[0], *pair) for key in probes for pair in product(probes[key], targets[key])
    )
    assert pair_counts == Counter(
        (a[0], a[1], b[1]) for a, b in product(rows, rows) if a[0] == b[0] and b[2]
    )
    assert max(map(len, [*probes.values(), *targets.values()])) <= 130


def test_rebatch_by_key_never_splits_a_key_across_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 4, 4, 5]
    batches = pa.table({"key": keys}).to_batches(2)
    keys_per_batch = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", min_rows=3)
    ]
    assert sum(keys_per_batch, []) == keys and len(keys_per_batch) > 1
    assert all(first[-1] != second[0] for first, second in pairwise(keys_per_batch))
