import math

import numpy as np
import pytest

from patronage.llm.embeddings import cluster_similar_vectors
from patronage.llm.subspaces import Subspaces, range_join
from tests.llm.corpora import smallest_reachable, create_corpus_df
from tests.support import assert_rows_equal


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ direction * direction
    return cosine * direction + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.mark.parametrize(("dims", "kind"), [(20, "float"), (3, "double")])
def test_clusters_match_all_pairs_comparison(spark, dims, kind):
    rng = np.random.default_rng(dims)
    vectors = list(rng.normal(size=(60, dims)))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.95, 1))
        * rng.uniform(0.1, 9)
        for _ in range(90)
    ]
    for step in range(40):
        vectors.append(
            make_vector_at_cosine(rng, vectors[-1], 0.95001 if step % 7 else 0.94999)
        )
    matrix = np.array(vectors + vectors[:5] + vectors[3:5], np.float32).astype(float)
    ids = rng.permutation(len(matrix)).tolist()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    roots = smallest_reachable(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(is_similar)]
    )
    expected = [
        (i, int(count) - 1, roots[i], roots[i] == i)
        for i, count in zip(ids, is_similar.sum(axis=1), strict=True)
    ]

    first_vector = matrix[0].tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * dims,
        *([value, *first_vector[1:]] for value in (None, math.nan, math.inf)),
    ] * 2
    edge_case_rows = list(enumerate([*invalid_vectors, [*first_vector, 0.0]], 1000))
    rows = [
        *zip(ids, matrix.tolist(), strict=True),
        *edge_case_rows,
        (None, first_vector),
    ]
    clusters_df = cluster_similar_vectors(
        create_corpus_df(spark, rows, f"vec_id long, embedding array<{kind}>"),
        cell_rows=12,
    )
    assert_rows_equal(
        clusters_df,
        [
            *expected,
            *[(i, 0, i, True) for i, _ in edge_case_rows],
            (None, 0, None, True),
        ],
    )


def test_subspace_blocking_prunes_nearly_all_dissimilar_pairs():
    vectors = np.random.default_rng(0).normal(size=(1500, 64))
    indices = np.arange(1500)
    subspaces = Subspaces(vectors, 0.95, block_dims=8, depth=0, seed=1)
    blocks = zip(subspaces.project(vectors), subspaces.budgets, strict=True)
    pair_batches = [
        pairs
        for projection, threshold in blocks
        for pairs in range_join(projection, indices, indices, threshold)
    ]
    n_candidates = sum(
        (mask & (left[:, None] < right)).sum() for left, right, mask in pair_batches
    )
    assert 0 < n_candidates < 0.001 * 1500**2 / 2
