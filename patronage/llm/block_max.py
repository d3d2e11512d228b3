"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from patronage.llm.ragged import offsets_to_row_indices, ranges, slice_by_budget

_QUERY_TERMS_PER_BATCH = 8192


class SparseRows(NamedTuple):
    """Sparse vectors with positive weights in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of consecutive rows and stores each block's maximum weight.

    The maxima give an upper bound on the score of any row in a block. A query scans blocks in descending order
    of bound and stops once the bound is below its k-th best score, so pruning never changes the result.
    """

    def __init__(
        self, vectors: SparseRows, term_count: int, block_rows: int = 64
    ) -> None:
        self._block_rows = block_rows
        self._blocks = max(-(-(len(vectors.offsets) - 1) // block_rows), 1)
        rows = offsets_to_row_indices(vectors.offsets)
        term_block_ids = (
            vectors.terms.astype(np.int64) * self._blocks + rows // block_rows
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._lanes = rows[order] % block_rows
        self._weights = vectors.weights[order]
        self._starts = np.searchsorted(
            term_block_ids[order], np.arange(term_count * self._blocks + 1)
        )
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, vectors.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the ``k`` rows with the largest positive dot product for each query.

        Results are sorted by descending score, then ascending row index, and padded with row -1 and score 0.
        """
        lengths = np.diff(queries.offsets)
        top_rows = np.full((len(lengths), k), -1)
        top_scores = np.zeros((len(lengths), k))
        non_empty_ids = np.flatnonzero(lengths)
        for chunk in slice_by_budget(lengths[non_empty_ids], _QUERY_TERMS_PER_BATCH):
            query_ids = non_empty_ids[chunk]
            upper_bounds = self._bounds(queries, query_ids)
            for blocks in np.argsort(-upper_bounds, axis=1).T:
                upper_bound = upper_bounds[np.arange(len(query_ids)), blocks]
                if not (
                    can_improve := (upper_bound > 0)
                    & (upper_bound >= top_scores[query_ids, -1])
                ).any():
                    break
                scores = self._score_blocks(
                    queries, query_ids[can_improve], blocks[can_improve]
                )
                meets_threshold = (
                    scores.max(axis=1) >= top_scores[query_ids[can_improve], -1]
                )
                active_ids = query_ids[can_improve][meets_threshold]
                blocks = blocks[can_improve][meets_threshold]
                scores = np.hstack([top_scores[active_ids], scores[meets_threshold]])
                candidate_rows = np.hstack(
                    [
                        top_rows[active_ids],
                        blocks[:, None] * self._block_rows
                        + np.arange(self._block_rows),
                    ]
                )
                top_idx = np.lexsort((candidate_rows, -scores))[:, :k]
                top_rows[active_ids], top_scores[active_ids] = (
                    np.take_along_axis(array, top_idx, 1)
                    for array in (candidate_rows, scores)
                )
        return top_rows, top_scores

    def _bounds(self, queries: SparseRows, query_ids: np.ndarray) -> np.ndarray:
        query_idx, entry_idx = _get_entry_indices(queries, query_ids)
        term_bounds = (
            queries.weights[entry_idx, None] * self._maxima[queries.terms[entry_idx]]
        )
        # Allow a margin for floating-point error, since scores are summed in a different order.
        return np.add.reduceat(
            term_bounds, np.searchsorted(query_idx, np.arange(len(query_ids)))
        ) * (1 + 1e-9)

    def _score_blocks(
        self, queries: SparseRows, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each selected query with every row in its block."""
        query_idx, entry_idx = _get_entry_indices(queries, query_ids)
        term_block_ids = (
            queries.terms[entry_idx].astype(np.int64) * self._blocks + blocks[query_idx]
        )
        counts = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = ranges(self._starts[term_block_ids], counts)
        score_idx = (
            np.repeat(query_idx * self._block_rows, counts) + self._lanes[postings]
        )
        products = (
            np.repeat(queries.weights[entry_idx], counts) * self._weights[postings]
        )
        return np.bincount(
            score_idx, products, len(query_ids) * self._block_rows
        ).reshape(len(query_ids), -1)


def _get_entry_indices(
    vectors: SparseRows, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of the selected rows, return its row's index in ``row_ids`` and its index in the flat arrays."""
    lengths = vectors.offsets[row_ids + 1] - vectors.offsets[row_ids]
    return np.repeat(np.arange(len(row_ids)), lengths), ranges(
        vectors.offsets[row_ids], lengths
    )
