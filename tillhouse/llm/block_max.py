"""Exact top-k inner product search with a block-max inverted index (Ding and Suel, 2011; Mallia et al., 2024)."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.sparse import SparseVectors, spans


class BlockMaxIndex:
    """Inverted index of non-negative vectors that stores each term's maximum weight per ``block_size`` vectors.

    The maxima give an upper bound on the score of any vector in a block. A query scans blocks in descending bound
    order and stops at the first that cannot beat its k-th result, so the results match a brute-force search.
    """

    def __init__(self, vectors: SparseVectors, num_features: int, block_size: int = 64):
        self._block_size = block_size
        self._blocks = max(1, -(-vectors.count // block_size))
        term_order = np.argsort(vectors.features, kind="stable")
        blocks, self._places = np.divmod(vectors.rows[term_order], block_size)
        self._weights = vectors.values[term_order]
        self._posting_keys = vectors.features[term_order] * self._blocks + blocks
        run_keys, run_starts = np.unique(self._posting_keys, return_index=True)
        self._run_blocks = run_keys % self._blocks
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._first_runs = np.searchsorted(
            run_keys, np.arange(num_features + 1) * self._blocks
        )

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and inner products of each query's top ``k`` vectors, highest score first.

        Ties go to the lower index. If fewer than ``k`` vectors share a term with the query, the results are padded
        with index -1 and score zero.
        """
        upper_bounds = self._bounds(queries)
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        top_ids = np.full((queries.count, k), -1)
        top_scores = np.zeros((queries.count, k))
        active = np.arange(queries.count)
        for rank in range(self._blocks):
            blocks = block_order[active, rank]
            bound = upper_bounds[active, blocks]
            cutoff = top_scores[active, -1]
            can_improve = (bound > cutoff) | (
                (bound == cutoff) & (blocks * self._block_size < top_ids[active, -1])
            )
            active = active[can_improve]
            blocks = blocks[can_improve]
            if not len(active):
                break
            ids = np.hstack(
                [
                    top_ids[active],
                    blocks[:, None] * self._block_size + np.arange(self._block_size),
                ]
            )
            scores = np.hstack(
                [top_scores[active], self.block_products(queries.take(active), blocks)]
            )
            best = np.lexsort((ids, -scores))[:, :k]
            top_ids[active], top_scores[active] = np.take_along_axis(
                ids, best, 1
            ), np.take_along_axis(scores, best, 1)
        return top_ids, top_scores

    def block_products(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query ``i`` with every vector in block ``blocks[i]``."""
        keys = queries.features * self._blocks + blocks[queries.rows]
        entries, postings = spans(
            *(
                np.searchsorted(self._posting_keys, keys, side)
                for side in ("left", "right")
            )
        )
        return _accumulate_scores(
            queries,
            entries,
            self._places[postings],
            self._weights[postings],
            self._block_size,
        )

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        entries, runs = spans(
            self._first_runs[queries.features], self._first_runs[queries.features + 1]
        )
        return _accumulate_scores(
            queries,
            entries,
            self._run_blocks[runs],
            self._run_maxima[runs],
            self._blocks,
        )


def _accumulate_scores(
    queries: SparseVectors,
    entries: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> np.ndarray:
    """Sum bounds or inner products in the same term order, so rounding cannot push a bound below a score."""
    flat_indices = queries.rows[entries] * width + columns
    return np.bincount(
        flat_indices, queries.values[entries] * weights, queries.count * width
    ).reshape(queries.count, width)
