"""Exact top-k search over sparse non-negative vectors with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

BLOCK_ROWS = 64

_INITIAL_BLOCKS = 8
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """Inverted index that splits posting lists every ``block_rows`` rows and stores each segment's maximum weight.

    The segment maxima of the query terms give an upper bound on the dot product of any row in a block. Blocks are
    scored in descending order of this bound, stopping once all remaining bounds are below the k-th best score.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_rows: int = BLOCK_ROWS,
    ):
        order = np.lexsort((rows, terms))
        terms, (blocks, offsets) = terms[order], np.divmod(rows[order], block_rows)
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self.block_rows = block_rows
        self._places = offsets.astype(np.int32)
        self._weights = weights[order]
        self._cut_terms = terms[starts].astype(np.int64)
        self._cut_blocks = blocks[starts].astype(np.int64)
        self._cut_starts = np.append(starts, len(order))
        self._cut_maxima = np.maximum.reduceat(self._weights, starts)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows by positive dot product, their scores, and the number of blocks scored.

        Ties are broken by lowest row index.
        """
        segments, sizes = _expand_ranges(
            *(
                np.searchsorted(self._cut_terms, terms, side)
                for side in ("left", "right")
            )
        )
        query_weights = np.repeat(weights, sizes)
        blocks = self._cut_blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._cut_maxima[segments])
        pending = np.flatnonzero(upper_bounds)
        pending = pending[np.argsort(-upper_bounds[pending])]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        num_scored = 0
        while len(pending):
            batch = pending[: _INITIAL_BLOCKS + 3 * num_scored]
            pending = pending[len(batch) :]
            num_scored = num_scored + len(batch)
            slots = np.full(len(upper_bounds), -1)
            slots[batch] = np.arange(len(batch))
            batch_scores = self._products(segments, query_weights, slots[blocks])
            hits = np.flatnonzero(
                batch_scores >= scores[-1] if len(rows) == k else batch_scores
            )
            rows = np.append(
                rows,
                batch[hits // self.block_rows] * self.block_rows
                + hits % self.block_rows,
            )
            scores = np.append(scores, batch_scores[hits])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - _ROUNDING_TOLERANCE
                ]
        return rows, scores, num_scored

    def _products(
        self, segments: np.ndarray, query_weights: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Compute row dot products for the blocks with a non-negative slot, concatenated in slot order."""
        selected = np.flatnonzero(slots >= 0)
        postings, sizes = _expand_ranges(
            self._cut_starts[segments[selected]],
            self._cut_starts[segments[selected] + 1],
        )
        positions = (
            np.repeat(slots[selected] * self.block_rows, sizes) + self._places[postings]
        )
        return np.bincount(
            positions,
            np.repeat(query_weights[selected], sizes) * self._weights[postings],
        )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the half-open ranges, and the length of each range."""
    lengths = stops - starts
    offsets = np.repeat(stops - np.cumsum(lengths), lengths)
    return offsets + np.arange(len(offsets)), lengths
