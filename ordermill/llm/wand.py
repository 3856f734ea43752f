"""Posting lists with block-max WAND search.

Follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with a
fixed threshold in place of the k-th best score. The results are identical to those of exhaustive
scoring.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
ROUNDING_TOLERANCE = 1e-9

# Number of coarse ("wide") blocks above each list's own blocks. All lists share their boundaries.
_WIDE_BLOCKS = 64


def spans(offsets: np.ndarray, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices and sizes of the selected lists in a flattened ragged array."""
    sizes = np.diff(offsets)[list_ids]
    shifts = offsets[list_ids] - (np.cumsum(sizes) - sizes)
    return np.repeat(shifts, sizes) + np.arange(sizes.sum()), sizes


class PostingLists:
    """An inverted index of each term's sorted items, their weights and per-block maximum weights."""

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, block_size=16
    ):
        """Build the index from arrays with one entry per posting. Term ids must be contiguous from 0."""
        order = np.lexsort((items, terms))
        terms = terms[order]
        items = items[order]
        weights = weights[order]
        starts = np.searchsorted(terms, np.arange(terms[-1] + 2))
        block_starts = np.flatnonzero(
            (np.arange(len(terms)) - starts[terms]) % block_size == 0
        )
        wide_keys = terms * _WIDE_BLOCKS + (items - items.min()) * _WIDE_BLOCKS // (
            np.ptp(items) + 1
        )
        wide_keys, wide_starts = np.unique(wide_keys, return_index=True)
        self._wide = wide_keys % _WIDE_BLOCKS
        self._wide_max = np.maximum.reduceat(weights, wide_starts)
        self._first_wide = np.searchsorted(wide_starts, starts)
        # Scalar indexing is several times faster on array.array than on NumPy arrays.
        self._term_max = array("d", np.maximum.reduceat(weights, starts[:-1]))
        self._starts = array("q", starts)
        self._items = array("q", items)
        self._weights = array("d", weights)
        self._first_block = array("q", np.searchsorted(block_starts, starts))
        self._block_last = array(
            "q", items[np.append(block_starts[1:], len(items)) - 1]
        )
        self._block_max = array("d", np.maximum.reduceat(weights, block_starts))

    def _block_bound(self, terms: Iterable[int], item: int) -> tuple[float, float]:
        """Return the score upper bound of the terms' blocks at ``item``, and the next block boundary."""
        upper_bound, next_boundary = 0.0, float("inf")
        for term in terms:
            end = self._first_block[term + 1]
            if (
                block := bisect_left(
                    self._block_last, item, self._first_block[term], end
                )
            ) < end:
                upper_bound += self._block_max[block]
                next_boundary = min(next_boundary, self._block_last[block] + 1)
        return upper_bound, next_boundary

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for items whose weights for ``terms`` sum to at least ``threshold``.

        The terms must be distinct and the threshold must be positive.
        """
        items, starts = self._items, self._starts
        cursors = [(items[starts[term]], term, starts[term]) for term in terms]
        while True:
            cursors.sort()
            # No item before the pivot is in enough lists to reach the threshold.
            upper_bound = 0.0
            for pivot, term, _ in cursors:
                if (
                    upper_bound := upper_bound + self._term_max[term]
                ) >= threshold - ROUNDING_TOLERANCE:
                    break
            else:
                return
            num_leading = bisect_left(cursors, (pivot + 1,))
            leading, cursors = cursors[:num_leading], cursors[num_leading:]
            upper_bound, next_boundary = self._block_bound(
                (term for _, term, _ in leading), pivot
            )
            if upper_bound < threshold - ROUNDING_TOLERANCE:
                target = min(next_boundary, cursors[0][0]) if cursors else next_boundary
            elif leading[0][0] < pivot:
                target = pivot
            else:
                if (
                    score := sum(self._weights[pos] for _, _, pos in leading)
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for _, term, pos in leading:
                if (pos := bisect_left(items, target, pos, starts[term + 1])) < starts[
                    term + 1
                ]:
                    cursors.append((items[pos], term, pos))

    def search_all(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run :meth:`search` for a batch of queries, given sorted ``query_ids`` with one entry per term.

        Wide-block upper bounds are summed for all queries at once, which prunes most queries entirely.
        """
        unique_ids, query_starts, query_indices = np.unique(
            query_ids, return_index=True, return_inverse=True
        )
        blocks, sizes = spans(self._first_wide, terms)
        block_keys = np.repeat(query_indices, sizes) * _WIDE_BLOCKS + self._wide[blocks]
        candidates = np.flatnonzero(
            np.bincount(block_keys, self._wide_max[blocks])
            >= threshold - ROUNDING_TOLERANCE
        )
        offsets = np.append(query_starts, len(terms))
        for query in np.unique(candidates // _WIDE_BLOCKS):
            query_terms = terms[offsets[query] : offsets[query + 1]].tolist()
            yield from (
                (unique_ids[query], *hit) for hit in self.search(query_terms, threshold)
            )
