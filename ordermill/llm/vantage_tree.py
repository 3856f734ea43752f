"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

A node computes its points' distances to one vantage point and splits them at a radius. By the
triangle inequality, two points within ``reach`` of each other differ by at most ``reach`` in that
distance, so the inner branch also includes the points up to ``reach`` beyond the radius. Every
close pair is then contained in a single branch, and no cross-branch comparisons are needed.

In a very tight cluster, points are nearly equidistant and no radius separates them. The node then
partitions the bits into ``reach + 1`` blocks instead: a close pair must match on at least one.

The top of a tree routes fingerprints to shards. Each shard then builds its own tree in its task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from random import Random

import numpy as np

LEAF_SIZE = 256

_NUM_CANDIDATES = 3
_BUCKET_BITS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A split must reduce the pairwise comparisons to at most this fraction.
_MAX_SPLIT_COST_RATIO = 0.9


@dataclass(frozen=True)
class _VantageSplit:
    vantage: np.uint64
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> list[np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return [distances <= self.radius + self.reach, distances > self.radius]


@dataclass(frozen=True)
class _BitBlockSplit:
    masks: tuple[np.uint64, ...]

    def branches(self, points: np.ndarray) -> list[np.ndarray]:
        buckets_per_mask = [
            (points & mask) * _HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)
            for mask in self.masks
        ]
        return [
            buckets == bucket_id
            for buckets in buckets_per_mask
            for bucket_id in range(2**_BUCKET_BITS)
        ]


Split = _VantageSplit | _BitBlockSplit
Tree = int | tuple[Split, list["Tree"]]


def _find_best_vantage_split(
    points: np.ndarray, reach: int
) -> tuple[float, _VantageSplit]:
    """Return the comparison cost and split for the best of a few candidate vantage points."""
    candidates = []
    for vantage in points[:: -(-len(points) // _NUM_CANDIDATES)]:
        cum_counts = np.cumsum(
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + reach)
        )
        costs = (
            cum_counts[reach : 65 + reach] ** 2.0
            + (len(points) - cum_counts[:65]) ** 2.0
        )
        # Pick the most balanced radius. An extreme one also saves comparisons but degenerates the tree.
        radius = int(
            np.argmin(
                np.maximum(
                    cum_counts[reach : 65 + reach], len(points) - cum_counts[:65]
                )
            )
        )
        candidates.append((costs[radius], _VantageSplit(vantage, radius, reach)))
    return min(candidates, key=lambda candidate: candidate[0])


def _build_bit_block_split(
    points: np.ndarray, reach: int
) -> tuple[float, _BitBlockSplit]:
    varying_mask = int(np.bitwise_or.reduce(points ^ points[0]))
    bits = [1 << position for position in range(64) if varying_mask >> position & 1]
    # Reshuffle at each node: the blocks that produced a branch can't split it any further.
    Random(len(points)).shuffle(bits)
    split = _BitBlockSplit(
        tuple(np.uint64(sum(bits[n :: reach + 1])) for n in range(reach + 1))
    )
    return (
        sum(np.count_nonzero(branch) ** 2.0 for branch in split.branches(points)),
        split,
    )


def _choose_split(points: np.ndarray, reach: int, leaf_size: int) -> Split | None:
    if len(points) > leaf_size:
        for build_split in (_find_best_vantage_split, _build_bit_block_split):
            cost, split = build_split(points, reach)
            if cost <= _MAX_SPLIT_COST_RATIO * len(points) ** 2:
                return split
    return None


def grow(points: np.ndarray, reach: int, leaf_size: int) -> Tree:
    """Build a tree that splits ``points`` into numbered leaves. It is exact for unseen points too."""
    leaf_ids = count()

    def build_node(node_points: np.ndarray) -> Tree:
        if (split := _choose_split(node_points, reach, leaf_size)) is None:
            return next(leaf_ids)
        return split, [
            build_node(node_points[branch]) for branch in split.branches(node_points)
        ]

    return build_node(points)


def route_to_leaves(tree: Tree, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Route ``points`` through the tree, yielding the id and points of each non-empty leaf."""
    if isinstance(tree, int):
        yield tree, points
        return
    split, children = tree
    for child, branch in zip(children, split.branches(points)):
        if branch.any():
            yield from route_to_leaves(child, points[branch])


def find_close_pairs(
    points: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of distinct ``points`` within ``reach``, in batches. Pairs may repeat."""
    stack = [points]
    while stack:
        node_points = stack.pop()
        if split := _choose_split(node_points, reach, LEAF_SIZE):
            stack += [node_points[branch] for branch in split.branches(node_points)]
            continue
        for start in range(0, len(node_points), LEAF_SIZE):
            block = node_points[start : start + LEAF_SIZE]
            remaining = node_points[start:]
            rows, columns = np.nonzero(
                np.bitwise_count(block[:, None] ^ remaining) <= reach
            )
            if (upper_triangle := columns > rows).any():
                yield block[rows[upper_triangle]], remaining[columns[upper_triangle]]
