"""Vantage-point trees over 64-bit fingerprints, built and searched within a single task.

A node partitions its points by Hamming distance from a vantage point. By the triangle inequality,
two points within ``SLACK`` of each other differ by at most ``SLACK`` in that distance. The inner
branch therefore overlaps the outer one by that much, and no other cross-branch pair can match.

Distances over all 64 bits concentrate around 32, where a slack of 4 would put most points in both
branches. Each tree therefore compares one block of the bits. Two fingerprints that differ in at
most ``k`` bits differ in at most one bit of some block out of ``k // 2 + 1``, so a forest of one
tree per block, each with a slack of 1, finds every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLACK = 1
LEAF_SIZE = 768
VANTAGE_CANDIDATES = 16
SPLIT_SAMPLE_SIZE = 2048
# Splitting duplicates points, so only split if the branches keep at most this fraction of the pairs.
MAX_PAIR_SHARE = 0.9
COMPARISONS_PER_STEP = 1 << 20


def block_masks(max_distance: int) -> list[np.uint64]:
    """Return the bit mask for each tree in the forest."""
    n_blocks = max_distance // (SLACK + 1) + 1
    return [
        np.uint64(sum(1 << bit for bit in range(block, 64, n_blocks)))
        for block in range(n_blocks)
    ]


def _sample_evenly(points: np.ndarray, max_samples: int) -> np.ndarray:
    return points[:: -(-len(points) // max_samples)]


def _find_best_split(
    points: np.ndarray, mask: np.uint64
) -> tuple[np.uint64, int] | None:
    """Return the vantage point and radius that prune the most pairs, or None if too few are."""
    points, vantages = _sample_evenly(points, SPLIT_SAMPLE_SIZE), _sample_evenly(
        points, VANTAGE_CANDIDATES
    )
    distances = np.bitwise_count((vantages[:, None] ^ points) & mask)
    distance_cdf = np.cumsum(
        [np.bincount(row, minlength=65) for row in distances], axis=1
    ) / len(points)
    pair_share = distance_cdf[:, SLACK:] ** 2 + (1 - distance_cdf[:, :-SLACK]) ** 2
    best_index, radius = np.unravel_index(pair_share.argmin(), pair_share.shape)
    return (
        (vantages[best_index], int(radius))
        if pair_share.min() <= MAX_PAIR_SHARE
        else None
    )


def iter_leaves(
    points: np.ndarray, mask: np.uint64, sample: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Build a tree from ``sample`` and yield the indices of the ``points`` in each leaf.

    The tree depends only on ``sample``, so tasks that share it get the same leaves in the same order.
    """
    stack = [(sample, np.arange(len(points)))]
    while stack:
        sample, indices = stack.pop()
        split = _find_best_split(sample, mask) if len(sample) > leaf_size else None
        if split is None:
            yield indices
            continue
        vantage, radius = split
        sample_dists = np.bitwise_count((sample ^ vantage) & mask)
        point_dists = np.bitwise_count((points[indices] ^ vantage) & mask)
        stack.append(
            (
                sample[sample_dists <= radius + SLACK],
                indices[point_dists <= radius + SLACK],
            )
        )
        stack.append((sample[sample_dists > radius], indices[point_dists > radius]))


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of linked indices in place. Each root is its set's smallest index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_leaf_components(points: np.ndarray, max_distance: int) -> np.ndarray:
    roots = np.arange(len(points))
    batch_size = 1 + COMPARISONS_PER_STEP // max(len(points), 1)
    for start in range(0, len(points), batch_size):
        distances = np.bitwise_count(
            points[start : start + batch_size, None] ^ points[start:]
        )
        left, right = np.divmod(
            np.flatnonzero(distances <= max_distance), distances.shape[1]
        )
        _union_groups(roots, start + left, start + right)
    return roots


def find_tree_components(
    points: np.ndarray, mask: np.uint64, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each point's connected component, using this tree's matches."""
    leaves = list(iter_leaves(points, mask, points, LEAF_SIZE))
    leaf_roots = [
        leaf[_find_leaf_components(points[leaf], max_distance)] for leaf in leaves
    ]
    roots = np.arange(len(points))
    _union_groups(roots, np.concatenate(leaves), np.concatenate(leaf_roots))
    return roots
