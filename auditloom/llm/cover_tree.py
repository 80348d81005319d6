"""Cover trees over unit vectors, with a dual-tree search for all pairs above a cosine threshold.

See Beygelzimer et al., "Cover trees for nearest neighbor" (2006), and Curtin et al.,
"Tree-independent dual-tree algorithms" (2013). Distances are Euclidean; for unit vectors they
decrease as cosine similarity increases.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from auditloom.llm import arrays

# A node covers the points in ``[start, end)``, and the first of them is its center. Its children
# are stored contiguously. A leaf has one point and no children.
NODE_DTYPE = np.dtype(
    [
        ("start", "i4"),
        ("end", "i4"),
        ("first_child", "i4"),
        ("children", "i4"),
        ("radius", "f8"),
    ]
)
# Safety margin for distance bounds, well above any floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """A cover tree stored as its points in tree order and its nodes, root first."""

    points: np.ndarray
    nodes: np.ndarray

    def below(self, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' children and child counts, treating a leaf as its own child."""
        records = self.nodes[node_ids]
        counts = np.maximum(records["children"], 1)
        first_child = np.where(
            records["children"] > 0, records["first_child"], node_ids
        )
        return arrays.concat_ranges(first_child, counts), counts


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree over unit vectors and return it with the input indices in tree order.

    A node at level i covers its points within radius 2**i. Its children, one of which shares its
    center, cover them within half that radius and are more than half that radius apart. Levels
    that produce no split are skipped.
    """
    order = np.arange(len(points))
    extents = [(0, len(points))]
    nodes = []
    for start, end in extents:
        first_child, radius = len(extents), 0.0
        if end - start > 1:
            members = points[order[start:end]]
            radius = cosine_to_distance((members @ members[0]).min())
            child_ids = _greedy_cover(members, radius)
            order[start:end] = order[start:end][np.argsort(child_ids, kind="stable")]
            offsets = (start + arrays.sizes_to_offsets(np.bincount(child_ids))).tolist()
            extents += zip(offsets, offsets[1:])
        nodes.append((start, end, first_child, len(extents) - first_child, radius))
    return CoverTree(points[order], np.array(nodes, NODE_DTYPE)), order


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a child using a greedy cover one level below that of ``radius``."""
    if radius < DISTANCE_TOLERANCE:
        return np.arange(len(points))
    child_radius = 2.0 ** (np.ceil(np.log2(radius)) - 1)
    covers = points @ points.T >= 1 - child_radius**2 / 2
    np.fill_diagonal(covers, True)
    child_ids = np.full(len(points), -1)
    num_children = 0
    for center in range(len(points)):
        if child_ids[center] < 0:
            child_ids[covers[center] & (child_ids < 0)] = num_children
            num_children += 1
    # Rounding can put a radius just above a power of two, where one child would cover everything.
    return child_ids if num_children > 1 else np.arange(len(points))


def find_linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple]:
    """Yield node pairs whose point pairs all meet ``min_cosine``, covering each match exactly once.

    A node pair is pruned if its covering balls are too far apart for any match, accepted if they
    are close enough for all points to match, and expanded otherwise. Only leaf pairs are tested
    directly against the cosine threshold.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        rows, columns, candidates = stack.pop()
        left_nodes = left.nodes[rows]
        right_nodes = right.nodes[columns]
        cosines = (
            left.points[left_nodes["start"]] @ right.points[right_nodes["start"]].T
        )
        leaf_masks = left_nodes["children"] == 0, right_nodes["children"] == 0
        for left_is_leaf, right_is_leaf in product((True, False), repeat=2):
            block_rows = np.flatnonzero(leaf_masks[0] == left_is_leaf)
            block_columns = np.flatnonzero(leaf_masks[1] == right_is_leaf)
            block = np.ix_(block_rows, block_columns)
            if left_is_leaf and right_is_leaf:
                accepted = candidates[block] & (cosines[block] >= min_cosine)
            else:
                distances = cosine_to_distance(cosines[block])
                radii = (
                    left_nodes["radius"][block[0]]
                    + right_nodes["radius"][block[1]]
                    + DISTANCE_TOLERANCE
                )
                accepted = candidates[block] & (distances + radii <= max_distance)
                to_expand = (
                    candidates[block] & (distances - radii <= max_distance) & ~accepted
                )
                if to_expand.any():
                    node_ids = rows[block_rows], columns[block_columns]
                    stack.append(_expand_nodes(left, right, *node_ids, to_expand))
            row, column = np.nonzero(accepted)
            yield rows[block_rows[row]], columns[block_columns[column]]


def _expand_nodes(
    left: CoverTree,
    right: CoverTree,
    rows: np.ndarray,
    columns: np.ndarray,
    to_expand: np.ndarray,
) -> tuple[np.ndarray, ...]:
    row_mask = to_expand.any(axis=1)
    column_mask = to_expand.any(axis=0)
    rows, row_counts = left.below(rows[row_mask])
    columns, column_counts = right.below(columns[column_mask])
    candidates = to_expand[np.ix_(row_mask, column_mask)]
    return (
        rows,
        columns,
        candidates.repeat(row_counts, axis=0).repeat(column_counts, axis=1),
    )


def find_point_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple]:
    """Yield all point pairs that meet ``min_cosine``, as index arrays into each tree's points."""
    for rows, columns in find_linked_nodes(left, right, min_cosine):
        (left_start, left_size), (right_start, right_size) = _extents(
            left, rows
        ), _extents(right, columns)
        match_counts = np.repeat(right_size, left_size)
        right_indices = arrays.concat_ranges(
            np.repeat(right_start, left_size), match_counts
        )
        yield np.repeat(
            arrays.concat_ranges(left_start, left_size), match_counts
        ), right_indices


def link_summary(
    left: CoverTree, right: CoverTree, weights: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's total neighbor weight in the other tree and its connected component.

    Points are indexed consecutively across both trees, and each component is labeled with its
    smallest index. Linked nodes are never expanded into point pairs.
    """
    prefix_sums = arrays.sizes_to_offsets(weights)
    num_points = len(weights)
    deltas = np.zeros(num_points + 1, np.int64)
    labels = np.arange(num_points)
    for rows, columns in find_linked_nodes(left, right, min_cosine):
        (left_start, left_size), (right_start, right_size) = _extents(
            left, rows
        ), _extents(right, columns)
        sides = (left_start, left_size), (right_start + len(left.points), right_size)
        for (start, size), (neighbor_start, neighbor_size) in (sides, sides[::-1]):
            weight = (
                prefix_sums[neighbor_start + neighbor_size]
                - prefix_sums[neighbor_start]
            )
            np.add.at(deltas, start, weight)
            np.subtract.at(deltas, start + size, weight)
            max_sizes = np.zeros(num_points, np.int64)
            np.maximum.at(max_sizes, start, size.astype(np.int64))
            centers = np.arange(num_points)
            _merge_components(
                labels,
                np.repeat(centers, max_sizes),
                arrays.concat_ranges(centers, max_sizes),
            )
        _merge_components(labels, sides[0][0], sides[1][0])
    return np.cumsum(deltas[:-1]), labels


def _extents(tree: CoverTree, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = tree.nodes["start"][node_ids]
    return start, tree.nodes["end"][node_ids] - start


def _merge_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge components along the given edges in place, labeling each with its smallest index."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]
