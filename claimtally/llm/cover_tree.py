"""Cover trees over a block of integer vectors, with dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and Ram, "Dual-tree
fast exact max-kernel search" (2014). Small subtrees are stored as leaves and scored with one matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

from claimtally.llm.words import sizes_to_offsets, enumerate_runs

NO_SCORE = np.iinfo(np.int64).min

_EXPANSION_FACTOR = 1.3
_POINT_BATCH_SIZE = 2048


class CoverTree(NamedTuple):
    """A cover tree rooted at node 0. Each node covers ``size`` points from ``start``; the first is its centre."""

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_size: int, max_children: int = 32
) -> CoverTree:
    """Build a cover tree top-down.

    A node's children cover it and are separated by more than the next scale. The first child shares its centre.
    In high dimensions, covering a node at the next scale can require nearly all of its points. Fan-out is then
    capped at ``max_children``, and the children, which store their measured radii, complete that scale recursively.
    """
    coordinates = points.astype(np.float64)
    order = np.arange(len(ids))
    norms = np.linalg.norm(coordinates, axis=1)
    spans, nodes = [(0, len(ids))], []
    for start, size in spans:
        indices = order[start : start + size]
        node_points = coordinates[indices]
        min_distances = _distances(node_points, node_points[0])
        radius = min_distances.max()
        nearest = np.zeros(size, np.int64)
        n_children = 0
        if size > leaf_size and radius > 0:
            n_children = 1
            while (
                min_distances.max() > radius / _EXPANSION_FACTOR
                and n_children < max_children
            ):
                distances = _distances(node_points, node_points[min_distances.argmax()])
                nearest[distances < min_distances] = n_children
                min_distances = np.minimum(min_distances, distances)
                n_children = n_children + 1
            indices[:] = indices[np.lexsort([min_distances, nearest])]
            sizes = np.bincount(nearest)
            spans += zip(start + sizes_to_offsets(sizes), sizes)
        nodes.append(
            (
                start,
                size,
                radius,
                norms[indices].max(),
                len(spans) - n_children,
                n_children,
            )
        )
    return CoverTree(ids[order], points[order], *map(np.array, zip(*nodes)))


def assign_leaves(tree: CoverTree, points: np.ndarray) -> np.ndarray:
    """Assign each point to a leaf by greedily descending to the child with the nearest centre."""
    leaves = np.zeros(len(points), np.int64)
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        leaves[rows] = node
        if tree.n_children[node]:
            children = tree.first_child[node] + np.arange(tree.n_children[node])
            origin = tree.points[tree.start[node]].astype(float)
            centres = tree.points[tree.start[children]] - origin
            nearest = (
                2 * (points[rows] - origin) @ centres.T
                - (centres * centres).sum(axis=1)
            ).argmax(axis=1)
            stack += [
                (children[child], rows[nearest == child])
                for child in np.unique(nearest)
            ]
    return leaves


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    range_indices, offsets = enumerate_runs(sizes)
    return starts[range_indices] + offsets


class Search:
    """Tracks the top ``k`` matches for each point in a query tree. Each data tree searched tightens the bounds.

    ``floors`` are known lower bounds on each point's kth-best score. Matches scoring below them are discarded.
    """

    def __init__(
        self,
        queries: CoverTree,
        k: int,
        exclude_own: bool,
        floors: np.ndarray | int = NO_SCORE,
    ):
        self.queries = queries
        self.k = k
        self.exclude_own = exclude_own
        self.floors = np.full(len(queries.ids), floors)
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.n_compared = 0

    def search(self, data: CoverTree) -> None:
        """Run a dual-tree traversal, pairing each query node with its frontier of unpruned data nodes."""
        queries = self.queries
        stack = [(0, np.array([0]))]
        while stack:
            node, frontier = stack.pop()
            if not queries.n_children[node]:
                self._finish(node, data, frontier)
                continue
            frontier = self._prune(node, data, frontier)
            while (
                expand := (data.n_children[frontier] > 0)
                & (data.radius[frontier] >= queries.radius[node])
            ).any():
                frontier = self._prune(
                    node,
                    data,
                    np.append(
                        frontier[~expand], self._children(data, frontier[expand])
                    ),
                )
            if len(frontier):
                stack += [
                    (child, frontier)
                    for child in self._children(queries, np.array([node]))
                ]

    def reachable(self, data: CoverTree, nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that may still contain a match, pruning per query leaf and then per query point."""
        is_reachable = np.zeros(len(data.start), bool)
        for leaf in np.flatnonzero(self.queries.n_children == 0):
            rows = self._rows(leaf)
            frontier = self._prune(leaf, data, nodes[~is_reachable[nodes]])
            centres = data.points[data.start[frontier]].astype(float).T
            for start in range(rows.start, rows.stop, _POINT_BATCH_SIZE):
                batch = slice(start, min(start + _POINT_BATCH_SIZE, rows.stop))
                points = self.queries.points[batch].astype(float)
                slack = np.outer(
                    np.linalg.norm(points, axis=1),
                    data.radius[frontier] + 1e-9 * data.longest[frontier],
                )
                upper_bounds = np.maximum(points @ centres + slack, NO_SCORE)
                is_reachable[frontier] |= (
                    upper_bounds >= self.floors[batch, None]
                ).any(axis=0)
        return np.flatnonzero(is_reachable)

    @staticmethod
    def _children(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
        return _expand_ranges(tree.first_child[nodes], tree.n_children[nodes])

    def _rows(self, node: int) -> slice:
        return slice(
            self.queries.start[node], self.queries.start[node] + self.queries.size[node]
        )

    def _prune(self, node: int, data: CoverTree, frontier: np.ndarray) -> np.ndarray:
        """Return the data nodes that could tie or beat the query node's lowest kth-best score, in best-first order."""
        queries = self.queries
        centre = queries.points[queries.start[node]].astype(float)
        centres = data.points[data.start[frontier]].astype(float)
        radius = queries.radius[node]
        radii = data.radius[frontier]
        ball_bounds = (
            centres @ centre
            + radius * np.linalg.norm(centres, axis=1)
            + radii * (np.linalg.norm(centre) + radius)
        )
        norm_bounds = queries.longest[node] * data.longest[frontier]
        upper_bounds = np.minimum(ball_bounds, norm_bounds) + 1e-9 * norm_bounds
        is_candidate = (
            np.maximum(upper_bounds, NO_SCORE) >= self.floors[self._rows(node)].min()
        )
        return frontier[is_candidate][np.argsort(-ball_bounds[is_candidate])]

    def _finish(self, leaf: int, data: CoverTree, frontier: np.ndarray) -> None:
        """Expand or score data nodes best-first, in growing batches, until the frontier is empty."""
        batch_size = 1
        while len(frontier := self._prune(leaf, data, frontier)):
            batch = frontier[:batch_size]
            leaves = batch[data.n_children[batch] == 0]
            point_indices = _expand_ranges(data.start[leaves], data.size[leaves])
            for start in range(0, len(point_indices), _POINT_BATCH_SIZE):
                self._compare(
                    self._rows(leaf),
                    data,
                    point_indices[start : start + _POINT_BATCH_SIZE],
                )
            frontier = np.append(frontier[batch_size:], self._children(data, batch))
            batch_size += len(leaves)

    def _compare(self, rows: slice, data: CoverTree, point_indices: np.ndarray) -> None:
        left = self.queries.points[rows]
        right = data.points[point_indices].T
        ids = data.ids[point_indices]
        if self.queries.longest[0] * data.longest[0] < 2**52:
            scores = (left.astype(float) @ right.astype(float)).astype(np.int64)
        else:
            scores = (
                (left.astype(object) @ right.astype(object))
                .clip(NO_SCORE + 1, -(NO_SCORE + 1))
                .astype(np.int64)
            )
        self.n_compared += scores.size
        if self.exclude_own:
            scores[self.queries.ids[rows, None] == ids] = NO_SCORE
        lower_bounds = self.floors[rows]
        if len(ids) > self.k and (lower_bounds == NO_SCORE).any():
            lower_bounds = np.maximum(
                lower_bounds, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        query, point = np.nonzero(scores >= lower_bounds[:, None])
        all_queries = np.append(np.repeat(np.arange(len(left)), self.k), query)
        all_scores = np.append(self.scores[rows], scores[query, point])
        all_ids = np.append(self.ids[rows], ids[point])
        top_k = np.lexsort([all_ids, ~all_scores, all_queries])[
            sizes_to_offsets(np.bincount(all_queries))[:-1, None] + np.arange(self.k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]
        self.floors[rows] = np.maximum(lower_bounds, self.scores[rows, -1])
