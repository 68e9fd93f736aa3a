"""Nearest-neighbour search within a single task, using a k-d tree that supports missing values.

The distance between two points is the mean squared difference over coordinates present in both.
Missing coordinates are NaN and give no distance bound, so tree nodes have a third child for
points that are missing the split coordinate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

LOW, HIGH, ABSENT = range(3)
NO_NODE = -1

# Trees are built from every eighth point. A group needs MIN_TEAM queries to justify its own tree.
LEAF_POINTS, THINNING, MIN_TEAM = 256, 8, 200
BLOCK_PAIRS = 1 << 16
# Approximate number of (query, leaf) pairs buffered at a time, regardless of the search radius.
HELD_VISITS = 1 << 19

# Bounds and distances are computed differently, so bounds are widened to cover rounding error.
ROUNDING_SAFETY_FACTOR = 1 - 1e-12


class Matches(NamedTuple):
    """Parallel arrays of query indices, point indices and the distances between them."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    @classmethod
    def none(cls) -> Self:
        return cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    @classmethod
    def best(cls, parts: list[Self], k: int) -> Self:
        """Keep each query's k nearest points, ordered by distance and then by point index."""
        query, point, distance = map(np.concatenate, zip(*parts))
        order = np.lexsort((point, distance, query))
        top_k = order[_first_k_mask(query[order], k)]
        return cls(query[top_k], point[top_k], distance[top_k])

    def kth_distance(self, k: int, n_queries: int) -> np.ndarray:
        """Return each query's k-th distance in a `best` result, or inf if it has fewer matches."""
        counts = np.bincount(self.query, minlength=n_queries)
        distances = np.full(n_queries, np.inf)
        distances[counts == k] = self.distance[np.cumsum(counts)[counts == k] - 1]
        return distances


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored in depth-first order. `lo` and `hi` define each node's bounding box."""

    axis: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    @classmethod
    def build(
        cls, sample: np.ndarray, leaf_size: float, axis_weights: np.ndarray
    ) -> Self:
        """Recursively split a sample down to `leaf_size`. Out-of-sample points also map to a leaf.

        Each node splits on the axis with the largest spread, weighted by `axis_weights`.
        """
        nodes = []

        def build_subtree(block: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> int:
            node_id, children = len(nodes), [NO_NODE] * 3
            axis, cut = (
                _choose_split(block, axis_weights)
                if len(block) > leaf_size
                else (NO_NODE, 0.0)
            )
            nodes.append((axis, cut, children, lo, hi))
            if axis != NO_NODE:
                values = block[:, axis]
                axis_mask = np.arange(len(lo)) == axis
                children[LOW] = build_subtree(
                    block[values <= cut], lo, np.where(axis_mask, cut, hi)
                )
                children[HIGH] = build_subtree(
                    block[values > cut], np.where(axis_mask, cut, lo), hi
                )
                if np.isinf(lo[axis]) and np.isinf(hi[axis]):
                    children[ABSENT] = build_subtree(block[np.isnan(values)], lo, hi)
            return node_id

        unbounded = np.full(sample.shape[1], np.inf)
        build_subtree(sample, -unbounded, unbounded)
        return cls(*map(np.array, zip(*nodes)))

    @property
    def split_axes(self) -> np.ndarray:
        """The axes used by at least one split. Node boxes are unbounded on all other axes."""
        return np.unique(self.axis[self.axis != NO_NODE])

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        leaves = np.zeros(len(points), dtype=np.int64)
        flat_points = points.ravel()
        active, node = np.arange(len(points)), leaves.copy()
        while len(active):
            axis = self.axis.take(node)
            if (is_leaf := axis == NO_NODE).any():
                leaves[active[is_leaf]] = node[is_leaf]
                active, node, axis = (arr[~is_leaf] for arr in (active, node, axis))
            values = flat_points.take(active * points.shape[1] + axis)
            side = np.where(np.isnan(values), ABSENT, values > self.cut.take(node))
            node = self.children.take(3 * node + side)
        return leaves

    def within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs for leaves that may have a neighbour within `reach`."""
        return tuple(map(np.concatenate, zip(*self.visits(points, reach))))

    def visits(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the same pairs as `within`, in batches of bounded size."""
        max_sq_sum = reach * np.maximum((~np.isnan(points)).sum(axis=1), 1)
        stack = [(np.arange(len(points)), np.zeros(len(points), dtype=np.int64))]
        buffer, n_buffered = [], 0
        points, lo, hi = (
            arr.take(self.split_axes, axis=1) for arr in (points, self.lo, self.hi)
        )
        while stack:
            point, node = stack.pop()
            in_range = (
                _min_squared_box_distances(points, point, lo, hi, node)
                <= max_sq_sum[point]
            )
            is_leaf = self.axis[node] == NO_NODE
            buffer.append((point[in_range & is_leaf], node[in_range & is_leaf]))
            point = point[in_range & ~is_leaf]
            node = node[in_range & ~is_leaf]
            parent, side = np.divmod(
                np.flatnonzero(self.children.take(node, 0) != NO_NODE), 3
            )
            for start in range(0, len(parent), BLOCK_PAIRS):
                block = slice(start, start + BLOCK_PAIRS)
                child = self.children[node[parent[block]], side[block]]
                stack.append((point[parent[block]], child))
            if (
                n_buffered := n_buffered + len(buffer[-1][0])
            ) >= HELD_VISITS or not stack:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0


def nearest(
    queries: np.ndarray,
    needs: np.ndarray,
    points: np.ndarray,
    k: int,
    reach: np.ndarray,
    slack: float = 1.0,
) -> Matches:
    """Find each query's k nearest points within radius `reach` that have its `needs` coordinate.

    A `slack` above 1 makes the search approximate: points are pruned unless they could be that
    many times closer than the current candidates.
    """
    results = [Matches.none()]
    for group in _group_by_null_pattern(queries, points):
        candidates = _limit_duplicate_points(
            points, ~np.isnan(queries[group]).all(axis=0), k
        )
        matches = _search(
            queries[group], needs[group], points[candidates], k, reach[group], slack
        )
        results.append(
            Matches(group[matches.query], candidates[matches.point], matches.distance)
        )
    query, point, distance = map(np.concatenate, zip(*results))
    order = np.argsort(query, kind="stable")
    return Matches(query[order], point[order], distance[order])


def distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the distance between each pair of rows, or NaN if they share no coordinate."""
    squared_diffs = np.square(first - second).T
    n_shared = (~np.isnan(squared_diffs)).sum(axis=0)
    return sum(np.fmax(squared_diffs, 0.0)) / np.where(n_shared > 0, n_shared, np.nan)


def groups(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct label to its indices, in ascending order."""
    # NumPy sorts 16-bit integers in linear time.
    fits_uint16 = 0 <= labels.min(initial=0) and labels.max(initial=0) < 1 << 16
    order = np.argsort(
        labels.astype(np.uint16) if fits_uint16 else labels, kind="stable"
    )
    starts = np.flatnonzero(_first_k_mask(labels[order], 1)).tolist()
    runs = (order[start:end] for start, end in zip(starts, [*starts[1:], len(order)]))
    return dict(zip(labels[order[starts]].tolist(), runs))


def _group_by_null_pattern(
    queries: np.ndarray, points: np.ndarray
) -> Iterable[np.ndarray]:
    """Group queries by their null pattern on the likely split axes, merging small groups."""
    coarse_tree = KdTree.build(points[::LEAF_POINTS], 4, np.ones(points.shape[1]))
    is_split_axis = np.isin(np.arange(points.shape[1]), coarse_tree.axis)
    null_patterns = _as_bytes(np.isnan(queries) & is_split_axis)
    _, pattern_ids, counts = np.unique(
        null_patterns, return_inverse=True, return_counts=True
    )
    return groups(np.where(counts[pattern_ids] >= MIN_TEAM, pattern_ids, 0)).values()


def _limit_duplicate_points(
    points: np.ndarray, is_compared: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the first k points per duplicate group, since those win every tie.

    Duplicates have the same null pattern and equal values on the compared axes. Sorting full rows
    is slow, so only rows in hash buckets with more than k points are sorted.
    """
    dedup_keys = np.where(is_compared, points, np.isnan(points))
    bits = dedup_keys.view(np.uint64)
    hashes = (bits ^ (bits >> 32)) @ np.full(
        bits.shape[1], 0x9E3779B97F4A7C15, np.uint64
    ).cumprod()
    buckets = (hashes >> 63 - len(points).bit_length()).astype(np.intp)
    keep_mask = np.bincount(buckets)[buckets] <= k
    possible_duplicates = np.flatnonzero(~keep_mask)
    dedup_keys = _as_bytes(dedup_keys[possible_duplicates])
    order = np.argsort(dedup_keys, kind="stable")
    keep_mask[possible_duplicates[order[_first_k_mask(dedup_keys[order], k)]]] = True
    return np.flatnonzero(keep_mask)


def _search(
    queries: np.ndarray,
    needs: np.ndarray,
    points: np.ndarray,
    k: int,
    reach: np.ndarray,
    slack: float,
) -> Matches:
    """Tighten each query's radius using the leaves containing it, then search leaves in range."""
    # A split doubles the work for queries that are missing the split coordinate.
    axis_weights = (~np.isnan(queries)).sum(axis=0) ** 4.0
    tree = KdTree.build(points[::THINNING], LEAF_POINTS / THINNING, axis_weights)
    points_by_leaf = groups(tree.home(points))
    is_present = ~np.isnan(queries)

    def iter_blocks(
        visits: Iterable[tuple], leeway: float, min_points: int
    ) -> Iterator[tuple]:
        q = np.where(is_present, queries, 0.0)
        terms = np.hstack([leeway * q * q, -2 * q, is_present])
        for query_indices, leaves in visits:
            for leaf, pair_indices in groups(leaves).items():
                if len(point := points_by_leaf.get(leaf, ())) < min_points:
                    continue
                factors = _factors(points[point], leeway)
                block_size = BLOCK_PAIRS // len(point) + 1
                for start in range(0, len(pair_indices), block_size):
                    query = query_indices[pair_indices[start : start + block_size]]
                    yield query, point, terms.take(query, axis=0), factors

    kth_bound = np.full(len(queries), np.inf)
    containing_leaves = tree.visits(queries, np.zeros(len(queries)))
    for query, point, terms, factors in iter_blocks(
        containing_leaves, 1 / ROUNDING_SAFETY_FACTOR, k
    ):
        upper_bounds = _distance_bounds(terms, needs[query], factors)
        kth_bound[query] = np.fmin(
            kth_bound[query], np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        )

    # Any point in range has a sum of squares within `max_sq_sum`, regardless of its null pattern.
    radius = np.minimum(reach, kth_bound)
    max_sq_sum = radius * np.maximum(is_present.sum(axis=1), 1) / ROUNDING_SAFETY_FACTOR
    query_coords = queries.take(tree.split_axes, axis=1)
    lo, hi = _leaf_bounding_boxes(
        points.take(tree.split_axes, axis=1), points_by_leaf, len(tree.axis)
    )
    query_masks = np.packbits(is_present, axis=1).T
    point_masks = np.packbits(points == points, axis=1).T

    def iter_candidate_leaves() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for query, leaf in tree.visits(queries, np.minimum(reach, kth_bound / slack)):
            in_range = (
                _min_squared_box_distances(query_coords, query, lo, hi, leaf)
                <= max_sq_sum[query]
            )
            yield query[in_range], leaf[in_range]

    def compute_matches(pairs: list[tuple]) -> Matches:
        query, point, sq_sums = map(np.concatenate, zip(*pairs))
        shared_counts = (
            np.bitwise_count(a[query] & b[point]).astype(int)
            for a, b in zip(query_masks, point_masks)
        )
        n_shared = np.where(
            np.isnan(points[point, needs[query]]), 0, sum(shared_counts)
        )
        in_range = (n_shared > 0) & (sq_sums / np.maximum(n_shared, 1) <= radius[query])
        query, point = query[in_range], point[in_range]
        return Matches(
            query, point, distances(queries.take(query, 0), points.take(point, 0))
        )

    results, pairs, n_pairs, n_pending = [Matches.none()], [Matches.none()], 0, 0
    for query, point, terms, factors in iter_blocks(
        iter_candidate_leaves(), ROUNDING_SAFETY_FACTOR, 1
    ):
        sq_sums = terms @ factors
        row, column = np.divmod(
            candidates := np.flatnonzero(sq_sums <= max_sq_sum[query, None]), len(point)
        )
        pairs.append((query[row], point[column], sq_sums.take(candidates)))
        if (n_pairs := n_pairs + len(candidates)) > BLOCK_PAIRS // 8:
            results.append(compute_matches(pairs))
            pairs, n_pairs, n_pending = (
                [Matches.none()],
                0,
                n_pending + len(results[-1].query),
            )
        if n_pending > BLOCK_PAIRS + 4 * k * len(queries):
            results, n_pending = [Matches.best(results, k)], 0
    return Matches.best([*results, compute_matches(pairs)], k)


def _leaf_bounding_boxes(
    points: np.ndarray, points_by_leaf: dict[int, np.ndarray], n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each leaf's tight bounding box. Bounds are NaN on axes with any missing value."""
    lo, hi = np.full((2, n_nodes, points.shape[1]), np.nan)
    if points_by_leaf:
        sorted_points = points.take(
            np.concatenate(list(points_by_leaf.values())), axis=0
        )
        starts = np.cumsum([0, *map(len, points_by_leaf.values())])[:-1]
        lo[list(points_by_leaf)] = np.minimum.reduceat(sorted_points, starts)
        hi[list(points_by_leaf)] = np.maximum.reduceat(sorted_points, starts)
    return lo, hi


def _min_squared_box_distances(
    points: np.ndarray,
    point: np.ndarray,
    lo: np.ndarray,
    hi: np.ndarray,
    box: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the squared Euclidean distance from each `point` to its `box`."""
    coords = points.take(point, axis=0)
    deltas = np.fmax(
        np.maximum(lo.take(box, axis=0) - coords, coords - hi.take(box, axis=0)), 0.0
    )
    return np.einsum("ij,ij->i", deltas, deltas) * ROUNDING_SAFETY_FACTOR


def _factors(points: np.ndarray, leeway: float) -> np.ndarray:
    """Build the point matrix for `_distance_bounds`: presence mask, values and scaled squares."""
    is_present = points.T == points.T
    p = np.where(is_present, points.T, 0.0)
    return np.concatenate([is_present, p, leeway * p * p])


def _distance_bounds(
    terms: np.ndarray, needs: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute distance bounds between queries and a leaf's points. Ineligible pairs get NaN.

    Expanding (q - p)^2 reduces this to one matrix product, which is fast but not exact.
    """
    presence_mask = factors[: len(factors) // 3]
    sq_sums = terms @ factors
    n_shared = terms[:, -len(presence_mask) :] @ presence_mask
    n_shared[(n_shared == 0) | (presence_mask == 0)[needs]] = np.nan
    return np.divide(sq_sums, n_shared, out=sq_sums)


def _choose_split(block: np.ndarray, axis_weights: np.ndarray) -> tuple[int, float]:
    """Choose the axis with the largest weighted deviation and a median split below its maximum."""
    is_present = ~np.isnan(block)
    max_values = np.fmax.reduce(block)
    means = np.where(is_present, block, 0.0).sum(axis=0) / np.maximum(
        is_present.sum(axis=0), 1
    )
    deviation = np.fmax(np.abs(block - means), 0.0).sum(axis=0)
    gain = axis_weights * deviation * (max_values > np.fmin.reduce(block))
    if not gain.any():
        return NO_NODE, 0.0
    axis = int(np.argmax(gain))
    values = np.sort(block[is_present[:, axis], axis])
    n_below_max = np.searchsorted(values, max_values[axis])
    return axis, float(values[min((len(values) - 1) // 2, n_below_max - 1)])


def _first_k_mask(sorted_values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first k elements in each run of equal values."""
    mask = np.ones(len(sorted_values), dtype=bool)
    mask[k:] = sorted_values[k:] != sorted_values[:-k]
    return mask


def _as_bytes(rows: np.ndarray) -> np.ndarray:
    """View each row as a single byte string for sorting and comparison."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()
