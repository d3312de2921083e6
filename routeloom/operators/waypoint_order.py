"""Infer the driving order of a shape's waypoints.

The order is a short path through the waypoints in space and *progress*, the fraction of the trip completed.
Progress distinguishes repeat visits to a location, so spurs, loops and repeated segments are preserved.
"""

from __future__ import annotations

import math

import numpy as np

# Length of the progress axis in metres, per run that the waypoint times are averaged over.
_PROGRESS_M = 150
# Cap on that length, and the penalty per unit of progress for starting or ending a path out of order.
_LOOSE_END_M = 1_000
# Edge length that one unit of waypoint weight offsets when scoring a path.
_METRES_PER_WEIGHT = 250
# Maximum number of waypoints that a single path optimization move spans.
_SEARCH_WINDOW = 48
# Window for the spatial-only passes: within it, trip times reflect delays more than route order.
_LOCAL_SEARCH_WINDOW = 16
_MIN_STEP_M = 25
_LONG_STEP_M = 100
# A segment is kept if it has at least this fraction of the route's typical runs per metre.
_MIN_DENSITY = 0.15


def infer_driving_order(
    coords: np.ndarray, elapsed: np.ndarray, run_counts: np.ndarray
) -> list[int]:
    """Return ordered indices of regularly driven waypoints, given coordinates in metres, trip times and run counts."""
    by_time = np.argsort(elapsed, kind="stable")
    progress = np.empty(len(run_counts))
    progress[by_time] = (
        np.cumsum(run_counts[by_time]) - run_counts[by_time] / 2
    ) / run_counts.sum()
    points = np.column_stack(
        [
            coords - coords[0],
            progress * min(_PROGRESS_M * np.median(run_counts), _LOOSE_END_M),
        ]
    )

    path = _find_backbone_path(points, np.log1p(run_counts))
    for waypoint in sorted(
        np.setdiff1d(by_time, path), key=lambda index: -run_counts[index]
    ):
        path = _insert_waypoint(path, waypoint, points, progress)
    path = _optimize_path(path, points, _SEARCH_WINDOW)
    coords = points[:, :-1]
    for _ in range(2):
        path = _trim_low_support_ends(
            _optimize_path(path, coords, _LOCAL_SEARCH_WINDOW), coords, run_counts
        )
    return _densify_long_steps(
        _dedup_nearby_waypoints(path, coords, run_counts), coords
    )


def _find_backbone_path(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the maximum-weight path in the minimum spanning tree, oriented by increasing progress."""
    branch_weight, best_child = weights.copy(), {}
    best = (-np.inf, 0, None, None)
    for child, parent, distance_m in reversed(_minimum_spanning_tree(points)):
        gain = branch_weight[child] - distance_m / _METRES_PER_WEIGHT
        if branch_weight[parent] + gain > best[0]:
            best = (branch_weight[parent] + gain, parent, best_child.get(parent), child)
        if weights[parent] + gain > branch_weight[parent]:
            branch_weight[parent], best_child[parent] = weights[parent] + gain, child

    def trace_branch(index: int | None) -> list[int]:
        indices = []
        while index is not None:
            indices.append(index)
            index = best_child.get(index)
        return indices

    _, junction, left, right = best
    path = np.array([*reversed(trace_branch(left)), junction, *trace_branch(right)])
    return path if np.linspace(-1, 1, len(path)) @ points[path, -1] >= 0 else path[::-1]


def _minimum_spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Run Prim's algorithm from the first point and return ``(child, parent, distance)`` edges, parents first."""
    edges, current = [], 0
    parent = np.zeros(len(points), dtype=int)
    min_distance = np.full(len(points), np.inf)
    is_unvisited = np.arange(len(points)) > 0
    for _ in range(len(points) - 1):
        distance = _vector_norms(points - points[current])
        is_closer = is_unvisited & (distance < min_distance)
        min_distance[is_closer], parent[is_closer] = distance[is_closer], current
        current = int(np.where(is_unvisited, min_distance, np.inf).argmin())
        is_unvisited[current] = False
        edges.append((current, int(parent[current]), min_distance[current]))
    return edges


def _insert_waypoint(
    path: np.ndarray, waypoint: int, points: np.ndarray, progress: np.ndarray
) -> np.ndarray:
    """Return the path with ``waypoint`` added at the position with the lowest insertion cost."""
    offsets = points[path] - points[waypoint]
    distances = _vector_norms(offsets)
    start_delta, end_delta = (
        progress[path[[0, -1]]] - progress[waypoint]
    ) * _LOOSE_END_M
    detour_costs = (
        distances[:-1] + distances[1:] - _vector_norms(np.diff(offsets, axis=0))
    )
    return np.insert(
        path,
        np.concatenate(
            [[distances[0] - start_delta], detour_costs, [distances[-1] + end_delta]]
        ).argmin(),
        waypoint,
    )


def _optimize_path(
    path: np.ndarray, points: np.ndarray, window_size: int
) -> np.ndarray:
    """Reverse subpaths (2-opt) and relocate single waypoints until no move shortens the path."""
    path = path.copy()
    first, span_offset = np.nonzero(
        np.arange(len(path))[:, None] + np.arange(window_size) < len(path) - 3
    )
    first, last = first + 1, first + span_offset + 2
    while len(first):
        line = points[path]
        step_lengths = _vector_norms(line[1:] - line[:-1])
        skip_lengths = _vector_norms(line[2:] - line[:-2])
        entry_m, chord_m, exit_m = (
            _vector_norms(line[first + a] - line[last + b])
            for a, b in ((-1, 0), (0, 0), (0, 1))
        )
        removal_gains = step_lengths[:-1] + step_lengths[1:] - skip_lengths
        gains = np.stack(
            [
                step_lengths[first - 1] + step_lengths[last] - entry_m - exit_m,
                removal_gains[first - 1] + step_lengths[last] - chord_m - exit_m,
                removal_gains[last - 1] + step_lengths[first - 1] - entry_m - chord_m,
            ]
        )
        selected_spans = _select_disjoint_spans(gains.max(axis=0) - 0.01, first, last)
        if not selected_spans:
            break
        for span in selected_spans:
            subpath = path[first[span] : last[span] + 1]
            subpath[:] = (subpath[::-1], np.roll(subpath, -1), np.roll(subpath, 1))[
                gains[:, span].argmax()
            ]
    return path


def _trim_low_support_ends(
    path: np.ndarray, coords: np.ndarray, run_counts: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring subsequence of the path, rewarding run counts and penalizing distance."""
    if len(path) <= 2:
        return path
    line, run_counts = coords[path], run_counts[path]
    step_lengths = _vector_norms(np.diff(line, axis=0))
    step_runs = (run_counts[:-1] + run_counts[1:]) / 2
    by_density = np.argsort(step_lengths / step_runs)
    typical_steps = by_density[
        : 1 + np.searchsorted(np.cumsum(step_runs[by_density]), 0.9 * step_runs.sum())
    ]
    rewards = (
        run_counts
        * step_lengths[typical_steps].sum()
        / step_runs[typical_steps].sum()
        / _MIN_DENSITY
    )

    scores = rewards.copy()
    predecessors = np.full(len(path), -1)
    for index in range(1, len(path)):
        candidate_scores = scores[:index] - _vector_norms(line[:index] - line[index])
        if candidate_scores[best := candidate_scores.argmax()] > 0:
            scores[index], predecessors[index] = (
                rewards[index] + candidate_scores[best],
                best,
            )
    selected = [int(np.where(predecessors >= 0, scores, -np.inf).argmax())]
    while predecessors[selected[-1]] >= 0:
        selected.append(predecessors[selected[-1]])
    return path[selected[::-1]] if len(selected) > 1 else path


def _dedup_nearby_waypoints(
    path: np.ndarray, coords: np.ndarray, run_counts: np.ndarray
) -> list[int]:
    """Deduplicate consecutive waypoints that differ only by position noise, keeping the one with more runs."""
    deduped = [int(path[0])]
    for waypoint in path[1:].tolist():
        if math.dist(coords[deduped[-1]], coords[waypoint]) >= _MIN_STEP_M:
            deduped.append(waypoint)
        elif run_counts[waypoint] > run_counts[deduped[-1]]:
            deduped[-1] = waypoint
    return deduped


def _densify_long_steps(path: list[int], coords: np.ndarray) -> list[int]:
    """Subdivide long steps at waypoints between their endpoints, e.g. when returning from a short spur."""
    line = coords[path]
    densified = path[:1]
    stack = path[:0:-1]
    while stack:
        step_m = math.dist(coords[densified[-1]], coords[stack[-1]])
        if step_m > _LONG_STEP_M:
            split_costs = np.hypot(
                _vector_norms(line - coords[densified[-1]]),
                _vector_norms(line - coords[stack[-1]]),
            )
            if split_costs.min() < 0.95 * step_m:
                stack.append(path[split_costs.argmin()])
                continue
        densified.append(stack.pop())
    return densified


def _select_disjoint_spans(
    gains: np.ndarray, first: np.ndarray, last: np.ndarray
) -> list[int]:
    """Greedily select non-overlapping, non-adjacent spans with the largest positive gains."""
    selected = []
    candidates = np.flatnonzero(gains > 0)
    while len(candidates):
        selected.append(best := candidates[gains[candidates].argmax()])
        candidates = candidates[
            (first[candidates] > last[best] + 1) | (last[candidates] < first[best] - 1)
        ]
    return selected


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
