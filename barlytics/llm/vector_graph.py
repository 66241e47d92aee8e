"""A navigable graph over a block of vectors, built with relaxed distance pruning and searched by beam.

All steps work on many vectors at once. A node keeps an edge to a candidate only
if no kept neighbour is much closer to that candidate, so that its few edges
point in different directions and searches cross the block in few steps.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 64
#: A kept neighbour rules out candidates that it is this much closer to than the node is.
RELAXATION = 1.2
BATCH = 256


def _distances(vectors: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances from each point to the vectors named in its row; infinite at -1."""
    near = vectors[ids] - points[:, None]
    out = np.einsum("bcd,bcd->bc", near, near)
    out[ids < 0] = np.inf
    return out


def search(vectors: np.ndarray, edges: np.ndarray, entry: int, points: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each point, nearest first, with squared distances; -1 where fewer."""
    rows = np.arange(len(points))
    ids = np.full((len(points), beam), -1, np.int64)
    ids[:, 0] = entry
    distance = _distances(vectors, points, ids)
    done = ids < 0
    while not done.all():
        open_ = np.flatnonzero(~done.all(axis=1))
        pick = np.argmin(np.where(done[open_], np.inf, distance[open_]), axis=1)
        done[open_, pick] = True
        fresh = edges[ids[open_, pick]]
        fresh = np.where((fresh[:, :, None] == ids[open_][:, None]).any(axis=2), -1, fresh)
        all_ids = np.concatenate([ids[open_], fresh], axis=1)
        all_distances = np.concatenate([distance[open_], _distances(vectors, points[open_], fresh)], axis=1)
        all_done = np.concatenate([done[open_], fresh < 0], axis=1)
        best = np.argsort(all_distances, axis=1, kind="stable")[:, :beam]
        at = rows[: len(open_), None]
        ids[open_], distance[open_], done[open_] = all_ids[at, best], all_distances[at, best], all_done[at, best]
    return ids, distance


def _prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each node, chosen from its row of candidates."""
    points = vectors[nodes]
    distance = _distances(vectors, points, candidates)
    distance[candidates == nodes[:, None]] = np.inf
    out = np.full((len(nodes), DEGREE), -1, np.int64)
    rows = np.arange(len(nodes))
    for k in range(DEGREE):
        nearest = np.argmin(distance, axis=1)
        alive = np.isfinite(distance[rows, nearest])
        if not alive.any():
            break
        chosen = candidates[rows, nearest]
        out[alive, k] = chosen[alive]
        between = _distances(vectors, vectors[chosen], candidates)
        distance[RELAXATION**2 * between <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return out


def build(vectors: np.ndarray, seed: int = 3) -> tuple[np.ndarray, int]:
    """Edges of every vector (-1 where fewer), and the node where searches begin. Vectors must differ."""
    rng = np.random.default_rng(seed)
    n = len(vectors)
    entry = int(np.argmin(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))
    edges = rng.integers(0, n, (n, DEGREE))
    edges[edges == np.arange(n)[:, None]] = -1
    for _ in range(2):
        order = rng.permutation(n)
        for a in range(0, n, BATCH):
            nodes = order[a : a + BATCH]
            found, _ = search(vectors, edges, entry, vectors[nodes])
            edges[nodes] = _prune(vectors, nodes, np.concatenate([found, edges[nodes]], axis=1))
            _link_back(vectors, edges, nodes)
    return edges, entry


def _link_back(vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray) -> None:
    """Offer each node to its neighbours as one of theirs."""
    target, source = edges[nodes].ravel(), np.repeat(nodes, DEGREE)
    target, source = target[target >= 0], source[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    unique, first, count = np.unique(target, return_index=True, return_counts=True)
    offered = np.full((len(unique), count.max(initial=0)), -1, np.int64)
    offered[np.repeat(np.arange(len(unique)), count), np.arange(len(target)) - np.repeat(first, count)] = source
    edges[unique] = _prune(vectors, unique, np.concatenate([edges[unique], offered], axis=1))
