"""Hierarchical navigable small-world graphs as flat neighbour arrays, built and searched in batches.

Points are unit vectors and nearness is their inner product.  Every layer holds a
prefix of the points, the upper ones ever fewer, and one row of neighbour numbers
for each point, -1 where it has fewer.
"""

from __future__ import annotations

import numpy as np

BATCH = 512  # points added or searched together
AT_ONCE = 4  # points that a search expands in one step


def best_columns(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of each row's highest scores, highest first."""
    if scores.shape[1] > count:
        top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), 1, "stable"), 1)
    return np.argsort(-scores, 1, "stable")


def products(points: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner product of each query with its own row of nodes; -inf where a node is -1."""
    found = np.full(nodes.shape, -np.inf, np.float32)
    row, column = np.nonzero(nodes >= 0)
    found[row, column] = np.einsum("ij,ij->i", points[nodes[row, column]], queries[row])
    return found


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int):
    """The nearest points that a walk from ``starts`` meets: their numbers and scores, nearest first.

    Each query keeps its ``beam`` best points and looks at the neighbours of those not
    yet expanded, until none is left.
    """
    nodes, scores = starts, products(points, starts, queries)
    seen = np.zeros((len(queries), len(points)), bool)
    np.put_along_axis(seen, starts, True, 1)
    waiting, active = nodes >= 0, np.arange(len(queries))
    done_nodes = np.full((len(queries), beam), -1, np.int64)
    done_scores = np.full((len(queries), beam), -np.inf, np.float32)
    while len(active):
        pick = best_columns(np.where(waiting, scores, -np.inf), min(AT_ONCE, nodes.shape[1]))
        chosen = np.take_along_axis(waiting, pick, 1)
        np.put_along_axis(waiting, pick, False, 1)
        near = links[np.take_along_axis(nodes, pick, 1)]
        near = np.sort(np.where(chosen[:, :, None], near, -1).reshape(len(active), -1), 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        row, column = np.nonzero(near >= 0)
        seen[active[row], near[row, column]] = True
        nodes = np.concatenate([nodes, near], 1)
        scores = np.concatenate([scores, products(points, near, queries[active])], 1)
        waiting = np.concatenate([waiting, near >= 0], 1)
        best = best_columns(scores, beam)
        nodes, scores, waiting = (np.take_along_axis(a, best, 1) for a in (nodes, scores, waiting))
        over = ~waiting.any(1)
        if over.any():
            done_nodes[active[over], : nodes.shape[1]] = nodes[over]
            done_scores[active[over], : nodes.shape[1]] = scores[over]
            active, nodes, scores, waiting = (a[~over] for a in (active, nodes, scores, waiting))
    return done_nodes, done_scores


def spread(points: np.ndarray, nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` neighbours for each row of candidates, which come nearest first.

    One nearer to a neighbour already taken than to the row's own point lies in
    that neighbour's direction, and is taken only where places are left.
    """
    between = points[nodes] @ points[nodes].transpose(0, 2, 1)
    taken = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        covered = (taken & (between[:, i] > scores[:, i, None])).any(1)
        taken[:, i] = ~covered & (nodes[:, i] >= 0) & (taken.sum(1) < count)
    order = np.argsort(~taken, 1, "stable")[:, :count]
    kept = np.take_along_axis(nodes, order, 1)
    return np.pad(kept, ((0, 0), (0, count - kept.shape[1])), constant_values=-1)


def link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Give the neighbours of the new points a link back, keeping the best spread ones where full."""
    places = links.shape[1]
    source, column = np.nonzero(links[new] >= 0)
    if not len(source):
        return
    source = new[source]
    target = links[source, column]
    score = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-score, target))
    source, target = source[order], target[order]
    start = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
    place = np.arange(len(target)) - np.repeat(start, np.diff(np.r_[start, len(target)]))
    group = np.cumsum(place == 0) - 1
    incoming = np.full((len(start), places), -1, np.int64)
    incoming[group[place < places], place[place < places]] = source[place < places]
    for i in range(0, len(start), BATCH):
        to = target[start[i : i + BATCH]]
        near = np.sort(np.concatenate([links[to], incoming[i : i + BATCH]], 1), 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        scores = products(points, near, points[to])
        best = best_columns(scores, near.shape[1])
        near, scores = np.take_along_axis(near, best, 1), np.take_along_axis(scores, best, 1)
        full = near[:, places] >= 0
        links[to[~full]] = near[~full, :places]
        links[to[full]] = spread(points, near[full], scores[full], places)


def descend(points: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where to start below the ``upper`` layers, which come lowest first."""
    starts = np.zeros((len(queries), 1), np.int64)
    for links in reversed(upper):
        starts = walk(points[: len(links)], links, queries, starts, AT_ONCE)[0][:, :1]
    return starts


def build_graph(points: np.ndarray, degree: int = 16, beam: int = 48) -> list[np.ndarray]:
    """Neighbour arrays of all layers, the lowest one (with all points) first.

    Each layer holds the first 1 / degree of the points below it, so the points should
    come in random order.  The first points of a layer are compared with one
    another; later ones find their neighbours by walking the graph so far.
    """
    sizes = [len(points)]
    while sizes[-1] > degree * degree:
        sizes.append(sizes[-1] // degree)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * degree), -1, np.int64)
        known = 0
        while known < size:
            new = np.arange(known, min(size, known + max(BATCH, len(layers[0]) if layers and not known else 0)))
            within = points[new] @ points[new].T
            np.fill_diagonal(within, -np.inf)
            best = best_columns(within, min(beam, len(new)))
            nodes, scores = best + known, np.take_along_axis(within, best, 1)
            if known:
                starts = descend(points, layers, points[new])
                met = walk(points[:known], links[:known], points[new], starts, beam)
                nodes, scores = np.concatenate([nodes, met[0]], 1), np.concatenate([scores, met[1]], 1)
                best = best_columns(scores, beam)
                nodes, scores = np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)
            nodes = np.where(np.isfinite(scores), nodes, -1)
            links[new, :degree] = spread(points, nodes, scores, degree)
            link_back(points, links, new)
            known += len(new)
        layers.insert(0, links)
    return layers


def search_graph(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int):
    """Numbers and scores of the ``beam`` nearest points found for each query, -1 for none."""
    found = [
        walk(points, layers[0], part, descend(points, layers[1:], part), beam)
        for part in np.split(queries, range(BATCH, len(queries), BATCH))
    ]
    return tuple(np.concatenate(parts) for parts in zip(*found))
