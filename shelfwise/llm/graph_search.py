"""A hierarchical navigable small-world (HNSW) graph for largest inner products, in flat NumPy arrays.

Nodes are numbered from the highest layer down, so every layer holds a prefix of
them and its links are one array: row i has the neighbours of node i, -1 where
there are fewer.  Nodes join a layer in growing batches, and a whole batch
searches the graph in step.
"""

from __future__ import annotations

import numpy as np

# Candidates that a batch of searches expands in each step, and cells of its table of visited nodes.
WIDTH = 4
VISITED = 1 << 25


def level_points(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that makes all equally long, scaled to length one.

    Among these points the nearest by inner product are the nearest altogether,
    and a query with 0 there ranks them as it ranks the vectors.
    """
    norms = np.einsum("nd,nd->n", vectors, vectors)
    longest = norms.max(initial=0)
    return (np.column_stack([vectors, np.sqrt(np.maximum(longest - norms, 0))]) / np.sqrt(longest)).astype(np.float32)


def as_queries(vectors: np.ndarray) -> np.ndarray:
    """Query vectors for ``descend``: scaled to length one, with 0 as the additional coordinate."""
    return np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)


def descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """The nodes with the largest inner products that each query finds, best first: an array (queries, beam), -1 at the end.

    Goes down from the highest layer; only in the lowest it keeps more than the best node.
    """
    found = []
    at_once = max(1, VISITED // max(1, len(layers[0])))
    for start in range(0, len(queries), at_once):
        some = queries[start:start + at_once]
        near = np.zeros((len(some), 1), np.int64)
        for links in layers[:0:-1]:
            near = beam_search(points, links, some, near, 1)
        found.append(beam_search(points, layers[0], some, near, beam))
    return np.concatenate(found) if found else np.empty((0, beam), np.int64)


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """From each query's entry nodes, moves to neighbours until none of the ``beam`` best nodes has an unseen one."""
    count = len(queries)
    row = np.arange(count)
    seen = np.zeros((count, len(links) + 1), bool)
    seen[:, -1] = True
    seen[row[:, None], entries] = True
    nodes = np.full((count, beam), -1, np.int64)
    score = np.full((count, beam), -np.inf, np.float32)
    nodes[:, :entries.shape[1]] = entries
    score[:, :entries.shape[1]] = np.einsum("qd,qed->qe", queries, points[entries])
    fresh = nodes >= 0
    live = row
    width = min(WIDTH, beam)
    while len(live):
        open_score = np.where(fresh[live], score[live], -np.inf)
        pick = np.argpartition(-open_score, width - 1, axis=1)[:, :width]
        usable = np.take_along_axis(open_score, pick, 1) > -np.inf
        going = usable.any(1)
        live, pick, usable = live[going], pick[going], usable[going]
        if not len(live):
            break
        at = live[:, None]
        fresh[at, pick] = False
        near = np.where(usable[:, :, None], links[nodes[at, pick]], -1).reshape(len(live), -1)
        near = once(near)
        near[seen[at, near]] = -1
        seen[at, near] = True
        reached = np.einsum("qd,qed->qe", queries[live], points[near])
        reached[near < 0] = -np.inf
        merged = np.concatenate([score[live], reached], 1)
        best = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
        score[live] = np.take_along_axis(merged, best, 1)
        nodes[live] = np.take_along_axis(np.concatenate([nodes[live], near], 1), best, 1)
        fresh[live] = np.take_along_axis(np.concatenate([fresh[live], near >= 0], 1), best, 1)
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1)


def once(nodes: np.ndarray) -> np.ndarray:
    """Each row in ascending order, with -1 where a node is repeated."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def choose_links(points: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each node out of the candidates ``near`` (-1: none).

    A candidate is taken, nearest first, unless one taken before is nearer to it
    than the node is, so that links lead in all directions; places left over go
    to the nearest of the others.
    """
    near = once(near)
    score = np.einsum("nd,ncd->nc", points[nodes], points[near])
    score[near < 0] = -np.inf
    order = np.argsort(-score, axis=1, kind="stable")
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    among = points[near] @ points[near].transpose(0, 2, 1)
    hidden = near < 0
    taken = np.zeros(near.shape, bool)
    for place in range(near.shape[1]):
        take = ~hidden[:, place] & (taken.sum(1) < most)
        taken[:, place] = take
        hidden |= take[:, None] & (among[:, place] > score)
    rank = np.where(taken, 0, np.where(near >= 0, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    chosen = np.take_along_axis(near, first, 1)
    return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)


def link_back(points: np.ndarray, links: np.ndarray, nodes: np.ndarray, chosen: np.ndarray) -> None:
    """Adds the links from chosen neighbours back to ``nodes``; who gets too many chooses anew."""
    most = links.shape[1]
    source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
    order = np.argsort(target[target >= 0], kind="stable")
    source, target = source[target >= 0][order], target[target >= 0][order]
    targets, first, added = np.unique(target, return_index=True, return_counts=True)
    # Together those with a similar number of new links, so that tables stay narrow.
    for low in (1 << bit for bit in range(int(added.max(initial=0)).bit_length())):
        some = np.flatnonzero((added >= low) & (added < 2 * low))
        at_once = max(1, VISITED // (most + 2 * low) ** 2)
        for start in range(0, len(some), at_once):
            part = some[start:start + at_once]
            table = np.full((len(part), added[part].max()), -1, np.int64)
            member = np.repeat(np.arange(len(part)), added[part])
            place = np.arange(len(member)) - np.repeat(added[part].cumsum() - added[part], added[part])
            table[member, place] = source[np.repeat(first[part], added[part]) + place]
            links[targets[part]] = choose_links(points, targets[part], np.concatenate([links[targets[part]], table], 1), most)


def build(vectors: np.ndarray, levels: np.ndarray, links: int, beam: int = 64) -> tuple[list[np.ndarray], np.ndarray]:
    """Builds the graph over different ``vectors``, each up to its layer in ``levels``.

    Returns the neighbours in each layer, from the lowest, which has all nodes,
    to the highest, and the places of the nodes in ``vectors``.
    """
    order = np.argsort(-levels, kind="stable")
    points, levels = level_points(vectors[order]), levels[order]
    layers: list[np.ndarray] = []
    for level in range(int(levels.max(initial=0)), -1, -1):
        size = int((levels >= level).sum())
        layer = np.full((size, links if level else 2 * links), -1, np.int64)
        layers.insert(0, layer)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, max(64, 2 * done), done + 1024))
            alike = points[batch] @ points[batch].T
            np.fill_diagonal(alike, -np.inf)
            close = np.argsort(-alike, axis=1)[:, :min(len(batch) - 1, 2 * links)]
            near = batch[close]
            if done:
                # Until the nodes of the layer above are in, searches start from the first node.
                above = [higher for higher in layers[1:] if len(layers[1]) <= done]
                near = np.concatenate([near, descend(points, [layer[:done], *above], points[batch], beam)], 1)
            layer[batch] = choose_links(points, batch, near, layer.shape[1])
            link_back(points, layer, batch, layer[batch])
            done = batch[-1] + 1
    return layers, order
