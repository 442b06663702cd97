"""Cover trees over a block of points, to find the nearest of a few entries for whole groups of points at once.

A node stands for the points within ``radius`` of one of them. Its children halve the radius,
are further apart than theirs, and together hold all its points. Points are stored in the
order of the tree, so that a node's points are a range and the sum over them is a difference
of cumulative sums.
"""

from __future__ import annotations

import numpy as np

NODE = np.dtype([("point", "i4"), ("first", "i4"), ("last", "i4"), ("child", "i4"), ("children", "i4"), ("radius", "f8")])
# Smaller groups aren't divided further.
LEAF = 24


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point (rows) to each entry (columns), all of whole numbers."""
    out = np.empty((len(points), len(entries)), np.int64)
    for j, entry in enumerate(entries):
        apart = points - entry
        out[:, j] = np.einsum("ij,ij->i", apart, apart)
    return out


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the tree over ``points``, and the place of each point of the tree's order in ``points``."""
    order = np.arange(len(points))
    rows = points.astype(float)
    # Distance of the points, in their present order, to the centre of their node.
    away = np.sqrt(((rows - rows[0]) ** 2).sum(axis=1))
    nodes = [(0, 0, len(points), 0, 0, away.max())]
    todo = 0
    while todo < len(nodes):
        centre, first, last, _, _, radius = nodes[todo]
        if last - first > LEAF and radius > 0:
            own, distance = order[first:last], away[first:last]
            group = np.zeros(last - first, int)
            centres = [centre]
            # The point furthest from all centres becomes the next one, until half the radius covers everything.
            while distance.max() > radius / 2:
                centres.append(int(own[distance.argmax()]))
                apart = np.sqrt(((rows[own] - rows[centres[-1]]) ** 2).sum(axis=1))
                nearer = apart < distance
                group[nearer] = len(centres) - 1
                distance = np.where(nearer, apart, distance)
            by_group = np.argsort(group, kind="stable")
            order[first:last], away[first:last] = own[by_group], distance[by_group]
            ends = first + np.cumsum(np.bincount(group, minlength=len(centres)))
            nodes[todo] = (centre, first, last, len(nodes), len(centres), radius)
            start = first
            for c, end in zip(centres, ends.tolist()):
                nodes.append((c, start, end, 0, 0, away[start:end].max()))
                start = end
        todo += 1
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    out = np.array(nodes, NODE)
    out["point"] = place[out["point"]]
    return out, order


def _members(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of several ranges."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def nearest(nodes: np.ndarray, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of the entry nearest to each point of the tree's order, the lower one of equally near entries."""
    labels = np.zeros(len(points), np.uint8)
    # Of equal entries only the first can be chosen.
    distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    if len(distinct) == 1:
        labels[:] = distinct[0]
        return labels
    entries = entries[distinct]
    front = nodes[:1]
    while len(front):
        distance = np.sqrt(squared_distances(points[front["point"]], entries).astype(float))
        two = np.partition(distance, 1, axis=1)
        # With r the radius, any point of the node is at most r further from the nearest entry than
        # the centre, and at most r nearer to the others. The margin covers rounding.
        settled = two[:, 1] - two[:, 0] > 2 * front["radius"] + 1e-6 * (1 + two[:, 1])
        whole = front[settled]
        labels[_members(whole["first"], whole["last"])] = np.repeat(
            distinct[distance[settled].argmin(axis=1)], whole["last"] - whole["first"]
        )
        front = front[~settled]
        leaves = front[front["children"] == 0]
        exact = _members(leaves["first"], leaves["last"])
        labels[exact] = distinct[squared_distances(points[exact], entries).argmin(axis=1)]
        front = front[front["children"] > 0]
        front = nodes[_members(front["child"], front["child"] + front["children"])]
    return labels


def sums_per_entry(labels: np.ndarray, points: np.ndarray, n: int) -> np.ndarray:
    """Per entry the number of its points and their sums, from cumulative sums at the ends of equal labels."""
    ends = np.append(np.flatnonzero(np.diff(labels)) + 1, len(labels))
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0, dtype=np.int64)])
    starts = np.concatenate([[0], ends[:-1]])
    out = np.zeros((n, 1 + points.shape[1]), np.int64)
    np.add.at(out, labels[starts], np.column_stack([ends - starts, sums[ends] - sums[starts]]))
    return out
