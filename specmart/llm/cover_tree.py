"""Cover tree for inner products within a window of values.

Vectors get one more component, which brings all of them to the largest norm, so that
they lie on a sphere and the vector of the largest inner product is the nearest one.
Every node of the tree has a centre and a covering angle that holds all its vectors;
on each level the angles shrink. A query's angle to the centre and the covering angle
bound the inner products of a node.
"""

from __future__ import annotations

import io
from collections import deque
from heapq import heappop, heappush

import numpy as np

#: Covering angle of a node's children, as a part of its own.
SHRINK = 0.95
#: Nodes of up to this many vectors are not split.
LEAF_ROWS = 1024
#: Below every inner product, but above the mark of rows that are not eligible.
LOWEST = np.finfo(float).min


def cover(points: np.ndarray, members: np.ndarray, least_cosine: float, leaf_rows: int) -> list[np.ndarray]:
    """Groups of members around centres that lie apart; each group begins with its centre.

    The last ones, no more than a leaf holds, stay together at whatever angle they need.
    """
    groups = []
    while len(members) > leaf_rows:
        near = points[members] @ points[members[0]] >= least_cosine
        near[0] = True
        groups.append(members[near])
        members = members[~near]
    return groups + [members] if len(members) else groups


class CoverTree:
    """A tree over the rows of ``vectors`` with an id and a label each.

    Nodes are numbered level by level. ``spans`` holds each node's children, or the rows
    of a leaf.
    """

    FIELDS = ("ids", "labels", "vectors", "centres", "angles", "leaves", "spans", "norm")

    def __init__(self, **fields: np.ndarray) -> None:
        for name in self.FIELDS:
            setattr(self, name, fields[name])

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
              leaf_rows: int = LEAF_ROWS) -> CoverTree:
        squares = (vectors**2).sum(axis=1)
        norm = np.sqrt(squares.max())
        points = np.column_stack((vectors, np.sqrt(squares.max() - squares))) / (norm or 1.0)
        waiting, nodes = deque([np.arange(len(ids))]), 1
        centres, angles, leaves, spans, order = [], [], [], [], []
        while waiting:
            members = waiting.popleft()
            angle = np.arccos(np.clip((points[members] @ points[members[0]]).min(), -1, 1))
            leaf = len(members) <= leaf_rows or angle < 1e-6  # copies cannot be told apart
            if leaf:
                spans.append((len(order), len(order) + len(members)))
                order.extend(members)
            else:
                groups = cover(points, members, np.cos(SHRINK * angle), leaf_rows)
                waiting.extend(groups)
                spans.append((nodes, nodes + len(groups)))
                nodes += len(groups)
            centres.append(members[0])
            angles.append(angle)
            leaves.append(leaf)
        return cls(ids=ids[order], labels=labels[order], vectors=vectors[order], centres=vectors[centres],
                   angles=np.array(angles), leaves=np.array(leaves), spans=np.array(spans), norm=norm)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as fields:
            return cls(**{name: fields[name] for name in cls.FIELDS})

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that each node's rows can have with the query."""
        reach = float(np.linalg.norm(query) * self.norm)
        away = np.arccos(np.clip(self.centres @ query / (reach or 1.0), -1, 1))
        slack = 1e-6 * reach
        return (reach * np.cos(np.minimum(np.pi, away + self.angles)) - slack,
                reach * np.cos(np.maximum(0, away - self.angles)) + slack)

    def search(self, query: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]],
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of inner products (ends included), the ``k`` largest of eligible rows.

        Returns ids and inner products; ties go to the smaller id. Nodes are opened in
        the order of what they can hold, and none that lies outside the window.
        """
        lower, upper = self.bounds(query)
        scores = np.full(len(self.ids), np.nan)
        found = []
        for low, high in windows:
            best, least, heap = np.empty(0, np.int64), low, [(-upper[0], 0)]
            while heap and -heap[0][0] >= least:
                node = heappop(heap)[1]
                start, end = self.spans[node]
                if not self.leaves[node]:
                    for child in start + np.flatnonzero((upper[start:end] >= least) & (lower[start:end] <= high)):
                        heappush(heap, (-upper[child], child))
                    continue
                if np.isnan(scores[start]):
                    scores[start:end] = np.where(eligible[start:end], self.vectors[start:end] @ query, -np.inf)
                own = scores[start:end]
                rows = start + np.flatnonzero((own >= max(least, LOWEST)) & (own <= high))
                if len(rows):
                    rows = np.concatenate((best, rows))
                    best = rows[np.lexsort((self.ids[rows], -scores[rows]))[:k]]
                    least = max(least, scores[best[-1]]) if len(best) == k else low
            found.append((self.ids[best], scores[best]))
        return found
