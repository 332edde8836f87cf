"""Hierarchical navigable small-world graphs over unit vectors, searched many queries at a time.

Every vector is on the lowest level; each level above holds a random sixteenth of the one
below. A search descends from the top, on each level to the nearest vector it can reach, and
ends with a beam on the lowest level. All queries of a batch take each step together.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 32
BATCH = 512
# Queries times vectors that a search keeps marks or cosines for at once.
COMPARED = 1 << 25
# Vectors whose links a search follows in one step.
EXPANDED = 4
# Widest beams: vectors, and share of the graph.
WIDEST = 64
WIDEST_SHARE = 1 / 32


class Graph:
    """``vectors`` (n x d, unit length) and, from the lowest level up, each vector's links (n x LINKS, -1: none)."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        order = np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > LINKS * 2:
            sizes.append(sizes[-1] // LINKS)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            # Members of the level above come first, so searches can enter through them.
            graph.levels.insert(0, np.full((len(vectors), LINKS), -1, np.int32))
            for start in range(0, size, BATCH):
                graph._insert(order[start : min(start + BATCH, size)], order[0] if start else None)
        graph.entry = order[0] if len(order) else 0
        return graph

    def _insert(self, new: np.ndarray, entry: int | None) -> None:
        """Link a batch of vectors with the nearest on the lowest level so far, and with each other."""
        x = self.vectors[new]
        near = np.where(np.eye(len(new), dtype=bool), -np.inf, x @ x.T)
        beam = np.argsort(-near, axis=1)[:, :BUILD_BEAM]
        found = np.where(np.take_along_axis(near, beam, 1) > -np.inf, new[beam], -1)
        if entry is not None:
            self.entry = entry
            found = np.hstack([found, self.search(x, BUILD_BEAM)[0]])
        links = self.levels[0]
        links[new] = self._choose(new, found)
        # Each chosen vector links back; where there are more links than places, they are chosen anew.
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        for first in range(0, int(rank.max(initial=-1)) + 1, LINKS):
            now = (rank >= first) & (rank < first + LINKS)
            nodes, row = np.unique(target[now], return_inverse=True)
            back = np.full((len(nodes), LINKS), -1)
            back[row, rank[now] - first] = source[now]
            links[nodes] = self._choose(nodes, np.hstack([links[nodes], back]))

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """LINKS of each node's candidates: those nearer to it than to one already chosen, then the nearest."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        x = self.vectors[candidates]
        near = np.where(candidates >= 0, np.einsum("kcd,kd->kc", x, self.vectors[nodes]), -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        x = self.vectors[candidates]
        between = x @ x.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for c in range(candidates.shape[1]):
            rival = np.where(chosen, between[:, c], -np.inf).max(axis=1)
            chosen[:, c] = (near[:, c] >= rival) & (candidates[:, c] >= 0) & (chosen.sum(axis=1) < LINKS)
        rank = np.argsort(np.where(chosen, 0, 1) + (candidates < 0), axis=1, kind="stable")[:, :LINKS]
        picked = np.take_along_axis(candidates, rank, 1)
        return np.pad(picked, ((0, 0), (0, LINKS - picked.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, nearest first: numbers (-1: none) and cosines."""
        start = np.full(len(queries), self.entry)
        for links in self.levels[:0:-1]:
            start = self._beam(links, queries, start, 1)[0][:, 0]
        return self._beam(self.levels[0], queries, start, beam)

    def _beam(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        ids = np.full((n, beam), -1)
        near = np.full((n, beam), -np.inf, np.float32)
        ids[:, 0], near[:, 0] = start, np.einsum("qd,qd->q", self.vectors[start], queries)
        done = ids < 0
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[np.arange(n), start] = True
        active = np.arange(n)
        while len(active):
            # The nearest vectors whose links were not followed yet; the beam is in order.
            waiting = ~done[active]
            pick = waiting & (np.cumsum(waiting, axis=1) <= EXPANDED)
            active, pick = active[waiting.any(axis=1)], pick[waiting.any(axis=1)]
            if not len(active):
                break
            row, column = np.nonzero(pick)
            done[active[row], column] = True
            to = links[ids[active[row], column]]
            place = np.cumsum(pick, axis=1)[row, column] - 1
            reached = np.full((len(active), EXPANDED, links.shape[1]), -1)
            reached[row, place] = to
            reached = np.sort(reached.reshape(len(active), -1), axis=1)
            known = seen[active[:, None], reached] | (reached < 0)
            known[:, 1:] |= reached[:, 1:] == reached[:, :-1]
            row, column = np.nonzero(~known)
            fresh = reached[row, column]
            seen[active[row], fresh] = True
            cosine = np.full(reached.shape, -np.inf, np.float32)
            cosine[row, column] = np.einsum("kd,kd->k", self.vectors[fresh], queries[active[row]])
            all_near = np.hstack([near[active], cosine])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[active] = all_near = np.take_along_axis(all_near, order, 1)
            ids[active] = np.where(all_near > -np.inf, np.take_along_axis(np.hstack([ids[active], reached]), order, 1), -1)
            fresh_done = np.hstack([done[active], known])
            done[active] = np.take_along_axis(fresh_done, order, 1) | (all_near == -np.inf)
        return ids, near


def all_within(graph: Graph, queries: np.ndarray, least: float, recall: float, beam: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query number, vector number) of a cosine of at least ``least``, as far as the graph leads to them.

    A query is done when its beam also holds vectors that are not that near; until then, its
    beam is doubled. Of the queries done with a beam, every 20th of a batch, the first included, is
    audited against all vectors. If they found less than ``recall`` of what they should (the vectors near enough,
    and in any case the nearest), all of them go on with the wider beam. Beyond a width of
    WIDEST, or WIDEST_SHARE of the graph if that is more, comparing everything is cheaper.
    """
    n = len(graph.vectors)
    rows, hits, waiting = [], [], np.arange(len(queries))
    batch = max(1, min(BATCH, COMPARED // max(n, 1)))
    while len(waiting):
        beam = beam if beam <= max(WIDEST, WIDEST_SHARE * n) else n
        undone, audit_wanted, audit_found = [], 0, 0
        new_rows, new_hits = [], []
        for start in range(0, len(waiting), batch):
            part = waiting[start : start + batch]
            if beam == n:
                near = queries[part] @ graph.vectors.T
                found, done = np.broadcast_to(np.arange(n), near.shape), np.ones(len(part), bool)
            else:
                found, near = graph.search(queries[part], beam)
                done = near[:, -1] < least
                audited = np.flatnonzero(done)[::20]
                exact = queries[part[audited]] @ graph.vectors.T
                wanted = exact >= np.minimum(least, exact.max(axis=1, keepdims=True))
                row, column = np.nonzero(found[audited] >= 0)
                audit_wanted += wanted.sum()
                audit_found += wanted[row, found[audited][row, column]].sum()
            undone.append(part[~done])
            row, column = np.nonzero((near >= least) & done[:, None])
            new_rows.append(part[row])
            new_hits.append(found[row, column])
        if audit_found >= recall * audit_wanted:
            rows += new_rows
            hits += new_hits
            waiting = np.concatenate(undone)
        beam *= 2
    return np.concatenate(rows or [waiting]), np.concatenate(hits or [waiting])
