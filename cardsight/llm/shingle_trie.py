"""A prefix tree of ordered sets that finds the sets similar to a new one."""

from __future__ import annotations

import numpy as np


class _Node:
    """The elements `run` behind the parent's; sets below have from `least` to `most` elements.
    `one` is a set below, and `alike` says that all sets below were connected to it."""

    __slots__ = ("run", "depth", "children", "ends", "least", "most", "one", "alike")

    def __init__(self, run: np.ndarray, depth: int, size: int, one: int):
        self.run, self.depth, self.children, self.ends = run, depth, {}, []
        self.least = self.most = size
        self.one, self.alike = one, True


class SimilarityTrie:
    """Connects sets i and j whenever 100 * |i & j| >= percent * |i | j|.

    Sets are ascending arrays of numbers below `universe`, in one global order that puts
    frequent elements first, so similar sets share long beginnings. A search counts the
    overlap with each shared beginning once, and leaves a subtree when even a full match of
    what remains could not reach the threshold, or when all sets in it are connected to the
    searching one already."""

    def __init__(self, universe: int, percent: int, connected: list[int]):
        self.percent, self.parent = percent, connected
        self.mask = np.zeros(universe, bool)
        self.root = _Node(np.zeros(0, np.int64), 0, 0, 0)
        self.root.least, self.root.alike = 1 << 60, False

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, i: int, x: np.ndarray) -> list[int]:
        """Connect set i to earlier sets, store it, and return those it was first connected to."""
        links = self._search(i, x)
        self._insert(i, x)
        return links

    def _search(self, i: int, x: np.ndarray) -> list[int]:
        links, todo = [], [(child, 0) for child in self.root.children.values()]
        self.mask[x] = True
        while todo:
            node, overlap = todo.pop()
            if node.alike and self.find(node.one) == self.find(i):
                continue
            # An overlap of o gives the similarity o / (|x| + |y| - o).
            needed = self.percent * (len(x) + node.least) / (100 + self.percent)
            if overlap + min(len(x), node.most - node.depth + len(node.run)) < needed:
                continue
            overlap += int(np.count_nonzero(self.mask[node.run]))
            left = len(x) - int(np.searchsorted(x, node.run[-1], "right"))
            if overlap + min(left, node.most - node.depth) < needed:
                continue
            for j in node.ends:
                if 100 * overlap >= self.percent * (len(x) + node.depth - overlap) and self.find(i) != self.find(j):
                    self.parent[self.find(i)] = self.find(j)
                    links.append(j)
            todo += [(child, overlap) for child in node.children.values()]
        self.mask[x] = False
        return links

    def _insert(self, i: int, x: np.ndarray) -> None:
        node, at = self.root, 0
        while True:
            node.least, node.most = min(node.least, len(x)), max(node.most, len(x))
            node.alike = node.alike and self.find(node.one) == self.find(i)
            if at == len(x):
                node.ends.append(i)
                return
            child = node.children.get(int(x[at]))
            if child is None:
                leaf = node.children[int(x[at])] = _Node(x[at:], len(x), len(x), i)
                leaf.ends.append(i)
                return
            n = min(len(child.run), len(x) - at)
            differ = np.flatnonzero(child.run[:n] != x[at:at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.run):  # split the child where the two part
                upper = _Node(child.run[:same], child.depth - len(child.run) + same, 0, child.one)
                upper.least, upper.most, upper.alike = child.least, child.most, child.alike
                upper.children[int(child.run[same])] = child
                child.run = child.run[same:]
                node.children[int(x[at])] = child = upper
            node, at = child, at + same
