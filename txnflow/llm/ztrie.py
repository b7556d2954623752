"""A trie of paths that share prefixes, searched by depth instead of step by step.

Only points where paths part or end are nodes. Each is filed under its handle:
the key at the depth, along the edge that leads to it, that the highest power of two divides. The
place where a new path leaves the trie is then found by a binary search over depths, with one lookup each.

A key stands for the whole path that leads to it, so paths are equal up to a depth if their keys there are.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass


def two_fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(slots=True)
class Node:
    """The end of an edge: its path leads from ``above`` to ``depth`` through ``path``, whose first key has depth 1."""

    path: Sequence[Hashable]
    above: int
    depth: int
    parent: Node | None
    ends: int = 0
    lowest: int | None = None


class ZTrie:
    """Paths below one root, each with an owner; counts the paths through every node and keeps their lowest owner."""

    def __init__(self) -> None:
        self.root = Node((), 0, 0, None)
        self._handles: dict[Hashable, Node] = {}
        self._edges: dict[Hashable, Node] = {}  # by their first key
        self.nodes: list[Node] = []

    def _put(self, node: Node) -> None:
        self._handles[node.path[two_fattest(node.above, node.depth) - 1]] = node

    def _deepest(self, path: Sequence[Hashable]) -> Node:
        """The deepest node that ``path`` leads through."""
        low, high, found = 0, len(path), self.root
        while low < high:
            at = two_fattest(low, high)
            node = self._handles.get(path[at - 1])
            if node is None:
                high = at - 1
            elif node.depth <= len(path) and node.path[node.depth - 1] == path[node.depth - 1]:
                low, found = node.depth, node
            else:  # the path leaves the edge between its handle and its end
                return node.parent
        return found

    def insert(self, path: Sequence[Hashable], owner: int) -> None:
        if not path:
            return
        node = self._deepest(path)
        if node.depth < len(path):
            edge = self._edges.get(path[node.depth])
            if edge:
                node = self._split(edge, path)
            if node.depth < len(path):
                node = self._add(Node(path, node.depth, len(path), node))
        node.ends += 1
        node.lowest = owner if node.lowest is None else min(node.lowest, owner)

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self._edges[node.path[node.above]] = node
        self._put(node)
        return node

    def _split(self, edge: Node, path: Sequence[Hashable]) -> Node:
        """A new node where ``path`` leaves ``edge``, or ends on it."""
        low, high = edge.above + 1, min(edge.depth, len(path))
        while low < high:
            at = (low + high + 1) // 2
            if edge.path[at - 1] == path[at - 1]:
                low = at
            else:
                high = at - 1
        upper = self._add(Node(edge.path, edge.above, low, edge.parent))
        edge.above, edge.parent = low, upper
        self._edges[edge.path[low]] = edge
        self._put(edge)
        return upper

    def expanded(self) -> Iterator[tuple[Sequence[Hashable], int, int, int]]:
        """``(path, depth, number of paths, lowest owner)`` for every depth of every edge."""
        for node in sorted(self.nodes, key=lambda n: -n.depth):
            for depth in range(node.above + 1, node.depth + 1):
                yield node.path, depth, node.ends, node.lowest
            up = node.parent
            up.ends += node.ends
            up.lowest = node.lowest if up.lowest is None else min(up.lowest, node.lowest)
