"""Longest common extensions of a sequence through its suffix tree."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class SuffixTree:
    """The suffix tree of a sequence of whole numbers whose last one occurs only there.

    ``rank`` is the place of each suffix in sorted order.  ``common(i, j)`` gives the length of
    the longest common start of suffixes in constant time each: an Euler tour of the tree
    meets their lowest common ancestor as the lowest node between their two leaves.
    """

    def __init__(self, symbols: Sequence[int]):
        self._build(list(symbols))
        self._tour()

    def _build(self, symbols: list[int]) -> None:
        """Ukkonen's construction.  Node 0 is the root; leaf ``i`` is written ``~i``."""
        self._children: list[dict[int, int]] = [{}]
        # Where the edge into a node starts in the sequence, and how long it is.
        starts, sizes, links = [0], [0], [0]
        leaf_starts = [0] * len(symbols)
        children = self._children
        node = edge = length = leaf = 0
        for at, symbol in enumerate(symbols):
            unlinked = 0
            while leaf <= at:
                if not length:
                    edge = at
                below = children[node].get(symbols[edge])
                if below is None:
                    children[node][symbols[edge]] = ~leaf
                    leaf_starts[leaf] = at
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    if below >= 0 and length >= sizes[below]:
                        edge += sizes[below]
                        length -= sizes[below]
                        node = below
                        continue
                    start = starts[below] if below >= 0 else leaf_starts[~below]
                    if symbols[start + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    new = len(children)
                    children.append({symbols[start + length]: below, symbol: ~leaf})
                    starts.append(start)
                    sizes.append(length)
                    links.append(0)
                    children[node][symbols[edge]] = new
                    if below >= 0:
                        starts[below] += length
                        sizes[below] -= length
                    else:
                        leaf_starts[~below] += length
                    leaf_starts[leaf] = at
                    if unlinked:
                        links[unlinked] = new
                    unlinked = new
                leaf += 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - length
        self._sizes = sizes

    def _tour(self) -> None:
        """Visit the leaves in sorted order, noting the depth of the node passed between neighbours."""
        leaves: list[int] = []
        passed: list[int] = []
        # Node to visit, depth of its parent, and depth of the node passed since the last leaf.
        stack = [(0, 0, 0)]
        while stack:
            node, above, turned = stack.pop()
            if node < 0:
                leaves.append(~node)
                passed.append(turned)
                continue
            depth = above + self._sizes[node]
            children = self._children[node]
            first, *others = sorted(children)
            stack.extend((children[symbol], depth, depth) for symbol in reversed(others))
            stack.append((children[first], depth, turned))
        del self._children, self._sizes
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        # Lowest depth over stretches of 1, 2, 4, ... neighbours.
        self._lowest = [np.array(passed, dtype=np.int32)]
        span = 1
        while 2 * span < len(passed):
            level = self._lowest[-1]
            self._lowest.append(np.minimum(level[:-span], level[span:]))
            span *= 2

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at ``i`` and ``j``, which differ."""
        one, other = self.rank[i], self.rank[j]
        low, high = np.minimum(one, other) + 1, np.maximum(one, other) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            lowest = self._lowest[k]
            found[own] = np.minimum(lowest[low[own]], lowest[high[own] - (1 << int(k))])
        return found
