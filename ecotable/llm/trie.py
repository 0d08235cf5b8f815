"""Double-array tries over phrases of word numbers, walked for many positions at once."""

from __future__ import annotations

import numpy as np

BASE = 256  # word numbers are read digit by digit, so a node has at most so many children


def digits_of(words: np.ndarray, count: int) -> list[np.ndarray]:
    """The ``count`` digits of each word number, highest first."""
    return [(words >> 8 * k) & (BASE - 1) for k in range(count - 1, -1, -1)]


class PhraseTrie:
    """Phrases by their word numbers (rows of ``phrases``, filled up with -1).

    The child of node s by digit c stands at ``base[s] + c``, where ``check``
    holds s.  Nodes with many children are placed first, at random free places.
    """

    def __init__(self, phrases: np.ndarray):
        self.size = len(phrases)
        self.longest = phrases.shape[1] if self.size else 0
        self.digits = max(1, -(-int(phrases.max(initial=0)).bit_length() // 8))
        node, nodes, edges = np.zeros(self.size, np.int64), 1, []
        last = node.copy()
        for k in range(self.longest):
            row = np.flatnonzero(phrases[:, k] >= 0)
            for digit in digits_of(phrases[row, k].astype(np.int64), self.digits):
                edge, child = np.unique(node[row] * BASE + digit, return_inverse=True)
                edges.append(np.column_stack([edge // BASE, edge % BASE, nodes + np.arange(len(edge))]))
                node[row] = nodes + child
                nodes += len(edge)
            last[row] = node[row]
        parent, digit, child = (np.concatenate(edges) if edges else np.zeros((0, 3), np.int64)).T
        self._place(parent, digit, child, nodes)
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[self._slot[last]] = np.arange(self.size)
        del self._slot

    def _place(self, parent: np.ndarray, digit: np.ndarray, child: np.ndarray, nodes: int) -> None:
        size = 8 * nodes + BASE
        random, used = np.random.default_rng(1), np.zeros(size + BASE, bool)
        used[0] = True  # the root
        degree, start = np.bincount(parent, minlength=nodes), np.zeros(nodes, np.int64)
        width = np.ceil(np.log2(np.maximum(degree, 1))).astype(np.int64)[parent]
        for level in range(int(width.max(initial=-1)), -1, -1):
            open_ = np.flatnonzero(width == level)
            while len(open_):
                start[parent[open_]] = random.integers(0, size, nodes)[parent[open_]]
                cell = start[parent[open_]] + digit[open_]
                taken = np.ones(len(open_), bool)
                taken[np.unique(cell, return_index=True)[1]] = False
                failed = np.bincount(parent[open_], taken | used[cell], nodes)[parent[open_]] > 0
                used[cell[~failed]] = True
                open_ = open_[failed]
        slot = np.zeros(nodes, np.int64)
        slot[child] = start[parent] + digit
        self.base, self.check = np.zeros(len(used), np.int32), np.full(len(used), -1, np.int32)
        self.base[slot] = start
        self.check[slot[child]] = slot[parent]
        self._slot = slot

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in ``words``, where -1 parts the pieces; all positions advance together."""
        at, found = np.flatnonzero(words >= 0), [np.zeros(0, np.int32)]
        state, padded = np.zeros(len(at), np.int32), np.append(words, np.full(self.longest, -1, words.dtype))
        for k in range(self.longest):
            word = padded[at + k]
            live = word >= 0
            at, state, word = at[live], state[live], word[live]
            for place in range(self.digits - 1, -1, -1):
                cell = self.base[state] + ((word >> 8 * place) & (BASE - 1))
                live = self.check[cell] == state
                at, state, word = at[live], cell[live], word[live]
            reached = self.phrase[state]
            found.append(reached[reached >= 0])
        return np.bincount(np.concatenate(found), minlength=self.size)
