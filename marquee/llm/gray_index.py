"""A hierarchical index over 64-bit fingerprints in Gray order, and the links it finds.

Fingerprints sorted by their rank in the Gray code stand next to others that differ in few bits.  Neighbours are put
under one node, nodes under a node above, and every node keeps the bits that all fingerprints below it have in common.
Two nodes whose common bits already differ in more than the allowed number of places hold no pair to link,
so both groups are dropped at once.  The difference only grows on the way down, until it is that of two
fingerprints.  Nodes that lie in one linked group altogether need no comparison either, so a dense
group costs a few comparisons per member, not one per pair.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
# Pairs of nodes compared at once.
PAIRS = 1 << 17
# Every fingerprint is first compared with those so many places further on, which joins most of a dense group.
AHEAD = sorted({*range(1, 33), *(1 << k for k in range(6, 40))})


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of every 64-bit value in the Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (the first member of everyone's group) after the groups of ``a`` and ``b`` are joined pairwise."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


class GrayIndex:
    """Nodes over ``bits``, which are sorted by ``part`` and, within one part, by Gray rank.

    Fingerprints of different parts are not compared; each part has a root of its own.
    """

    def __init__(self, bits: np.ndarray, part: np.ndarray):
        fresh = np.concatenate([[True], part[1:] != part[:-1]])
        self.part = part = np.cumsum(fresh) - 1
        self.widest = int(np.bincount(part).max())
        self.every, self.some, self.first, self.last = [bits], [bits], [], []
        while len(part) > part[-1] + 1 or not self.first:
            at = np.arange(len(part))
            inside = at - np.maximum.accumulate(np.where(np.diff(part, prepend=-1) > 0, at, 0))
            cuts = np.flatnonzero(inside % FAN_OUT == 0)
            self.first.append(cuts)
            self.last.append(np.append(cuts[1:], len(part)))
            self.every.append(np.bitwise_and.reduceat(self.every[-1], cuts))
            self.some.append(np.bitwise_or.reduceat(self.some[-1], cuts))
            part = part[cuts]

    def _groups(self, label: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest group below every node, level by level."""
        levels = [(label, label)]
        for cuts in self.first:
            levels.append((np.minimum.reduceat(levels[-1][0], cuts), np.maximum.reduceat(levels[-1][1], cuts)))
        return levels

    def _near(self, a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints below the lowest nodes ``a`` and ``b`` that differ in at most ``most`` bits."""
        below = lambda nodes: np.minimum(self.first[0][nodes][:, None] + np.arange(FAN_OUT), self.last[0][nodes][:, None] - 1)
        x, y = below(a), below(b)
        bits = self.every[0]
        pair, i, j = np.nonzero(np.bitwise_count(bits[x][:, :, None] ^ bits[y][:, None, :]) <= most)
        return x[pair, i], y[pair, j]

    def link(self, label: np.ndarray, most: int) -> np.ndarray:
        """``label`` after joining all fingerprints of one part that differ in at most ``most`` bits."""
        bits = self.every[0]
        for ahead in AHEAD:
            if ahead >= self.widest:
                break
            near = np.bitwise_count(bits[ahead:] ^ bits[:-ahead]) <= most
            at = np.flatnonzero(near & (self.part[ahead:] == self.part[:-ahead]))
            label = joined(label, at, at + ahead)
        groups, roots = self._groups(label), np.arange(len(self.every[-1]))
        waiting = [(len(self.first), roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS:
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            every, some, (low, high) = self.every[level], self.some[level], groups[level]
            differ = (every[a] & ~some[b]) | (every[b] & ~some[a])
            one_group = (low[a] == high[b]) & (high[a] == low[b])
            open_ = (np.bitwise_count(differ) <= most) & ~one_group
            a, b = a[open_], b[open_]
            if level == 1:
                x, y = self._near(a, b, most)
                if (label[x] != label[y]).any():
                    label = joined(label, x, y)
                    groups = self._groups(label)
            elif len(a):
                first, last = self.first[level - 1], self.last[level - 1]
                wide = last[b] - first[b]
                count = (last[a] - first[a]) * wide
                pair = np.repeat(np.arange(len(a)), count)
                nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
                x, y = first[a][pair] + nth // wide[pair], first[b][pair] + nth % wide[pair]
                waiting.append((level - 1, x[x <= y], y[x <= y]))
        return label
