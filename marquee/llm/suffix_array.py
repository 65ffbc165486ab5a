"""Suffix arrays by induced sorting, and common prefixes in text order, in numpy.

Suffixes are classed by whether they sort before their successor.  The leftmost ones of
each rising run are sorted first, by names of the substrings between them; the order of
all others follows in one sweep up and one sweep down over the first characters.
Order is kept to a given depth only: suffixes that agree that far may stand in any order.
"""

from __future__ import annotations

import numpy as np

_BITS, _PACKED = 10, 6  # a character (up to 511) with its class, and how many make one key


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (small non-negative integers) ordered by their first ``depth`` characters at least."""
    text = np.append(text.astype(np.int64) + 1, 0)
    n = len(text)
    step = np.sign(np.diff(text))
    # An equal neighbour passes its class on: look up the next place where characters differ.
    at = np.where(step != 0, np.arange(n - 1), n)
    following = np.minimum.accumulate(at[::-1])[::-1]
    rising = np.append(np.append(step, 1)[np.minimum(following, n - 1)] > 0, True)
    rising[-2:-1] = False
    first = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    order = first[np.argsort(_ranks(_names(text * 2 + rising, first), depth), kind="stable")]
    falling = _induced(text, ~rising, order, up=True)
    return _merged(text, rising, falling)[1:]


def _names(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The rank of each substring from one leftmost suffix to the next, both ends included."""
    ends, names, done = np.append(first[1:], len(codes) - 1), None, 0
    padded = np.concatenate([codes, np.zeros(_PACKED, np.int64)])
    while names is None or (ends - first >= done).any():
        key = np.zeros(len(first), np.int64)
        for k in range(done, done + _PACKED):
            inside = first + k <= ends
            key = (key << _BITS) | np.where(inside, padded[np.where(inside, first + k, 0)], 0)
        part = _dense(key)
        names = part if names is None else _dense(names * (len(first) + 1) + part)
        done += _PACKED
    return names


def _dense(keys: np.ndarray) -> np.ndarray:
    """Each key's rank among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[: len(keys)])
    return ranks


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the string of names: each round sorts pairs of the last, over twice the distance."""
    ranks, n, reach = names, len(names), 1
    while 2 * reach < depth + 2 and (n == 0 or ranks.max() < n - 1):  # a name spans two characters or more
        after = np.zeros(n, np.int64)
        after[: max(0, n - reach)] = ranks[reach:] + 1
        ranks = _dense(ranks * (n + 1) + after)
        reach *= 2
    return ranks


def _induced(text: np.ndarray, wanted: np.ndarray, seeds: np.ndarray, up: bool) -> list[np.ndarray]:
    """Per first character the ``wanted`` suffixes in order, each found from its successor.

    The sweep goes over characters upwards or downwards.  ``seeds`` are sorted suffixes of
    the other class.
    """
    size = int(text.max()) + 1
    direction = 1 if up else -1
    seeds = seeds if up else seeds[::-1]
    cuts = np.searchsorted(direction * text[seeds], direction * np.arange(size)[::direction], "left")
    starts = dict(zip(range(size)[::direction], zip(cuts, np.append(cuts[1:], len(seeds)))))
    waiting: list[list[np.ndarray]] = [[] for _ in range(size)]
    for c in range(size)[::direction]:
        wave = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        mine = [wave]
        while len(wave):  # predecessors that begin with the same character join this one's end
            before = wave[wave > 0] - 1
            wave = before[(text[before] == c) & wanted[before]]
            mine.append(wave)
        a, z = starts[c]
        waiting[c] = mine
        before = np.concatenate([*mine, seeds[a:z]])
        before = before[before > 0] - 1
        before = before[(text[before] != c) & wanted[before]]
        if len(before):
            ordered = before[np.argsort(text[before].astype(np.uint16), kind="stable")]  # a radix sort
            chars = text[ordered]
            edges = np.flatnonzero(np.diff(chars, prepend=-1))
            for i, j in zip(edges, np.append(edges[1:], len(ordered))):
                waiting[chars[i]].append(ordered[i:j])
    return [np.concatenate(w) if w else np.zeros(0, np.int64) for w in waiting]


def _merged(text: np.ndarray, rising: np.ndarray, falling: list[np.ndarray]) -> np.ndarray:
    """All suffixes, given the falling ones per character: the rising ones are induced from the top down."""
    end = np.array([len(text) - 1])
    above = _induced(text, rising, np.concatenate(falling), up=False)
    above[0] = end
    return np.concatenate([x for c, low in enumerate(falling) for x in (low, above[c][::-1])])


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, how far its suffix agrees with the one before it in ``order``, up to ``most``.

    Taken in text order: where a position and its neighbour in the array both move on by
    one, the agreement is one less, so only the ends of such runs are compared afresh.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    last = np.append((before[1:] != before[:-1] + 1) | (before[:-1] < 0), True)
    ends = at[last]
    reach, open_ = np.zeros(len(ends), np.int64), np.flatnonzero(before[ends] >= 0)
    for k in range(most):
        i, j = ends[open_] + k, before[ends[open_]] + k
        inside = (i < n) & (j < n)
        open_ = open_[inside][text[i[inside]] == text[j[inside]]]
        if not len(open_):
            break
        reach[open_] = k + 1
    # Within a run, positions and their neighbours differ at the same places; beyond its end only the end itself was compared,
    # since the neighbours of later positions are others, and may agree less where the order is cut off.
    differ = np.where((before >= 0) & (text != text[before]), at, n)
    differ = np.minimum.accumulate(differ[::-1])[::-1]
    run = np.cumsum(last) - last
    stop = np.where(differ <= ends[run], differ, (ends + reach)[run])
    return np.where(before >= 0, np.minimum(stop - at, most), 0)
