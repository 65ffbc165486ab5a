"""Weighted MinHash signatures from hashed darts.

A document is a set of word shingles weighted by how often they occur.  Every unit
of an element's weight is a region at which darts are thrown: their ranks are the
arrival times of a Poisson process that a hash of element and region fixes, so two
documents that share a region share its darts.  Each dart falls on one coordinate
of the signature, which keeps the dart of lowest rank.  Two signatures agree on a
coordinate with the weighted Jaccard similarity of their documents.  Only darts up to a
rank that about fills all coordinates are thrown; a document with an empty one
gets more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Bytes of text hashed at a time.
CHUNK_BYTES = 1_000_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _B
    h = (h ^ (h >> np.uint64(29))) * _A
    return h ^ (h >> np.uint64(32))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about :data:`CHUNK_BYTES` each."""
    if texts:
        sizes = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        yield from zip(cuts, cuts[1:])


class WordHasher:
    """64-bit hashes of blank-separated words, taken from running sums over the bytes."""

    def __init__(self) -> None:
        self.power, self.inverse = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            step = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))
            self.power, self.inverse = step(_A), step(np.uint64(pow(int(_A), -1, 1 << 64)))

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word."""
        raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self._grow(len(raw))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.power[: len(raw)])])
        edges = np.flatnonzero(np.diff(_BLANK[raw], prepend=True))
        first, last = edges[::2], edges[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        return mixed((sums[last] - sums[first]) * self.inverse[first]), np.searchsorted(ends, first, "right")


def shingle_regions(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per shingle occurrence, and its text number.

    The n-th occurrence of a shingle in a text is a region of its own.  A text of fewer
    than five words is one shingle; one without words has none.
    """
    n = len(words)
    if not n:
        return words, text
    hashes = np.zeros(n, np.uint64)
    for k in range(min(n, SHINGLE_WORDS)):
        inside = np.zeros(n, bool)
        inside[: n - k] = text[k:] == text[: n - k]
        hashes[: n - k] = np.where(inside[: n - k], hashes[: n - k] * _A + words[k:], hashes[: n - k])
    full = np.zeros(n, bool)
    whole = max(0, n - SHINGLE_WORDS + 1)  # shingles that fit before the end
    full[:whole] = text[n - whole :] == text[:whole]
    begins = np.concatenate([[True], text[1:] != text[:-1]])
    keep = full | begins
    hashes, text = mixed(hashes[keep]), text[keep]
    order = np.argsort(hashes ^ mixed(text.astype(np.uint64)), kind="stable")
    h, t = hashes[order], text[order]
    fresh = np.concatenate([[True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])])
    at = np.arange(len(h))
    nth = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return mixed(h + nth.astype(np.uint64) * _B), t


def signatures(regions: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """``n_texts`` rows of ``size`` darts; all zero for a text without regions."""
    found = np.zeros((n_texts, size), np.uint64)
    weight = np.bincount(text, minlength=n_texts)
    limit = size * (np.log(size) + 2) / np.maximum(weight, 1)
    open_ = weight > 0
    while open_.any():
        mine = open_[text]
        signed, full = _thrown(regions[mine], text[mine], limit, n_texts, size)
        done = open_ & full
        found[done] = signed[done]
        open_, limit = open_ & ~full, limit * 2
    return found


def _thrown(regions, text, limit, n_texts, size) -> tuple[np.ndarray, np.ndarray]:
    """Signatures from all darts up to each text's rank limit, and which of them are full."""
    rank, slots, ranks, darts, turn = np.zeros(len(regions)), [], [], [], 0
    while len(regions):
        turn += 1
        dart = mixed(regions + np.uint64(turn * int(_A) % (1 << 64)))
        rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
        near = rank <= limit[text]
        regions, text, rank, dart = regions[near], text[near], rank[near], dart[near]
        slots.append(text * size + (mixed(dart) % np.uint64(size)).astype(np.int64))
        ranks.append(rank)
        darts.append(dart)
    slot, reached, dart = np.concatenate(slots), np.concatenate(ranks), np.concatenate(darts)
    best = np.full(n_texts * size, np.inf)
    np.minimum.at(best, slot, reached)
    kept = reached == best[slot]
    signed = np.zeros(n_texts * size, np.uint64)
    signed[slot[kept]] = dart[kept]
    return signed.reshape(n_texts, size), np.isfinite(best.reshape(n_texts, size)).all(1)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts given their regions."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(len(a) + len(b) - shared, 1)
