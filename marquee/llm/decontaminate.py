"""Benchmark passages in documents, found by shared character q-grams and confirmed by alignment.

Two strings of about ``m`` characters within ``k`` edits share at least
``m - q + 1 - k * q`` q-grams, and these lie within ``k`` of one diagonal (text position
less item position).  Shared q-grams are therefore counted per overlapping band of
diagonals; a stretch with enough of them may hold a passage, and a banded alignment
decides.  A passage is 80 characters of an item, or the whole of a shorter one, with at
most one edit in 16; letter case and the kind of blank do not matter.  Items under
:data:`MIN_PASSAGE` characters would match inside other words by chance: they count where they
stand whole, without edits, between word bounds.

The benchmark is the query set: it is indexed in blocks of bounded size, and all documents
are compared with each block.  Only the block's index is sent to the workers.

Defined results: null texts hold nothing and match nothing, nor do items without a letter or digit;
repeated documents and repeated items each give their own rows; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q, PASSAGE, CHARS_PER_EDIT, MIN_PASSAGE = 12, 80, 16, 24
# Characters of benchmark text in one block's index.
BLOCK_CHARS = 4_000_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_OUTSIDE = 0xFFFFFFFF

MATCHES = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


def folded(text: str) -> np.ndarray:
    """Code points in lower case, every control character as a blank."""
    low = text.lower()
    codes = np.frombuffer((low if len(low) == len(text) else text).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.maximum(codes, 32)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each q-gram, built from halves: of 2, 4 and 8 characters, then 12."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    h = codes.astype(np.uint64) * _SPREAD
    for width in (1, 2, 4):
        h = (h[:-width] * _SPREAD) ^ (h[width:] >> np.uint64(7)) ^ h[width:]
        if width == 2:
            four = h
    return (h[:-4] * _SPREAD) ^ four[8:]


def budget(length: int) -> tuple[int, int, int]:
    """Passage length, allowed edits and least number of shared q-grams for an item."""
    m = min(length, PASSAGE)
    edits = min(m // CHARS_PER_EDIT, (m - Q) // Q)
    return m, edits, m - Q + 1 - edits * Q


def as_text(codes: np.ndarray) -> str:
    return codes.astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")


class ShortItems:
    """Items too short for q-grams, found whole between word bounds."""

    def __init__(self, ids: list[int], texts: list[str]):
        by_text: dict[str, list[int]] = {}
        for item_id, text in zip(ids, texts):
            item = as_text(folded(text)).strip()
            if any(c.isalnum() for c in item):
                by_text.setdefault(item, []).append(item_id)
        self.items = ahocorasick.Automaton()
        for item, same in by_text.items():
            self.items.add_word(item, (len(item), same))
        self.items.make_automaton()

    def passages(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item id, start, end, 0)`` for each item in the text, at its first place."""
        if not len(self.items):
            return
        text, seen = as_text(codes), set()
        for last, (size, ids) in self.items.iter(text):
            start, end = last + 1 - size, last + 1
            inside_word = (start and text[start - 1].isalnum() and text[start].isalnum()) or (
                text[last].isalnum() and text[end : end + 1].isalnum()
            )
            if not inside_word and text[start:end] not in seen:
                seen.add(text[start:end])
                yield from ((item_id, start, end, 0) for item_id in ids)


class ItemIndex:
    """One block of items: the q-grams of long ones, and the short ones as they are."""

    def __init__(self, ids: list[int], texts: list[str]):
        short = [len(t) < MIN_PASSAGE for t in texts]
        self.short = ShortItems(*([x for x, s in zip(column, short) if s] for column in (ids, texts)))
        self.ids = [i for i, s in zip(ids, short) if not s]
        self.codes = [folded(t) for t, s in zip(texts, short) if not s]
        grams = [gram_hashes(c) for c in self.codes] or [np.zeros(0, np.uint64)]
        hashes = np.concatenate(grams)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.bits = np.uint64(64 - min(26, max(16, len(hashes).bit_length() + 6)))
        self.maybe = np.zeros(1 << (64 - int(self.bits)), bool)
        self.maybe[(hashes * _SPREAD) >> self.bits] = True

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text position, item and item position of every shared q-gram."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.maybe[(hashes * _SPREAD) >> self.bits])
        first = np.searchsorted(self.hashes, hashes[at], "left")
        n = np.searchsorted(self.hashes, hashes[at], "right") - first
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.item[entry], self.place[entry]

    def passages(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``(item id, start, end, edits)`` for each item with a passage in the text."""
        codes = folded(text)
        yield from self.short.passages(codes)
        at, item, place = self.hits(codes)
        order = np.argsort(item, kind="stable")
        at, item, place = at[order], item[order], place[order]
        edges = np.flatnonzero(np.diff(item, prepend=-1))
        for first, end in zip(edges, np.append(edges[1:], len(item))):
            i = item[first]
            m, edits, least = budget(len(self.codes[i]))
            if end - first >= least and (found := self._aligned(codes, i, at[first:end], place[first:end], m, edits, least)):
                yield self.ids[i], *found

    def _aligned(self, codes, i, at, place, m, edits, least) -> tuple[int, int, int] | None:
        width = edits + 1
        diagonal = (at - place) // width
        for band in np.unique(np.concatenate([diagonal, diagonal - 1])):
            inside = (diagonal == band) | (diagonal == band + 1)  # two widths; the next band shares one
            if inside.sum() < least:
                continue
            order = np.argsort(at[inside], kind="stable")
            a, p = at[inside][order], place[inside][order]
            dense = np.flatnonzero(a[least - 1 :] - a[: len(a) - least + 1] <= m + edits - Q)
            for t in dense:
                best = self._edits(codes, self.codes[i], a[t], p[t], p[t + least - 1], m, edits)
                if best <= edits:
                    return int(a[t]), int(a[-1]) + Q, int(best)
        return None

    @staticmethod
    def _edits(codes, item, at, first, last, m, edits) -> int:
        """Fewest edits between the text near ``at`` and any passage of the item that holds both q-grams."""
        if first + m <= len(item) and np.array_equal(codes[at : at + m], item[first : first + m]):
            return 0
        starts = np.arange(max(0, min(last + Q - m, len(item) - m)), min(first, len(item) - m) + 1)
        if not len(starts):
            return m
        padded = np.concatenate([np.full(m + edits, _OUTSIDE, np.uint32), codes, np.full(m + 2 * edits, _OUTSIDE, np.uint32)])
        begin = at - (first - starts) + m  # of the band: ``edits`` before the passage's own place
        texts = padded[np.clip(begin[:, None] + np.arange(m + 2 * edits), 0, len(padded) - 1)]
        return banded_edits(item[starts[:, None] + np.arange(m)], texts, edits)


def banded_edits(passages: np.ndarray, texts: np.ndarray, edits: int) -> int:
    """Fewest edits over all rows, where a text may start and end anywhere within the band."""
    width = 2 * edits + 1
    cost, slots = np.zeros((len(passages), width), np.int32), np.arange(width, dtype=np.int32)
    for r in range(passages.shape[1]):
        step = cost + (texts[:, r : r + width] != passages[:, r : r + 1])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - slots, 1) + slots
    return int(cost.min())


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over blocks of items, each of about :data:`BLOCK_CHARS` characters.

    A hash of the item decides its block, so only one block at a time leaves the cluster.
    """
    rows = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string").alias("text")).where("length(text) > 0")
    blocks = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for block in range(blocks):
        some = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if some:
            yield ItemIndex([r["item_id"] for r in some], [r["text"] for r in some])


def benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` of every benchmark passage in ``docs``.

    One row per document and item, at its first confirmed place; ``start`` and ``end``
    bound the shared stretch in characters.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def matches(index: ItemIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                rows = [(doc_id, *found) for doc_id, text in pairs if text for found in shared.value.passages(text)]
                if rows:
                    kinds = [pa.int64()] * 4 + [pa.int32()]
                    names = ["doc_id", "item_id", "start", "end", "edits"]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        return texts.mapInArrow(search, MATCHES)

    found = [matches(index) for index in item_blocks(items)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], MATCHES)
