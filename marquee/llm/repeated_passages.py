"""Removal of repeated text: every byte of a 100-byte string that also starts earlier.

"Earlier" is in a document of smaller id, or further up in the same one.  Texts are taken as
UTF-8 bytes, and strings never cross documents.

All 100-byte strings of a corpus cannot be sorted in one place, so they are first dealt to
shards by content.  Every such string belongs to its anchor: the 24-byte string in it with the
smallest hash, the first of equal ones.  Equal strings have equal anchors, and anchors that occur once
cannot be part of a repeat, which leaves a small share of the text.  The strings of one anchor start next to
each other; together they are its context.  Equal contexts count as one, its first.

Where contexts of an anchor differ, its strings are cut into pieces of up to :data:`STEP` strings by their distance to the
anchor.  All strings of a piece share at least 90 bytes, by which pieces are dealt; again equal ones count as one.
So a line that many documents hold is settled here, but for the strings that reach a little over its ends.
Each shard builds a suffix array over its pieces; neighbours in it that agree for 100 bytes are repeats, and all but the
earliest are removed.  If more than :data:`MANY` different pieces share their 90 bytes, which
would overfill a shard, they are dealt by single strings, and those that occur once are left out.

Defined results: a null text has no bytes; texts under 100 bytes lose nothing; document ids must be unique;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.dart_minhash import mixed
from marquee.llm.storage import stored
from marquee.llm.suffix_array import common_prefixes, suffix_array

LENGTH, ANCHOR = 100, 24
# Strings in one piece.
STEP = 11
MANY = 10_000
# Pieces handed on at a time.
BATCH_PIECES = 5_000
# Bytes of context in one suffix array.
SHARD_BYTES = 2_000_000
_A = np.uint64(0x9E3779B97F4A7C15)


class Roller:
    """Hashes of any stretch of a text, from running sums."""

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def sums(self, raw: np.ndarray) -> np.ndarray:
        if len(self.power) <= len(raw):
            n = 2 * len(raw) + 1
            step = lambda base: np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))
            self.power, self.inverse = step(_A), step(np.uint64(pow(int(_A), -1, 1 << 64)))
        return np.append(np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.power[: len(raw)]))

    def stretch(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _least(values: np.ndarray, width: int, choose=np.minimum) -> np.ndarray:
    """The least (or greatest) of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = choose(values[:-step], values[step:]), have + step
    return values


def anchors(raw: np.ndarray, roller: Roller) -> tuple[np.ndarray, ...]:
    """Hash, position, first and last string, and context hash of every anchor in a text of 100 bytes or more."""
    sums, n = roller.sums(raw), len(raw)
    at = np.arange(n - ANCHOR + 1)
    hashes = roller.stretch(sums, at, at + ANCHOR)
    width = LENGTH - ANCHOR + 1
    least = _least(hashes, width)
    padding = np.zeros(width - 1, np.uint64)
    best = _least(np.concatenate([padding, least, padding]), width, np.maximum)
    place = np.flatnonzero(hashes == best)
    # From one string to the next the anchor changes only with the least hash, or where it is left behind.
    change = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    change = np.union1d(change, place[place < len(least) - 1] + 1)
    own = np.searchsorted(place, change)
    wrong = np.flatnonzero(hashes[place[own]] != least[change])
    while len(wrong):
        own[wrong] += 1
        wrong = wrong[hashes[place[own[wrong]]] != least[change[wrong]]]
    new = np.append(True, own[1:] != own[:-1])
    place, first = place[own[new]], change[new]
    last = np.append(first[1:], len(least)) - 1
    return hashes[place], place, first, last, roller.stretch(sums, first, last + LENGTH)


def text_anchors(docs: DataFrame) -> DataFrame:
    """``anchor, context, doc_id, start, strings, lead`` of every anchor in ``docs``.

    Its ``strings`` 100-byte strings begin at ``start``, ``lead`` bytes before the anchor.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, names = Roller(), ["anchor", "context", "doc_id", "start", "strings", "lead"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                parts = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                    if len(raw) >= LENGTH:
                        h, place, first, last, context = anchors(raw, roller)
                        small = [(last - first + 1).astype(np.int16), (place - first).astype(np.int16)]
                        parts.append((h.astype(np.int64), context.astype(np.int64), np.full(len(h), doc_id), first, *small))
                if parts:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts)], names=names)

    kinds = "anchor bigint, context bigint, doc_id bigint, start bigint, strings smallint, lead smallint"
    return docs.select("doc_id", "text").mapInArrow(find, kinds)


def cut_pieces(texts: DataFrame) -> DataFrame:
    """``key, content, doc_id, start, strings, piece`` for the ``contexts`` (``start, strings, lead``) listed with each text.

    ``key`` is the hash of the bytes that all strings at these distances to their anchor hold, ``content`` that of the piece.
    """

    near = np.arange(0, LENGTH - ANCHOR + 1, STEP)[:, None]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller()
        for batch in batches:
            lists = batch.column("contexts")
            ends = np.cumsum(lists.value_lengths().to_numpy()).tolist()
            contexts = [lists.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "strings", "lead")]
            parts, size = [], 0
            for doc_id, text, a, z in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), [0, *ends], ends):
                data = text.encode("utf-8", "replace")
                sums = roller.sums(np.frombuffer(data, np.uint8))
                start, strings, lead = (c[a:z] for c in contexts)
                # A row for the strings that begin ``near`` to ``near + STEP - 1`` bytes before the anchor.
                nearest = start + lead - near
                first, last = np.maximum(start, nearest - STEP + 1), np.minimum(start + strings - 1, nearest)
                some = first <= last
                distance, nearest, first, end = np.broadcast_to(near, some.shape)[some], nearest[some], first[some], last[some] + LENGTH
                key = roller.stretch(sums, nearest, nearest - STEP + 1 + LENGTH) + distance.astype(np.uint64)
                content = roller.stretch(sums, first, end)
                pieces = [data[i:j] for i, j in zip(first.tolist(), end.tolist())]
                parts.append((key, content, np.full(len(key), doc_id), first, end - first - LENGTH + 1, pieces))
                size += len(pieces)
                if size >= BATCH_PIECES:
                    yield _piece_batch(parts)
                    parts, size = [], 0
            if parts:
                yield _piece_batch(parts)

    kinds = "key bigint, content bigint, doc_id bigint, start bigint, strings smallint, piece binary"
    return texts.select("doc_id", "text", "contexts").mapInArrow(cut, kinds)


def _piece_batch(parts: list[tuple]) -> pa.RecordBatch:
    """The pieces of several texts as one batch."""
    *columns, pieces = zip(*parts)
    kinds = zip(columns, (np.int64, np.int64, np.int64, np.int64, np.int16))
    arrays = [pa.array(np.concatenate(c).astype(kind)) for c, kind in kinds]
    arrays.append(pa.array([piece for some in pieces for piece in some], pa.binary()))
    return pa.record_batch(arrays, names=["key", "content", "doc_id", "start", "strings", "piece"])


def shard_repeats(pieces: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of the repeats found by a suffix array over each shard's pieces.

    Pieces of one key stay together, but for keys of single strings (``many``), which are all alike.  They are in
    order of document and place, so if such a key is cut at a shard's end, carrying its first piece on is enough.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, leader = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                new_key = leader is None or row[0] != leader[0]
                if size >= SHARD_BYTES and (new_key or (row[4] and leader[4])):
                    yield from _repeats(held)
                    held, size = ([] if new_key else [leader]), 0
                leader = row if new_key else leader
                held.append(row)
                size += len(row[3])
        yield from _repeats(held)

    dealt = pieces.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return dealt.select("key", "doc_id", "start", "piece", "many").mapInArrow(find, "doc_id bigint, start bigint, end bigint")


def _repeats(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if len(rows) < 2:
        return
    _, docs, starts, pieces, _ = zip(*rows)
    sizes = np.array([len(p) + 1 for p in pieces])
    begin = np.cumsum(sizes) - sizes
    text = np.zeros(sizes.sum(), np.uint16)  # pieces end in 0, which no byte is
    inside = np.ones(len(text), bool)
    inside[begin + sizes - 1] = False
    text[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint16) + 1
    order = suffix_array(text, LENGTH)
    alike = common_prefixes(text, order, LENGTH)[order] >= LENGTH
    piece = np.repeat(np.arange(len(pieces)), sizes)
    doc = np.unique(np.array(docs), return_inverse=True)[1][piece]
    place = np.arange(len(text)) - begin[piece] + np.array(starts)[piece]
    when = doc * (int(place.max()) + 1) + place
    groups = np.flatnonzero(~alike)
    earliest = np.minimum.reduceat(when[order], groups)
    again = np.sort(order[when[order] > np.repeat(earliest, np.diff(np.append(groups, len(order))))])
    again = again[again + LENGTH < (begin + sizes)[piece[again]]]  # strings that run past their piece are none
    if len(again):
        cut = np.append(True, (np.diff(again) > 1) | (np.diff(piece[again]) > 0))
        first, last = again[cut], again[np.append(cut[1:], True)]
        ids = np.array(docs)[piece[first]]
        yield pa.record_batch([pa.array(ids), pa.array(place[first]), pa.array(place[last] + LENGTH)], names=["doc_id", "start", "end"])


def alike(rows: DataFrame, key: str, content: str, *more: str) -> DataFrame:
    """Per ``key`` and ``content`` the ``first`` of the ``rows`` with ``more`` of its columns, and the number of ``copies``."""
    first = F.min(F.struct("doc_id", "start", *more)).alias("first")
    return stored(rows.groupBy(key, content).agg(first, F.count(F.lit(1)).alias("copies")), f"alike-{content}")


def differing(groups: DataFrame, key: str) -> DataFrame:
    """The ``groups`` of every ``key`` that has several ``kinds``."""
    return groups.join(groups.groupBy(key).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), key)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of repeated bytes; spans may overlap."""
    # Anchors are looked up a second time instead of stored: most occur once, and all would take as much room as the texts.
    twice = text_anchors(docs).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = stored(text_anchors(docs).join(stored(twice, "repeated-anchors"), "anchor"), "candidate-anchors")
    is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))
    contexts = alike(found, "anchor", "context", "strings", "lead")
    copies = found.join(contexts.where("copies > 1"), ["anchor", "context"]).where(~is_first)
    # Stored one by one, so that the disks hold the shuffle files of one part at a time.
    copied = stored(copies.select("doc_id", "start", (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end")), "copied-contexts")
    own = F.collect_list(F.struct("first.start", "first.strings", "first.lead")).alias("contexts")  # as many as the text has anchors
    unlike = differing(contexts, "anchor").groupBy("first.doc_id").agg(own)
    pieces = stored(cut_pieces(docs.select("doc_id", "text").join(unlike, "doc_id")), "pieces")
    groups = alike(pieces, "key", "content")
    copies = pieces.join(groups.where("copies > 1"), ["key", "content"]).where(~is_first)
    copied = copied.union(stored(copies.select("doc_id", "start", (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end")), "copied-pieces"))
    firsts = pieces.join(differing(groups, "key"), ["key", "content"]).where(is_first)
    firsts = firsts.select("key", "doc_id", "start", "piece", (F.col("kinds") > MANY).alias("many"))
    return copied.union(shard_repeats(firsts.where("not many").union(single_strings(firsts.where("many")))))


def single_strings(pieces: DataFrame) -> DataFrame:
    """The 100-byte strings of ``pieces`` that occur more than once, keyed by their content."""
    each = pieces.withColumn("i", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH)))
    string = F.substring("piece", F.col("i") + 1, F.lit(LENGTH))
    each = each.select(F.xxhash64(string).alias("key"), "doc_id", (F.col("start") + F.col("i")).alias("start"), string.alias("piece"), "many")
    return each.join(each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "key", "left_semi")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) for every document."""

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data, at, kept, runs = text.encode("utf-8", "replace"), 0, [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    if span["start"] > at or not runs:
                        kept.append(data[at : span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(kept), runs, kept))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = stored(repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Both joins deal the same rows by the same column, so Spark shuffles the texts once for both.
    named = texts.where("doc_id is not null")
    touched = named.join(spans, "doc_id").select("doc_id", "text", "spans")
    changed = touched.mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    whole = named.join(spans.select("doc_id"), "doc_id", "left_anti").union(texts.where("doc_id is null"))
    none = F.lit(0).cast("bigint")
    return changed.union(whole.select("doc_id", F.octet_length("text").cast("bigint"), none, none, F.encode("text", "utf-8")))
