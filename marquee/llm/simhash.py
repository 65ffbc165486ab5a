"""Near duplicates by SimHash: 64-bit fingerprints of word shingles, linked where they differ in few bits.

Equal fingerprints count once.  The 64 bits are cut into six segments.  Two fingerprints that differ in at most four
bits agree on two segments or more, so each fingerprint is dealt to 15 places: one for every pair of segments, with
their bits.  Places are sorted, the fingerprints of one by their rank in the Gray code, and cut into blocks of bounded
size, each searched with a hierarchical index (:mod:`marquee.llm.gray_index`) that links its members.  A place cut
over several blocks can only hold further links between groups that are still apart: there, the fingerprints outside its
largest group are compared with all of its blocks.  No link is lost, and only links that join two groups are written.

Defined results: a text without words, or null, has fingerprint zero and is linked like any other; under four words the
whole text is one shingle; a document without an id belongs to its group but never names it, so a group of only such
documents has a null ``component_id``; repeated ids give a row each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.components import connected_groups
from marquee.llm.gray_index import GrayIndex, gray_rank
from marquee.llm.storage import stored
from marquee.operators.skew import heavy_keys, salted_join

SHINGLE_WORDS, SEED, MOST_BITS = 4, 42, 4
SEGMENTS = [(0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64)]
# Fingerprints searched at once; a place with more is cut.
BLOCK_ROWS = 50_000
# Shingles whose bits are counted at once.
SHINGLES = 100_000


def fingerprint(text: str | None) -> int:
    """The text's fingerprint: every bit that is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = (b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(n))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for a in range(0, n, SHINGLES):
        part = hashes[a : a + SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits``: every document's fingerprint as a signed number."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64).astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits)], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sign, "doc_id bigint, bits bigint")


def placed(distinct: DataFrame) -> DataFrame:
    """``pair, shared, rank, bits``: every fingerprint at its 15 places, with its rank in the Gray code."""
    mask = lambda segments: sum((1 << z) - (1 << a) for a, z in segments)
    signed = lambda number: number - (1 << 64) if number >> 63 else number
    masks = [signed(mask(two)) for two in combinations(SEGMENTS, 2)]
    rank = F.col("bits")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    ranked = distinct.select("bits", rank.alias("rank"))
    dealt = ranked.select("bits", "rank", F.posexplode(F.array(*map(F.lit, masks))).alias("pair", "mask"))
    return dealt.select("pair", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "rank", "bits")


def linked_blocks(places: DataFrame) -> DataFrame:
    """Links ``a, b`` inside blocks of sorted ``places``, and a row with ``pair, shared`` for each place at a block's edge."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield _links_of_block(waiting)
                waiting, rows = [], 0
        if rows:
            yield _links_of_block(waiting)

    order = ["pair", "shared", "rank"]
    ordered = places.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(search, "a bigint, b bigint, pair int, shared bigint")


def _links_of_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    block = pa.Table.from_batches(batches)
    bits, pair, shared = (block.column(c).to_numpy() for c in ("bits", "pair", "shared"))
    place = np.cumsum((np.diff(pair, prepend=-1) != 0) | (np.diff(shared, prepend=0) != 0))
    label = GrayIndex(bits.astype(np.uint64), place).link(np.arange(len(bits)), MOST_BITS)
    moved = np.flatnonzero(label != np.arange(len(bits)))
    edges = [0, -1] if place[0] != place[-1] else [0]
    none = lambda n: [None] * n
    return pa.record_batch(
        [
            pa.array(bits[moved].tolist() + none(len(edges)), pa.int64()),
            pa.array(bits[label[moved]].tolist() + none(len(edges)), pa.int64()),
            pa.array(none(len(moved)) + pair[edges].tolist(), pa.int32()),
            pa.array(none(len(moved)) + shared[edges].tolist(), pa.int64()),
        ],
        names=["a", "b", "pair", "shared"],
    )


def links_across_blocks(rows: DataFrame) -> DataFrame:
    """Links ``a, b`` between the groups of each place in ``rows`` (``pair, shared, bits, group``)."""
    place = ["pair", "shared"]
    told = rows.groupBy(*place).agg(
        F.mode("group").alias("main"),
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"),
        (F.min("group") != F.max("group")).alias("apart"),
    )
    dealt = rows.join(told.where("apart"), place).withColumn("own", F.pmod(F.xxhash64("bits"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    columns = [*place, "i", "j", "bits", "group"]
    asking = dealt.where("group != main").withColumn("i", F.col("own")).withColumn("j", every)
    asked = dealt.withColumn("j", F.col("own")).withColumn("i", every)
    return asking.select(columns).union(asked.select(columns)).groupBy(*place, "i", "j").applyInArrow(_links_between, "a bigint, b bigint")


def _links_between(block: pa.Table) -> pa.Table:
    """One link for each two groups of the block that are joined."""
    bits, group = block.column("bits").to_numpy(), block.column("group").to_numpy()
    order = np.argsort(gray_rank(bits.astype(np.uint64)), kind="stable")
    bits, group = bits[order], group[order]
    _, first, number = np.unique(group, return_index=True, return_inverse=True)
    before = first[number]
    after = GrayIndex(bits.astype(np.uint64), np.zeros(len(bits), np.int64)).link(before, MOST_BITS)
    moved = np.flatnonzero((before == np.arange(len(bits))) & (after != before))
    return pa.table({"a": bits[moved], "b": bits[after[moved]]})


def similar_fingerprints(distinct: DataFrame) -> DataFrame:
    """``bits, group`` of every fingerprint in ``distinct`` (``bits``) that is linked to another one."""
    found = stored(linked_blocks(placed(distinct)), "fingerprint-links")
    links = found.where("a is not null").select("a", "b").distinct()
    groups = connected_groups(links).select(F.col("id").alias("bits"), "group")
    cut = found.where("pair is not null").groupBy("pair", "shared").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
    rows = placed(distinct).join(cut.drop("pieces"), ["pair", "shared"], "left_semi").join(groups, "bits", "left")
    more = stored(links_across_blocks(rows.select("pair", "shared", "bits", F.coalesce("group", "bits").alias("group"))), "fingerprint-links")
    if more.isEmpty():
        return groups
    return connected_groups(links.union(more)).select(F.col("id").alias("bits"), "group")


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id``: 16 hexadecimal digits, and the smallest id that links lead to."""
    signed = stored(fingerprints(docs), "fingerprints")
    distinct = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    grouped = distinct.join(similar_fingerprints(distinct.select("bits")), "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("bits", "component_id")
    # One fingerprint may belong to a large share of all documents.
    common = heavy_keys(signed.select("bits"), signed.count())
    spread = signed.withColumn("_row", F.monotonically_increasing_id())
    told = salted_join(spread, named, ["bits"], "inner", common, "_row")
    return told.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
