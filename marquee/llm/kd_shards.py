"""Shards cut by a k-d tree over document metadata, near equal in bytes.

Starting from all documents, each node is split at a weighted median along its
widest dimension until every leaf holds about the target number of bytes.  A shard
then covers a compact range of the metadata (source, language, length, document id),
so readers that filter on it open few shards.

Equal texts stay together: they are one point, where the copy with the smallest id lies, with the
bytes of all.  A text whose copies hold over :data:`LARGE_TEXT` of a shard could not be cut
around, so these are placed first, the largest on the emptiest shard, and the tree fills up what
each shard has left.  Only a text that holds more than a whole shard makes its shard larger.

A dimension's values are mapped to 64-bit keys that keep their order, with a hash of
the document id in the low bits.  Equal values can therefore be cut at any point, and
a source holding a third of all rows is split like any other range.  Medians are
found on the cluster: the bytes per bin of a node's key range are summed, and the bin
that holds the median is binned again, until what it holds no longer matters.  One
row per node reaches the driver.

Defined results: a null text has no bytes and counts as equal to an empty one; null
metadata sorts first; rows with a repeated or null id are rows of their own, each with its slot; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.running import running_total
from marquee.llm.storage import stored
from marquee.operators.skew import heavy_keys, salted_join

BINS = 4096
# A median's bin is fine enough once it holds at most this share of its node.
PRECISION = 0.0005
# The share of a shard from which on a text with all its copies is placed by itself.
LARGE_TEXT = 0.02
TIE_BITS, VALUE_BITS = 16, 40
DIMENSIONS = ("by_source", "by_lang", "by_length", "by_id")


def metadata_points(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, content`` (a digest) and one ordered key per dimension, for every document."""
    text, names = F.coalesce(F.col("text").cast("string"), F.lit("")), [F.col(c).cast("string").alias(c) for c in ("source", "lang")]
    size, content = F.octet_length(text).cast("bigint") + 1, F.unhex(F.sha2(text, 256))
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), content.alias("content"), *names)
    for name in ("source", "lang"):
        rows = rows.join(value_ranks(docs.select(F.col(name).cast("string").alias(name)), name), name, "left")
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))
    tie = F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS))
    rank = lambda name: F.coalesce(F.col(f"{name}_rank"), F.lit(0))
    values = (rank("source"), rank("lang"), (F.log2("size") * 1e9).cast("bigint"), number)
    keys = [(F.pmod(v, F.lit(1 << VALUE_BITS)) * F.lit(1 << TIE_BITS) + tie).alias(d) for v, d in zip(values, DIMENSIONS)]
    return rows.select("doc_id", "size", "text_crc32", "content", *keys)


def value_ranks(rows: DataFrame, name: str) -> DataFrame:
    """Every distinct value of the column ``name`` but null, with its place in their order from 1 on as ``<name>_rank``."""
    values = rows.where(F.col(name).isNotNull()).distinct().repartitionByRange(name).sortWithinPartitions(name)
    # The number of a row has its partition above bit 33 and its place in the partition below.
    numbered = stored(values.withColumn("_at", F.monotonically_increasing_id()), f"{name}-values")
    numbered = numbered.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    rank = F.col("_base") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.join(F.broadcast(parts), "_part").select(name, rank.alias(f"{name}_rank"))


def shard_documents(docs: DataFrame, n_shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Every document with its ``shard`` and its gapless ``slot`` in it.

    Give the number of shards or their target size.  Returns
    ``doc_id, size, text_crc32, shard, slot``.
    """
    documents = stored(metadata_points(docs), "document-points")
    rows, total = documents.agg(F.count(F.lit(1)), F.sum("size")).first()
    if n_shards is None:
        n_shards = max(1, -(-(total or 0) // target_bytes))
    first_copy = F.min(F.struct("by_id", *DIMENSIONS[:-1])).alias("at")
    texts = documents.groupBy("content").agg(F.sum("size").alias("size"), first_copy)
    texts = stored(texts.select("content", "size", *(F.col("at")[d].alias(d) for d in DIMENSIONS)), "distinct-texts")
    large, room = _placed_first(texts, n_shards, total or 0)
    points = stored(texts.join(F.broadcast(large), "content", "left"), "shard-points")
    alone = points.where("shard is not null").select("content", "shard")
    points = points.where("shard is null").withColumn("shard", F.lit(0))
    upto = [0, *accumulate(room)]
    whole = _nodes(points, [0])
    width = {d: max(1, whole[0][d]) for d in DIMENSIONS} if whole else {}
    open_nodes = {0: n_shards} if whole else {}
    while open_nodes := {first: n for first, n in open_nodes.items() if n > 1}:
        shares = {k: (upto[k + n // 2] - upto[k]) / max(upto[k + n] - upto[k], 1e-9) for k, n in open_nodes.items()}
        cuts, following = [], {}
        for first, (dimension, cut) in _medians(points, shares, width).items():
            left = open_nodes[first] // 2
            cuts.append((first, dimension, cut, left))
            following |= {first: left, first + left: open_nodes[first] - left}
        if not cuts:
            break
        table = docs.sparkSession.createDataFrame(cuts, "shard int, dimension int, cut bigint, step int")
        right = _key() > F.col("cut")
        moved = F.col("shard") + F.when(right, F.col("step")).otherwise(F.lit(0))
        points = stored(
            points.join(F.broadcast(table), "shard", "left").select(
                *(c for c in points.columns if c != "shard"), F.coalesce(moved, "shard").cast("int").alias("shard")
            ),
            "shard-points",
        )
        open_nodes = following
    shards = alone.union(points.select("content", "shard"))
    copies = documents.select("doc_id", "size", "text_crc32", "content")
    # A text may hold a third of all rows: its copies are spread over many tasks.
    spread = copies.withColumn("_row", F.monotonically_increasing_id())
    sharded = salted_join(spread, shards, ["content"], "inner", heavy_keys(copies.select("content"), rows), "_row")
    placed = running_total(stored(sharded.drop("content", "_row"), "sharded"), "shard", "doc_id", F.lit(1), rows, "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint"))


def _placed_first(texts: DataFrame, n_shards: int, total: int) -> tuple[DataFrame, list[float]]:
    """``content, shard`` of the large texts, and the bytes each shard has left for the others.

    At most ``n_shards / LARGE_TEXT`` texts can be large.
    """
    large = texts.where(F.col("size") > LARGE_TEXT * total / n_shards).select("size", "content").collect()
    loads, shards = [(0, s) for s in range(n_shards)], []
    for size, content in sorted(large, key=lambda r: (-r[0], r[1])):
        held, shard = heapq.heappop(loads)
        shards.append((content, shard))
        heapq.heappush(loads, (held + size, shard))
    # Fill the emptiest shards up to one level.
    loads.sort()
    left, level = total - sum(held for held, _ in loads), 0.0
    for n, upto in enumerate(accumulate(held for held, _ in loads), 1):
        level = (left + upto) / n
        if n == n_shards or level <= loads[n][0]:
            break
    room = {shard: max(0.0, level - held) for held, shard in loads}
    return texts.sparkSession.createDataFrame(shards, "content binary, shard int"), [room[s] for s in range(n_shards)]


def _key() -> Column:
    """The key of a row along its node's ``dimension``."""
    return F.element_at(F.array(*DIMENSIONS), F.col("dimension") + 1)


def _nodes(points: DataFrame, firsts: list[int]) -> dict[int, dict[str, int]]:
    """Bytes, and width and least key per dimension, of the given nodes."""
    ends = [x for d in DIMENSIONS for x in ((F.max(d) - F.min(d)).alias(d), F.min(d).alias(f"{d}_from"))]
    found = points.groupBy("shard").agg(F.sum("size").alias("bytes"), *ends)
    return {r["shard"]: r.asDict() for r in found.collect() if r["shard"] in set(firsts)}


def _medians(points: DataFrame, shares: dict[int, float], width: dict[str, int]) -> dict[int, tuple[int, int]]:
    """Per node its widest dimension and the last key that belongs to the left part.

    ``shares`` says how much of a node's bytes the left part is to hold.  A width is taken relative to that
    of the whole table.
    """
    done, ranges = {}, {}
    for first, node in _nodes(points, list(shares)).items():
        dimension = max(range(len(DIMENSIONS)), key=lambda i: node[DIMENSIONS[i]] / width[DIMENSIONS[i]])
        name, want = DIMENSIONS[dimension], node["bytes"] * min(1.0, shares[first])
        if want > 0:
            ranges[first] = [dimension, node[f"{name}_from"], node[f"{name}_from"] + node[name], 0, want, node["bytes"]]
        else:
            done[first] = dimension, node[f"{name}_from"] - 1
    while ranges:
        rows = [(k, r[0], r[1], r[2], (r[2] - r[1]) // BINS + 1, float(r[4] - r[3])) for k, r in ranges.items()]
        table = points.sparkSession.createDataFrame(
            rows, "shard int, dimension int, low bigint, high bigint, bin_width bigint, want double"
        )
        binned = points.join(F.broadcast(table), "shard").withColumn("key", _key()).where("key between low and high")
        bins = binned.withColumn("bin", F.expr("(key - low) div bin_width")).groupBy("shard", "want", "bin")
        upto = F.sum("held").over(Window.partitionBy("shard").orderBy("bin"))
        sums = bins.agg(F.sum("size").alias("held")).withColumn("upto", upto)
        median = sums.where((F.col("upto") >= F.col("want")) & (F.col("upto") - F.col("held") < F.col("want")))
        for r in median.collect():
            dimension, low, high, before, want, size = ranges[r["shard"]]
            step = (high - low) // BINS + 1
            low, before = low + r["bin"] * step, before + r["upto"] - r["held"]
            high = min(high, low + step - 1)
            ranges[r["shard"]][1:4] = low, high, before
            if low == high or r["held"] <= PRECISION * size:
                done[r["shard"]] = dimension, high if want - before > r["held"] / 2 else low - 1
                del ranges[r["shard"]]
    return done
