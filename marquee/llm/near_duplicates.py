"""Near-duplicate documents: dart signatures, banded candidates, exact confirmation, groups.

Equal texts are put together first and count once.  The other texts are compared if a
band of their signatures agrees, and linked if the weighted Jaccard similarity of their
five-word shingles, computed from the whole texts, is 0.8 or more.  With 20 bands of four darts a
pair at exactly 0.8 shares a band in all but 3 of 100,000 cases.  Linked texts form a group.

Not every pair inside a large bucket is compared.  Up to :data:`SMALL` texts all pairs are; in a
larger bucket each text meets the first of its share of the bucket, and these meet the first of all,
so the number of pairs stays in proportion to the texts.  Where that leaves a bucket in more
than one group, its texts are looked up by their rarest shingles: two similar texts agree in one of these, and
how many shingles each has left from there on, in order of rarity, bounds how similar they can be.  What unlike texts
share is mostly common, so few pairs are left to compare.  Many similar texts are first joined by a few links each, so that
only pairs which are then still in different groups remain.

Defined results: a text without words, or null, is alone in its group; under five words the whole text
is one shingle; document ids must be unique; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_groups
from marquee.llm.dart_minhash import WordHasher, chunks, mixed, shingle_regions, signatures, weighted_jaccard
from marquee.llm.storage import stored

BANDS, BAND_DARTS, SIMILARITY = 20, 4, 0.8
SMALL, SHARE = 8, 500
# Texts compressed before they are handed on.
PACKED_ROWS = 500
# Shingles in a block of texts that are looked up at once by one they share.
BLOCK_SHINGLES = 500_000
# Texts a text is compared with for one shingle, and the links per text up to which further turns are not worth it.
NEIGHBOURS, JOINED_SHARE = 16, 0.01


def signed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, bands``: a digest of the text, and one hash per signature band (null without words)."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            for a, z in chunks(texts):
                regions, text = shingle_regions(*hasher.words(texts[a:z]))
                darts = signatures(regions, text, z - a, BANDS * BAND_DARTS).reshape(z - a, BANDS, BAND_DARTS)
                keys = np.arange(BANDS, dtype=np.uint64)[None, :]
                for k in range(BAND_DARTS):
                    keys = mixed(keys * np.uint64(31) + darts[:, :, k])
                flat = pa.array(keys.astype(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(z - a + 1, dtype=np.int32) * BANDS), flat)
                worded = pa.array(np.bincount(text, minlength=z - a) > 0)
                part = batch.slice(a, z - a)
                bands = pa.compute.if_else(worded, lists, pa.scalar(None, lists.type))
                yield pa.record_batch([part.column("doc_id"), part.column("text_key"), bands], names=["doc_id", "text_key", "bands"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.unhex(F.md5(text)).alias("text_key"), text.alias("text"))
    return rows.mapInArrow(sign, "doc_id bigint, text_key binary, bands array<bigint>")


def filled_buckets(rows: DataFrame) -> DataFrame:
    """The ``rows`` (``bucket, id``) of buckets with several texts, their number ``n`` and the smallest id, ``top``."""
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("top"))
    return rows.join(sizes.where("n > 1"), "bucket")


def candidate_pairs(filled: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` to compare among the texts of ``filled`` buckets."""
    few = filled.where(F.col("n") <= SMALL).select("bucket", F.col("id").alias("a"))
    every = few.join(few.select("bucket", F.col("a").alias("b")), "bucket").where("a < b")
    many = filled.where(F.col("n") > SMALL)
    # Shares are halved, never dealt anew, so a text has the same first in most of its buckets.
    shares = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("n") / SHARE, F.lit(1.0))))).cast("bigint")
    share = F.pmod(F.xxhash64("id"), shares)
    first = F.min("id").over(Window.partitionBy("bucket", "share"))
    led = many.withColumn("share", share).withColumn("a", first).withColumn("b", F.col("id"))
    stars = led.select("a", "b").union(led.where("a = b").select("top", "b")).where("a != b")
    return every.select("a", "b").union(stars).distinct()


def undecided_texts(filled: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, group`` of the texts in ``filled`` buckets of over :data:`SMALL` that are in more than one of the ``groups``."""
    rows = filled.where(F.col("n") > SMALL).select("bucket", "id").join(groups, "id", "left")
    rows = rows.withColumn("group", F.coalesce("group", "id"))
    told = rows.groupBy("bucket").agg((F.min("group") != F.max("group")).alias("apart"))
    return rows.join(told.where("apart"), "bucket", "left_semi").select("id", "group").distinct()


def shingled_texts(texts: DataFrame) -> DataFrame:
    """``id, group, shingles`` of the ``texts`` (``id, group, packed``)."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, unpacker = WordHasher(), zstandard.ZstdDecompressor()
        for whole in batches:
            for at in range(0, whole.num_rows, PACKED_ROWS):
                batch = whole.slice(at, PACKED_ROWS)
                found = [shingle_regions(*hasher.words([unpacker.decompress(p.as_py())]))[0] for p in batch.column("packed")]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch([batch.column("id"), batch.column("group"), lists], names=["id", "group", "shingles"])

    return texts.select("id", "group", "packed").mapInArrow(split, "id bigint, group bigint, shingles array<bigint>")


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``id, group, size, shingle, left, blocks``: the rarest fifth of each text's shingles, if texts of several groups have them.

    All texts' shingles are put in one order, the rarest first; a text of ``size`` shingles has ``left`` from this one on.
    """
    each = texts.select("id", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    owners = each.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"),
        (F.min("group") != F.max("group")).alias("apart"),
    )
    from_last = Window.partitionBy("id").orderBy(F.desc("n"), F.desc("shingle"))
    placed = each.join(owners.where("n > 1"), "shingle").withColumn("left", F.row_number().over(from_last))
    return placed.where((F.col("left") >= SIMILARITY * F.col("size") - 0.001) & F.col("apart"))


def may_be_similar(one: Column, other: Column) -> Column:
    """Whether two texts, given as ``group, size, left``, are in different groups and similar enough if a shingle is the first they share."""
    # From there on either has at most ``left`` shingles, and these are all they can share.
    (group, size, left), (other_group, other_size, other_left) = ([x[k] for k in ("group", "size", "left")] for x in (one, other))
    return (group != other_group) & (F.least(left, other_left) * (1 + SIMILARITY) >= SIMILARITY * (size + other_size) - 0.001)


def rare_shingle_pairs(texts: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of ``texts`` (``id, group, shingles``) in different groups that may be similar.

    The first shingle that two similar texts share lies in the first fifth of both, and in the first ninth of one.
    """
    rare = stored(rare_shingles(texts), "rare-shingles").withColumn("text", F.struct("id", "group", "size", "left"))
    first = rare.where(F.col("left") * (1 + 1 / SIMILARITY) / 2 >= F.col("size") - 0.001)
    # What very many texts share is looked up in several tasks.
    one = first.select("shingle", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), F.col("text").alias("one"))
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    other = rare.select("shingle", blocks.alias("block"), F.col("text").alias("other"))
    found = one.join(other.hint("merge"), ["shingle", "block"]).where(may_be_similar(F.col("one"), F.col("other")))
    return found.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct()


def neighbour_pairs(texts: DataFrame, turn: int) -> DataFrame:
    """Some of the :func:`rare_shingle_pairs`, in proportion to the texts, and others in every ``turn``.

    The texts with a shingle are put in an order that is the same for all shingles, and each meets the :data:`NEIGHBOURS` before it.
    """
    order = F.xxhash64("id", F.lit(turn))
    dealt = rare_shingles(texts).withColumn("order", order).withColumn("block", F.pmod("order", "blocks"))
    before = Window.partitionBy("shingle", "block").orderBy("order", "id").rowsBetween(-NEIGHBOURS, -1)
    text = F.struct("id", "group", "size", "left")
    met = dealt.select(text.alias("text"), F.collect_list(text).over(before).alias("others"))
    found = met.select("text.id", F.explode(F.filter("others", lambda other: may_be_similar(F.col("text"), other))).alias("other"))
    return found.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` of similar ``texts`` (``id, group, shingles``), with their groups: ``a, b, group_a, group_b``."""
    of = lambda end, shingles: texts.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"), F.col("shingles").alias(shingles))
    both = pairs.join(of("a", "x"), "a").join(of("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    alike = shared / (F.size("x") + F.size("y") - shared) >= SIMILARITY
    return both.where(alike).select("a", "b", "group_a", "group_b")


def rare_shingle_links(texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar ``texts`` (``id, group, shingles``) of different groups.

    A few links per text connect most of a large group of similar texts.  So each text is compared with some neighbours
    as long as that joins many groups; then all pairs that are still in different groups are compared.
    """
    groups, found = texts.select("id", "group"), []
    enough = texts.count() * JOINED_SHARE
    while True:
        pairs = stored(neighbour_pairs(texts, len(found)), "neighbour-pairs")
        found.append(stored(similar_pairs(pairs, texts), "links"))
        n_links = found[-1].count()
        if n_links:
            joined = connected_groups(found[-1].select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
            joined = joined.select(F.col("id").alias("group"), F.col("group").alias("onward"))
            groups = groups.join(joined, "group", "left").select("id", F.coalesce("onward", "group").alias("group"))
            groups = stored(groups, "groups")
            texts = texts.select("id", "shingles").join(groups, "id")
        if n_links <= enough:
            break
    pairs = stored(rare_shingle_pairs(texts), "rare-shingle-pairs")
    return reduce(DataFrame.union, [*found, similar_pairs(pairs, texts)]).select("a", "b")


def packed_texts(docs: DataFrame) -> DataFrame:
    """``id, packed`` of every document: compressed by itself, a text takes less room in every shuffle it goes through."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for whole in batches:
            for at in range(0, whole.num_rows, PACKED_ROWS):
                batch = whole.slice(at, PACKED_ROWS)
                packed = [packer.compress((text.as_py() or "").encode("utf-8", "replace")) for text in batch.column("text")]
                yield pa.record_batch([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "packed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string")).mapInArrow(pack, "id bigint, packed binary")


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts (``id, packed``) are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, unpacker = WordHasher(), zstandard.ZstdDecompressor()
        regions = lambda packed: shingle_regions(*hasher.words([unpacker.decompress(packed.as_py())]))[0]
        last, of_last = None, None
        for batch in batches:
            alike = []
            for a, text_a, text_b in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last or of_last is None:
                    last, of_last = a, regions(text_a)
                alike.append(weighted_jaccard(of_last, regions(text_b)) >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    # Both joins deal the same table by the same column, so Spark shuffles the texts once for both.
    one, other = texts.alias("one"), texts.alias("other")
    joined = pairs.join(other, F.col("b") == F.col("other.id")).join(one, F.col("a") == F.col("one.id"))
    both = joined.select("a", "b", F.col("one.packed").alias("text_a"), F.col("other.packed").alias("text_b"))
    return both.mapInArrow(compare, "a bigint, b bigint")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, packed`` of the documents whose ``id`` is listed in ``ids``."""
    # A fair share of all documents is listed, however small the files look that the ids come from: never broadcast them.
    return packed_texts(docs).join(ids.select("id").distinct().hint("merge"), "id", "left_semi")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, group_id`` for every document.

    ``text_id`` is the smallest id of the documents with exactly this text, ``group_id`` the
    smallest of its near-duplicate group.
    """
    signed = stored(signed_documents(docs), "signed-documents")
    worded = signed.where("bands is not null")
    distinct = stored(worded.groupBy("text_key").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "texts")
    filled = stored(filled_buckets(distinct.select(F.explode("bands").alias("bucket"), "id")), "filled-buckets")
    pairs = stored(candidate_pairs(filled), "candidate-pairs")
    compared = stored(texts_of(docs, pairs.select(F.col("a").alias("id")).union(pairs.select("b"))), "compared-texts")
    links = stored(confirmed_links(pairs, compared), "links")
    groups = connected_groups(links)
    left = stored(undecided_texts(filled, groups), "undecided-texts")
    if not left.isEmpty():
        # Every text of a bucket was in some pair.
        more = stored(rare_shingle_links(stored(shingled_texts(compared.join(left, "id")), "shingled-texts")), "links")
        groups = connected_groups(groups.select(F.col("id").alias("a"), F.col("group").alias("b")).union(more))
    same = signed.join(distinct.select("text_key", F.col("id").alias("text_id")), "text_key", "left")
    grouped = same.join(groups.select(F.col("id").alias("text_id"), "group"), "text_id", "left")
    text_id = F.when(F.col("bands").isNull(), F.col("doc_id")).otherwise(F.col("text_id"))
    return grouped.select("doc_id", text_id.alias("text_id"), F.coalesce("group", text_id).alias("group_id"))
