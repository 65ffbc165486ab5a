"""Sources mixed to target weights, block by block.

Each source's documents, in a fixed pseudorandom order, are one stream of words
packed into blocks of equal length.  The mix is a list of slots over a number
of output shards.  Every slot draws its source by the sources' shares, from a seeded hash of
its number, so a shard's counts per source are a multinomial draw.  Over all shards these counts
miss a source's target by chance: what a source has drawn beyond it, in the last
shards, goes to the sources that are short of theirs.  A pseudorandom permutation per source
turns its n-th draw into a block; a source drawn more often than it has blocks starts over, so no block
comes up a second time before every other has come up once.

Targets follow the weights, but stop at ``max_repeats`` times a source's size; what
that leaves over is shared again by weight among the others.

Defined results: a null text has no words; null is a source of its own, after all
named ones; documents without words are kept and never drawn; document ids must
be unique; an empty table gives an empty mix; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.running import running_total
from marquee.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, SHARE, MAX_REPEATS = (3, 1, 2), 1.5, 2
BLOCK_WORDS, SLOTS_PER_SHARD = 128, 8192
# Slots drawn by one task.
TASK_SLOTS = 500_000
# Parts of the range of all draws by which a slot looks up its source.
PARTS = 1024
# Primes above any number of blocks: multiplying by one permutes 0..n-1 for every smaller n.
STRIDES = (1_000_000_000_039, 1_000_000_000_061, 1_000_000_000_063, 1_000_000_000_091)


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, source_key, size``: words per document, and a source key that is never null.

    Keys sort as the sources do by code point, with null last.
    """
    key = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t"))
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0))
    return docs.select("doc_id", "source", key.alias("source_key"), size.cast("bigint").alias("size"))


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source its size and target in words.

    ``weights`` are dealt to the sources in order, again from the start when they
    run out.  A source stops at its limit if the level that the rest would
    reach is above it; one pass in ascending order of limit per weight finds all.
    """
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(max_repeats))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    levels = limits.withColumn("level", left / F.sum("weight").over(later))
    full = F.col("level") * F.col("weight") >= F.col("limit")
    # The first source below its limit sets the level for all after it.
    level = F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), "source_key", "level"))).over(everything)
    target = F.when(full | level.isNull(), F.col("limit").cast("double")).otherwise(level["level"] * F.col("weight"))
    return levels.withColumn("target", target).select("source_key", "source_size", "target")


def permuted(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of ``0..size-1``, another one for each ``key``."""
    stride = F.element_at(F.array(*map(F.lit, STRIDES)), (F.pmod(F.xxhash64(key), F.lit(len(STRIDES))) + 1).cast("int"))
    wide = lambda c: c.cast("decimal(19,0)")
    return F.pmod(wide(index) * wide(F.pmod(stride, size)) + wide(F.pmod(F.xxhash64(key, F.lit(1)), size)), size).cast(
        "bigint"
    )


def planned_draws(sources: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_key, blocks, draws, base``: how many blocks each source has and the mix takes from it.

    ``sources`` has ``source_key, source_size, target``; ``base`` sums the draws of the sources before.
    """
    blocks = F.ceil(F.col("source_size") / F.lit(block_words)).cast("bigint")
    wanted = F.round(F.col("target") / (F.col("source_size") / F.col("blocks"))).cast("bigint")
    counts = (
        sources.where("source_size > 0")
        .withColumn("blocks", blocks)
        .withColumn("draws", F.least(wanted, F.col("blocks") * F.lit(max_repeats)))
    )
    earlier = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("base", F.coalesce(F.sum("draws").over(earlier), F.lit(0)))
    return counts.where("draws > 0").select("source_key", "blocks", "draws", "base")


def shard_counts(planned: DataFrame, seed: int = 1) -> DataFrame:
    """``shard, source_key, n``: the multinomial draw of every shard's counts."""
    pool = planned.agg(F.sum("draws")).first()[0] or 0
    part = max(1, -(-pool // PARTS))
    slots = planned.sparkSession.range(0, pool, 1, max(1, -(-pool // TASK_SLOTS)))
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, pool)))
    slots = slots.select(F.floor(F.col("id") / SLOTS_PER_SHARD).alias("shard"), drawn.alias("drawn"))
    parts = F.sequence(F.floor(F.col("base") / part), F.floor((F.col("base") + F.col("draws") - 1) / part))
    owners = planned.select("source_key", "base", "draws", F.explode(parts).alias("part"))
    owned = slots.withColumn("part", F.floor(F.col("drawn") / part)).join(owners, "part")
    return owned.where("drawn >= base and drawn < base + draws").groupBy("shard", "source_key").agg(F.count(F.lit(1)).alias("n"))


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix: ``shard, slot, source_key, block``, one row per drawn block.

    ``sources`` has ``source_key, source_size, target``.
    """
    planned = stored(planned_draws(sources, block_words, max_repeats), "planned-draws")
    by_shard = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = shard_counts(planned).withColumn("first", F.coalesce(F.sum("n").over(by_shard), F.lit(0)))
    counts = counts.join(planned.select("source_key", "draws"), "source_key")
    kept = F.greatest(F.least("n", F.col("draws") - F.col("first")), F.lit(0))
    counts = stored(counts.select("shard", "source_key", "n", "first", kept.alias("kept")), "shard-counts")
    # Surplus slots and missing draws are equally many, about the square root of all, and are paired by number.
    surplus = counts.where("n > kept").select("shard", F.explode(F.expr("sequence(kept + 1, n)")).alias("i"), "source_key")
    had = counts.groupBy("source_key").agg(F.sum("kept").alias("had"))
    short = planned.join(had, "source_key", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < draws")
    short = short.select("source_key", F.explode(F.expr("sequence(had, draws - 1)")).alias("first"))
    surplus = surplus.withColumn("pair", F.row_number().over(Window.orderBy("shard", "source_key", "i"))).select("pair", "shard")
    short = short.withColumn("pair", F.row_number().over(Window.orderBy("source_key", "first")))
    settled = surplus.join(short, "pair").select("shard", "source_key", "first", F.lit(1).cast("bigint").alias("kept"))
    runs = counts.where("kept > 0").select("shard", "source_key", "first", "kept").union(settled)
    in_shard = Window.partitionBy("shard")
    before = in_shard.orderBy("source_key", "first").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("size", F.sum("kept").over(in_shard)).withColumn("before", F.coalesce(F.sum("kept").over(before), F.lit(0)))
    # The runs take little room, but not the draws in them, so they are dealt to tasks by the number of draws.
    n_tasks = max(1, -(-(planned.agg(F.sum("draws")).first()[0] or 0) // TASK_SLOTS))
    runs = runs.join(planned.select("source_key", "blocks"), "source_key").repartition(n_tasks, "shard", "source_key", "first")
    draws = runs.withColumn("i", F.explode(F.expr("sequence(0L, kept - 1)")))
    draws = draws.withColumn("draw", F.col("first") + F.col("i"))
    turn = F.concat_ws(":", "source_key", F.floor(F.col("draw") / F.col("blocks")))
    return draws.select(
        "shard",
        permuted(F.col("before") + F.col("i"), F.col("size"), F.col("shard")).alias("slot"),
        "source_key",
        permuted(F.pmod("draw", "blocks"), F.col("blocks"), turn).alias("block"),
    )


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every document with the number of its words in the mix.

    Returns ``doc_id, source, size, source_size, target, taken``.  Documents meet the
    mix's slots by source and block number.
    """
    sized = stored(sized_documents(docs), "sized-documents")
    sources = stored(source_targets(sized), "source-targets")
    times = draw_slots(sources, block_words).groupBy("source_key", "block").agg(F.count(F.lit(1)).alias("times"))
    placed = running_total(
        sized.where("size > 0").drop("source"), "source_key", "doc_id", F.col("size"), sized.count(), "start"
    )
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = placed.withColumn("block", F.explode(F.sequence(first, last)))
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest(
        F.col("start"), F.col("block") * block_words
    )
    # Blocks and documents are as many as the corpus holds, however small the files look that they come from: never broadcast them.
    taken = (
        parts.withColumn("words", words)
        .join(times.hint("merge"), ["source_key", "block"])
        .groupBy("doc_id")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    )
    return (
        sized.join(taken.hint("merge"), "doc_id", "left")
        .join(sources, "source_key")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    )
