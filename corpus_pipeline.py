"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on, in the columns
they came in; the last one reports the token files.  :func:`run` stores every stage's result as
Parquet in the shared folder and starts the next one from there.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, divergence, jobs, mixture, near_duplicates
from marquee.llm.storage import stored


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key``: the document's id, or a number no other document has where that is null."""
    named = docs.withColumn("_key", F.col("doc_id").cast("bigint"))
    unnamed = docs.where("doc_id is null")
    if unnamed.isEmpty():
        return named
    for seed in count():
        # For one seed, different row numbers have different hashes; only a clash with an id is possible.
        number = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed))
        keyed = stored(unnamed.withColumn("_key", number), "documents-without-id")
        if keyed.join(named.select("_key"), "_key", "left_semi").isEmpty():
            return named.where("doc_id is not null").union(keyed)


def chosen(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], how: str = "left_semi", hint: str | None = None) -> DataFrame:
    """``docs`` joined with the ``doc_id`` that ``choose`` returns for them; those without an id count as one each.

    ``hint`` tells Spark how to join them.
    """
    keyed = with_keys(docs)
    found = choose(keyed.withColumn("doc_id", F.col("_key")).drop("_key")).select(F.col("doc_id").alias("_key"))
    found = stored(found, "chosen-documents")
    return keyed.join(found.hint(hint) if hint else found, "_key", how).select(docs.columns)


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose characters and words are distributed like their language's."""
    return chosen(docs, lambda rows: divergence.judge_documents(rows).where("kept"))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    # Most documents stay, in no order: their ids are too many to broadcast long before their files look it.
    return chosen(docs, lambda rows: near_duplicates.near_duplicate_groups(rows).where("doc_id = group_id"), hint="merge")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    items = jobs.read_table(spark, folder, "benchmark")
    leaks = lambda rows: decontaminate.benchmark_passages(rows, items).select("doc_id").distinct()
    return chosen(docs, leaks, "left_anti")


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix takes them.

    The mix takes a document in blocks of words; here whole documents are repeated or left out so that
    each comes up as often as its words do on average.  The rounding draws on a hash of the document id.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    times = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    drawn = lambda rows: mixture.mix_sources(rows).where("taken > 0").select("doc_id", F.explode(F.array_repeat(F.lit(0), times)))
    return chosen(docs, drawn, "inner", hint="merge")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' places in the token files written from them."""
    return jobs.token_files_of(docs)


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_first_of_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_by_weight),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = jobs.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
