"""Titles that continue a withdrawn title id under another id, found by the words of their names.

Names are compared by the words they share, without comparing all pairs: if two sets of words are similar enough,
they share one of their rarest words, whatever else differs.  So every name is listed under only as many of its
rarest words as that takes, and names meet where type, year and such a word agree.  Titles with the same
type, year and words are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import parse_year
from marquee.operators.catalog import latest_title_rows

SIMILARITY = 0.8
_NAME = ("title_type", "start_year", "words")


def title_words(name: Column | str) -> Column:
    """The distinct lower-case words of a name, split at spaces, in a fixed order."""
    return F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower(name), " ", -1), "")))


def named_titles(rows: DataFrame) -> DataFrame:
    """``title_id, title_type, start_year, words`` of the titles with a type, a valid year and a name with words."""
    named = rows.select("title_id", "title_type", parse_year("start_year").alias("start_year"), title_words("original_title").alias("words"))
    return named.where(F.col("title_type").isNotNull() & F.col("start_year").isNotNull() & (F.size("words") > 0))


def _listed(names: DataFrame, counts: DataFrame, similarity: float) -> DataFrame:
    """``names`` with a ``word`` column: a row for each of the rarest words that a similar name must share one of."""
    ranked = names.withColumn("word", F.explode("words")).join(counts, "word").groupBy(*_NAME).agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")
    )
    # A little less than the exact share, so that rounding never drops a word.
    needed = F.ceil(F.size("words") * similarity - 1e-9)
    rarest = F.slice("ranked", F.lit(1), (F.size("words") - needed + 1).cast("int"))
    return ranked.select(*_NAME, F.explode(rarest).alias("one")).select(*_NAME, "one.word")


def title_relinks(earlier_lines: DataFrame, title_lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``old_title_id, new_title_id, similarity`` of withdrawn titles and the titles they may live on as.

    Withdrawn are ids of the earlier feed that the current one lacks.  Two titles match if they have the same type, years at
    most one apart, and at least ``similarity`` of the words of both names in common.  Titles are judged by their latest row.
    """
    current = latest_title_rows(title_lines)
    new = named_titles(current)
    old = named_titles(latest_title_rows(earlier_lines).join(current, "title_id", "left_anti"))
    old_names, new_names = old.select(*_NAME).distinct(), new.select(*_NAME).distinct()
    counts = new_names.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Words that no current title has come first: they are the rarest.
    unseen = old_names.select(F.explode("words").alias("word")).distinct().join(counts, "word", "left_anti")
    counts = counts.union(unseen.select("word", F.lit(0).cast("bigint")))
    near = F.explode(F.array(*(F.col("start_year") + k for k in (-1, 0, 1)))).alias("new_year")
    asked = _listed(old_names, counts, similarity).select("*", near).withColumnRenamed("words", "old_words")
    listed = _listed(new_names, counts, similarity).select("title_type", F.col("start_year").alias("new_year"), "word", "words")
    alike = F.size(F.array_intersect("old_words", "words")) / F.size(F.array_union("old_words", "words"))
    pairs = asked.join(listed, ["title_type", "new_year", "word"]).withColumn("similarity", alike)
    pairs = pairs.where(F.col("similarity") >= similarity).drop("word").distinct()
    withdrawn = old.select(F.col("title_id").alias("old_title_id"), "title_type", "start_year", F.col("words").alias("old_words"))
    present = new.select(F.col("title_id").alias("new_title_id"), "title_type", F.col("start_year").alias("new_year"), "words")
    matched = pairs.join(withdrawn, ["title_type", "start_year", "old_words"]).join(present, ["title_type", "new_year", "words"])
    return matched.select("old_title_id", "new_title_id", "similarity")
