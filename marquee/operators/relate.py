"""Joins, set operations and per-title gathering of titles, credits and crew.

Join keys are chosen for skew: one title may hold a large share of all
credit lines, so matches of actors against directors join on
``(title_id, actor_id)``, not on ``title_id`` alone, and per-title counts are
aggregated (partially, inside each task) instead of collected.  Joins of
credits accept a small table of heavy keys whose rows are then spread over
many tasks (see :mod:`marquee.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import id_list
from marquee.operators.clean import TITLE_KEY_FIELDS, last_row_per_key
from marquee.operators.lists import first_genre
from marquee.operators.skew import salted_join

RESULT_COLUMNS = (*TITLE_KEY_FIELDS, "actor_id", "actor_name")


def directing_pairs(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """Each title joined to its crew row, one row per distinct director id.

    ``titles`` has one row per title id with the five key fields; ``crew`` has
    one row per title id with ``directors``.  Both are keyed by title id, so the
    join reuses their partitioning.  The director id comes out as ``actor_id``
    to join credits on.
    """
    return titles.join(crew.select("title_id", "directors"), "title_id").select(
        *TITLE_KEY_FIELDS, F.explode(F.array_distinct(id_list("directors"))).alias("actor_id")
    )


def match_acting_directors(
    titles: DataFrame, credits: DataFrame, crew: DataFrame, heavy: DataFrame | None = None
) -> DataFrame:
    """Distinct ``(title fields, actor_id, actor_name)`` where a credited actor directs the title.

    ``titles``: one row per title id; ``credits``: clean credits; ``crew``: one
    clean crew row per title id.  Repeated credits and repeated director ids
    add no row; two spellings of one actor's name give two rows.  ``heavy``
    lists ``(title_id, actor_id)`` keys whose credits are spread over many
    tasks (for example a credit line repeated a great many times).
    """
    pairs = directing_pairs(titles, crew)
    cols = ["title_id", "actor_id", "actor_name"]
    if heavy is not None:
        cols.append("line_pos")  # heavy keys draw their salt from the line position
    matched = salted_join(credits.select(*cols), pairs, ["title_id", "actor_id"], "inner", heavy, "line_pos")
    return matched.select(*RESULT_COLUMNS).distinct()


def join_title_credits_crew(
    titles: DataFrame, credits: DataFrame, crew: DataFrame, heavy: DataFrame | None = None
) -> DataFrame:
    """Three-way inner join on title id; one row per credit of a title present in all three.

    No membership test is applied.  Columns: the title's key fields, the crew
    row's ``directors``, and the credit's ``credit_pos, actor_id, actor_name``.
    ``heavy`` lists title ids whose credits are spread over many tasks.
    """
    title_side = titles.select(*TITLE_KEY_FIELDS).join(crew.select("title_id", "directors"), "title_id")
    credit_side = credits.select("title_id", F.col("line_pos").alias("credit_pos"), "actor_id", "actor_name")
    joined = salted_join(credit_side, title_side, ["title_id"], "inner", heavy, "credit_pos")
    return joined.select(
        *TITLE_KEY_FIELDS, "directors", "credit_pos", "actor_id", "actor_name"
    )


def credits_by_directors(credits: DataFrame, crew: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Credits whose actor is one of that title's director ids (whole ids, exact).

    A semi-join, so a director listed twice does not repeat a credit, while
    repeated credit lines each stay.  ``heavy`` lists ``(title_id, actor_id)``
    keys whose credits are spread over many tasks.
    """
    ids = crew.select("title_id", F.explode(F.array_distinct(id_list("directors"))).alias("actor_id"))
    kept = salted_join(credits, ids, ["title_id", "actor_id"], "left_semi", heavy, "line_pos")
    return kept.select(*credits.columns)


def titles_with_credits_and_crew(credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Title ids with at least one credit and a crew row listing at least one id."""
    directed = crew.where(F.size(id_list("directors")) > 0).select("title_id")
    return credits.select("title_id").distinct().join(directed, "title_id", "left_semi")


def intersect_actor_director(actor_pairs: DataFrame, director_pairs: DataFrame) -> DataFrame:
    """Distinct ``(title_id, actor_id)`` present both as a credit and as a director; nulls match nothing.

    Credits are made distinct first, inside each task as far as possible, so repeated lines are not shuffled.
    """
    acting = actor_pairs.select("title_id", "actor_id").dropna()
    directing = director_pairs.select("title_id", F.col("director_id").alias("actor_id")).dropna()
    return acting.distinct().join(directing, ["title_id", "actor_id"], "left_semi")


def eligible_compact_titles(compact: DataFrame) -> DataFrame:
    """Per title id, the latest compact row (already filtered) as ``title, genre, year`` text."""
    latest = last_row_per_key(compact.select("line_pos", "title_id", "title", "genres", "start_year"), "title_id")
    return first_genre(latest).drop("line_pos")


def attach_title_or_blank(pairs: DataFrame, titles: DataFrame, how: str = "left") -> DataFrame:
    """Join pairs to titles (left outer by default); missing title, genre or year become ``''``.

    ``titles`` has one row per title id with ``title, genre, year`` as text.
    ``how="inner"`` keeps only pairs whose title is known.
    """
    joined = pairs.join(titles.select("title_id", "title", "genre", "year"), "title_id", how)
    return joined.select(
        "title_id",
        "actor_id",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "genre", "year")],
    )


def union_tagged_sources(**tables: DataFrame) -> DataFrame:
    """``UNION ALL`` of differently shaped tables, each row tagged with its source name.

    Columns a source lacks are null.  The tag comes first.
    """
    tagged = [df.select(F.lit(name).alias("source"), *df.columns) for name, df in tables.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def cogroup_by_title(titles: DataFrame, credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Per title id seen in any input: how many rows each input holds for it.

    Built as a tagged union and one aggregation, which Spark combines inside
    each task before the shuffle, so a title with many credits costs one row
    per task.
    """
    ones = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    rows = (
        titles.select("title_id", ones.alias("t"), zero.alias("a"), zero.alias("c"))
        .unionByName(credits.select("title_id", zero.alias("t"), ones.alias("a"), zero.alias("c")))
        .unionByName(crew.select("title_id", zero.alias("t"), zero.alias("a"), ones.alias("c")))
    )
    return rows.groupBy("title_id").agg(
        F.sum("t").alias("n_titles"), F.sum("a").alias("n_credits"), F.sum("c").alias("n_crew")
    )


def unmatched_titles(titles: DataFrame, credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Title ids the three-way join loses, with a presence flag for each input."""
    counts = cogroup_by_title(titles, credits, crew)
    flags = counts.select(
        "title_id",
        (F.col("n_titles") > 0).alias("has_title"),
        (F.col("n_credits") > 0).alias("has_credits"),
        (F.col("n_crew") > 0).alias("has_crew"),
    )
    return flags.where(~(F.col("has_title") & F.col("has_credits") & F.col("has_crew")))
