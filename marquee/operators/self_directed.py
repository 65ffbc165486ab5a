"""The main question: titles with a director who also acts in them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import id_list, parse_year
from marquee.operators.clean import (
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    DEFAULT_TITLE_TYPE,
    TITLE_KEY_FIELDS,
    clean_credits,
    clean_crew,
    credit_rows,
    eligible_titles,
    last_row_per_key,
    latest_titles,
    title_rows,
)
from marquee.operators.relate import RESULT_COLUMNS, match_acting_directors
from marquee.operators.skew import heavy_credit_keys, salted_join


def self_directed_movies(
    titles_lines: DataFrame,
    credit_lines: DataFrame,
    crew_lines: DataFrame,
    title_type: str = DEFAULT_TITLE_TYPE,
    lo: int = DEFAULT_FIRST_YEAR,
    hi: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """Eligible movies with a director who acts in them, one row per credited name.

    Every clean credit is tested against the movie's clean crew row, so an
    acting director is found wherever their credit stands.  Credits of heavy
    ``(title_id, actor_id)`` keys are spread over many tasks.
    """
    titles = eligible_titles(titles_lines, title_type, lo, hi)
    heavy = heavy_credit_keys(credit_lines, 2)
    return match_acting_directors(titles, clean_credits(credit_lines), clean_crew(crew_lines), heavy)


def self_directed_titles(titles_lines: DataFrame, credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """The same match over the whole catalog: any title type, any year."""
    titles = latest_titles(titles_lines, title_type=None).select(*TITLE_KEY_FIELDS)
    heavy = heavy_credit_keys(credit_lines, 2)
    return match_acting_directors(titles, clean_credits(credit_lines), clean_crew(crew_lines), heavy)


def answer_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two versions of the main answer that only one has, by title, actor and name.

    ``change`` is ``added`` or ``removed``.  Each version has one row per key, so a key seen once is
    in one of them only; both are grouped in a single shuffle.
    """
    keys = ["title_id", "actor_id", "actor_name"]
    both = new.withColumn("change", F.lit("added")).unionByName(old.withColumn("change", F.lit("removed")))
    others = [c for c in both.columns if c not in keys]
    once = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *(F.first(c).alias(c) for c in others)).where("_n = 1")
    return once.select("change", *new.columns)


def last_credit_per_title(credits: DataFrame) -> DataFrame:
    """Per title id, its last credit: largest ``actor_id``, then largest ``line_pos``."""
    last = F.max_by(F.struct("actor_id", "actor_name"), F.struct("actor_id", "line_pos"))
    return credits.groupBy("title_id").agg(last.alias("_c")).select(
        "title_id", F.col("_c.actor_id").alias("actor_id"), F.col("_c.actor_name").alias("actor_name")
    )


def self_directed_last_credit(
    titles_lines: DataFrame,
    credit_lines: DataFrame,
    crew_lines: DataFrame,
    title_type: str = DEFAULT_TITLE_TYPE,
    lo: int = DEFAULT_FIRST_YEAR,
    hi: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """The one-credit rule: only each movie's last clean credit is tested.

    At most one row per title, and every row is also a row of
    :func:`self_directed_movies`.
    """
    titles = eligible_titles(titles_lines, title_type, lo, hi)
    crew = clean_crew(crew_lines).select("title_id", "directors")
    last = last_credit_per_title(clean_credits(credit_lines))
    joined = titles.join(crew, "title_id").join(last, "title_id")
    return joined.where(F.array_contains(id_list("directors"), F.col("actor_id"))).select(*RESULT_COLUMNS)


def director_id_near_misses(credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """Director entries that name a credited actor of the title only once spaces are trimmed.

    A list written ``nm3, nm2`` holds the element `` nm2``, which never equals
    the actor id ``nm2``, so the exact rule misses that acting director.
    Over every title's clean crew row: one distinct row per title, director
    entry as written, and matching clean credit (``actor_id``,
    ``actor_name``) where the entry differs from the actor id but equals it
    after trimming spaces.
    """
    crew = clean_crew(crew_lines).select("title_id", "directors")
    entries = crew.select("title_id", F.explode(F.array_distinct(id_list("directors"))).alias("director_id"))
    loose = entries.where(F.trim("director_id") != F.col("director_id")).select(
        "title_id", "director_id", F.trim("director_id").alias("actor_id")
    )
    credits = clean_credits(credit_lines).select("line_pos", "title_id", "actor_id", "actor_name")
    heavy = heavy_credit_keys(credit_lines, 2)
    matched = salted_join(credits, loose, ["title_id", "actor_id"], "inner", heavy, "line_pos")
    return matched.select("title_id", "director_id", "actor_id", "actor_name").distinct()


def self_directed_exclusions(titles_lines: DataFrame, credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """``title_id, actor_id, reasons`` of everyone who directs and acts in a title but is not in the main answer.

    ``reasons`` lists every rule that keeps them out: ``no title``, or by the title's latest row ``missing value``, ``type`` and
    ``year``, and ``no name`` if no credit of theirs in the title has one.  A title with any eligible row has no title reason.
    """
    credits = credit_rows(credit_lines).where(F.col("title_id").isNotNull() & F.col("actor_id").isNotNull())
    acting = credits.groupBy("title_id", "actor_id").agg(F.bool_and(F.col("actor_name").isNull()).alias("unnamed"))
    listed = F.explode(F.array_distinct(id_list("directors"))).alias("actor_id")
    candidates = acting.join(clean_crew(crew_lines).select("title_id", listed), ["title_id", "actor_id"], "left_semi")
    latest = last_row_per_key(title_rows(titles_lines).where(F.col("title_id").isNotNull()), "title_id")
    year = parse_year("start_year").between(DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR)
    missing = reduce(or_, (F.col(c).isNull() for c in TITLE_KEY_FIELDS))
    reason = lambda text, holds: F.when(holds, F.lit(text))
    faults = latest.select(
        "title_id",
        F.array(
            reason("missing value", missing),
            reason("type", F.col("title_type") != DEFAULT_TITLE_TYPE),
            reason("year", F.col("start_year").isNotNull() & ~F.coalesce(year, F.lit(False))),
        ).alias("faults"),
    )
    eligible = eligible_titles(titles_lines).select("title_id", F.lit(True).alias("eligible"))
    judged = candidates.join(faults, "title_id", "left").join(eligible, "title_id", "left")
    of_title = F.when(F.col("eligible"), F.array().cast("array<string>")).otherwise(F.coalesce("faults", F.array(F.lit("no title"))))
    reasons = F.array_compact(F.concat(of_title, F.array(reason("no name", F.col("unnamed")))))
    return judged.select("title_id", "actor_id", reasons.alias("reasons")).where(F.size("reasons") > 0)
