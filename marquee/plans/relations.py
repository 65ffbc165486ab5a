"""Jobs relating titles, credits and crew: joins, set operations and per-title gathering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clean, lists, relate
from marquee.operators.skew import heavy_credit_keys
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.sources.feeds import Feeds


def compact_titles(
    compact_lines: DataFrame,
    title_type: str = clean.DEFAULT_TITLE_TYPE,
    lo: int = clean.DEFAULT_FIRST_YEAR,
    hi: int = clean.DEFAULT_LAST_YEAR,
) -> DataFrame:
    """Latest compact row of the type and years per title id, as ``title, genre, year`` text."""
    rows = clean.filter_title_type(clean.compact_rows(clean.lines_with_type(compact_lines, title_type)), title_type)
    rows = clean.filter_year_range(rows, lo, hi)
    return relate.eligible_compact_titles(rows)


def acting_director_pairs(credit_lines: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """Distinct title and person pairs that appear as an exact credit and as a director."""
    actor_pairs = clean.credit_rows(credit_lines, exact=True).select("title_id", "actor_id")
    director_pairs = lists.director_pairs(clean.crew_rows(crew_lines))
    return relate.intersect_actor_director(actor_pairs, director_pairs)


def actor_director_credits_from(
    compact_lines: DataFrame,
    credit_lines: DataFrame,
    crew_lines: DataFrame,
    require_title: bool = False,
    title_type: str = clean.DEFAULT_TITLE_TYPE,
    lo: int = clean.DEFAULT_FIRST_YEAR,
    hi: int = clean.DEFAULT_LAST_YEAR,
) -> DataFrame:
    """Every title and person who acts in and directs it, with director list, first genre and year.

    Title info comes from the latest compact row of the given type and years; it is blank
    when there is none, unless ``require_title`` drops such pairs.
    """
    pairs = acting_director_pairs(credit_lines, crew_lines)
    directors = lists.director_list_per_title(lists.director_pairs(clean.crew_rows(crew_lines)))
    titles = compact_titles(compact_lines, title_type, lo, hi)
    with_titles = relate.attach_title_or_blank(pairs, titles, "inner" if require_title else "left")
    return with_titles.join(directors, "title_id").select(
        "title_id", "title", "directors", "actor_id", "genre", "year"
    )


def join_title_credits_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible movies joined to their clean crew row and every clean credit."""
    f = Feeds(spark, folder)
    return relate.join_title_credits_crew(
        clean.eligible_titles(f.titles),
        clean.clean_credits(f.credits),
        clean.clean_crew(f.crew),
        heavy_credit_keys(f.credits, 1),
    )


def credits_by_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Clean credits whose actor is one of the title's director ids."""
    f = Feeds(spark, folder)
    heavy = heavy_credit_keys(f.credits, 2)
    return relate.credits_by_directors(clean.clean_credits(f.credits), clean.clean_crew(f.crew), heavy)


def titles_with_credits_and_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids with a clean credit and a clean crew row listing a director."""
    f = Feeds(spark, folder)
    return relate.titles_with_credits_and_crew(clean.clean_credits(f.credits), clean.clean_crew(f.crew))


def intersect_actor_director(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct title and person pairs credited both as actor and as director."""
    f = Feeds(spark, folder)
    return acting_director_pairs(f.credits, f.crew)


def attach_title_or_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Acting-director pairs with their compact title info, blank where none is known."""
    f = Feeds(spark, folder)
    return relate.attach_title_or_blank(acting_director_pairs(f.credits, f.crew), compact_titles(f.compact))


def actor_director_credits(spark: SparkSession, folder: str, require_title: bool = False) -> DataFrame:
    """Every title and person who acts in and directs it, with the director list, genre and year."""
    f = Feeds(spark, folder)
    return actor_director_credits_from(f.compact, f.credits, f.crew, require_title)


def actor_director_credits_titled(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`actor_director_credits` restricted to pairs with an eligible compact title."""
    return actor_director_credits(spark, folder, require_title=True)


def union_tagged_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible movies, clean credits and clean crew rows as one long, source-tagged table."""
    f = Feeds(spark, folder)
    titles = clean.latest_titles(f.titles, lo=clean.DEFAULT_FIRST_YEAR, hi=clean.DEFAULT_LAST_YEAR)
    credits = clean.clean_credits(f.credits)
    crew = clean.clean_crew(f.crew)
    out = relate.union_tagged_sources(title=titles, credit=credits, crew=crew)
    return out.select(
        "source", "line_pos", "title_id", "title_type", "original_title", "start_year", "genres",
        "directors", "actor_id", "actor_name",
    )


def cogroup_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Per title id, how many cleaned rows each of the three inputs holds."""
    f = Feeds(spark, folder)
    return relate.cogroup_by_title(
        clean.eligible_titles(f.titles), clean.clean_credits(f.credits), clean.clean_crew(f.crew)
    )


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids the three-way join loses, with a presence flag per input."""
    f = Feeds(spark, folder)
    return relate.unmatched_titles(
        clean.eligible_titles(f.titles), clean.clean_credits(f.credits), clean.clean_crew(f.crew)
    )


JOIN_TITLE_CREDITS_CREW_SQL = FEED_RELATIONS_SQL + """
SELECT e.title_id, e.title_type, e.original_title, e.start_year, e.genres, w.directors,
       c.line_pos AS credit_pos, c.actor_id, c.actor_name
FROM eligible e JOIN clean_crew w USING (title_id) JOIN clean_credits c USING (title_id)
"""
CREDITS_BY_DIRECTORS_SQL = FEED_RELATIONS_SQL + """
SELECT c.line_pos, c.title_id, c.actor_id, c.actor_name FROM clean_credits c
WHERE EXISTS (SELECT 1 FROM clean_crew_ids w WHERE w.title_id = c.title_id AND w.director_id = c.actor_id)
"""
TITLES_WITH_CREDITS_AND_CREW_SQL = FEED_RELATIONS_SQL + """
SELECT DISTINCT title_id FROM clean_credits
WHERE title_id IN (SELECT title_id FROM clean_crew_ids)
"""
INTERSECT_ACTOR_DIRECTOR_SQL = FEED_RELATIONS_SQL + "SELECT title_id, actor_id FROM acting_director_pairs"
ATTACH_TITLE_OR_BLANK_SQL = FEED_RELATIONS_SQL + """
SELECT p.title_id, p.actor_id, coalesce(t.title, '') AS title, coalesce(t.genre, '') AS genre,
       coalesce(t.year, '') AS year
FROM acting_director_pairs p LEFT JOIN compact_eligible t USING (title_id)
"""
ACTOR_DIRECTOR_CREDITS_SQL = FEED_RELATIONS_SQL + "SELECT * FROM actor_director_credits"
ACTOR_DIRECTOR_CREDITS_TITLED_SQL = FEED_RELATIONS_SQL + """
SELECT * FROM actor_director_credits WHERE title_id IN (SELECT title_id FROM compact_eligible)
"""
UNION_TAGGED_SOURCES_SQL = FEED_RELATIONS_SQL + """
SELECT 'title' AS source, line_pos, title_id, title_type, original_title, start_year, genres,
       NULL::VARCHAR AS directors, NULL::VARCHAR AS actor_id, NULL::VARCHAR AS actor_name
FROM eligible
UNION ALL
SELECT 'credit', line_pos, title_id, NULL, NULL, NULL, NULL, NULL, actor_id, actor_name FROM clean_credits
UNION ALL
SELECT 'crew', line_pos, title_id, NULL, NULL, NULL, NULL, directors, NULL, NULL FROM clean_crew
"""
COGROUP_BY_TITLE_SQL = FEED_RELATIONS_SQL + """
, ids AS (SELECT title_id FROM eligible UNION SELECT title_id FROM clean_credits
          UNION SELECT title_id FROM clean_crew)
SELECT i.title_id,
       (SELECT count(*) FROM eligible e WHERE e.title_id = i.title_id) AS n_titles,
       (SELECT count(*) FROM clean_credits c WHERE c.title_id = i.title_id) AS n_credits,
       (SELECT count(*) FROM clean_crew w WHERE w.title_id = i.title_id) AS n_crew
FROM ids i
"""
UNMATCHED_TITLES_SQL = FEED_RELATIONS_SQL + """
, ids AS (SELECT title_id FROM eligible UNION SELECT title_id FROM clean_credits
          UNION SELECT title_id FROM clean_crew),
flags AS (
  SELECT i.title_id,
         i.title_id IN (SELECT title_id FROM eligible) AS has_title,
         i.title_id IN (SELECT title_id FROM clean_credits) AS has_credits,
         i.title_id IN (SELECT title_id FROM clean_crew) AS has_crew
  FROM ids i)
SELECT * FROM flags WHERE NOT (has_title AND has_credits AND has_crew)
"""
