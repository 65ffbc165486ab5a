"""Jobs answering the main question and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import self_directed as ops
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.sources.feeds import Feeds


def self_directed_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Which 1931-1940 movies have a director who also acts in them, with the credited name."""
    f = Feeds(spark, folder)
    return ops.self_directed_movies(f.titles, f.credits, f.crew)


def self_directed_movies_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the main answer since the earlier snapshot of the feeds."""
    f = Feeds(spark, folder)
    earlier = (f.lines(f"{t}_prior") for t in ("title_basics", "title_actors", "title_crew"))
    return ops.answer_changes(ops.self_directed_movies(*earlier), self_directed_movies(spark, folder))


def self_directed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every title, of any type and year, with a director who acts in it."""
    f = Feeds(spark, folder)
    return ops.self_directed_titles(f.titles, f.credits, f.crew)


def self_directed_last_credit(spark: SparkSession, folder: str) -> DataFrame:
    """The main question when only each movie's last clean credit is tested."""
    f = Feeds(spark, folder)
    return ops.self_directed_last_credit(f.titles, f.credits, f.crew)


def director_id_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Director entries that name a credited actor of the title only once spaces are trimmed."""
    f = Feeds(spark, folder)
    return ops.director_id_near_misses(f.credits, f.crew)


def self_directed_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Why people who direct and act in a title are not in the main answer, with every rule that keeps them out."""
    f = Feeds(spark, folder)
    return ops.self_directed_exclusions(f.titles, f.credits, f.crew)


SELF_DIRECTED_MOVIES_SQL = FEED_RELATIONS_SQL + "SELECT * FROM self_directed"

SELF_DIRECTED_TITLES_SQL = FEED_RELATIONS_SQL + """
SELECT DISTINCT t.title_id, t.title_type, t.original_title, t.start_year, t.genres,
       c.actor_id, c.actor_name
FROM all_titles t
JOIN clean_crew_ids w ON w.title_id = t.title_id
JOIN clean_credits c ON c.title_id = t.title_id AND c.actor_id = w.director_id
"""

SELF_DIRECTED_LAST_CREDIT_SQL = FEED_RELATIONS_SQL + """
, last_credit AS (
  SELECT title_id, actor_id, actor_name FROM clean_credits
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY actor_id DESC, line_pos DESC) = 1)
SELECT e.title_id, e.title_type, e.original_title, e.start_year, e.genres, l.actor_id, l.actor_name
FROM eligible e
JOIN clean_crew w ON w.title_id = e.title_id
JOIN last_credit l ON l.title_id = e.title_id
WHERE list_contains(list_filter(string_split(w.directors, ','), lambda x: x <> ''), l.actor_id)
"""

DIRECTOR_ID_NEAR_MISSES_SQL = FEED_RELATIONS_SQL + """
, entries AS (
  SELECT DISTINCT w.title_id, d AS director_id
  FROM clean_crew w, unnest(list_filter(string_split(w.directors, ','), lambda x: x <> '')) AS u(d))
SELECT DISTINCT n.title_id, n.director_id, c.actor_id, c.actor_name
FROM entries n JOIN clean_credits c ON c.title_id = n.title_id AND c.actor_id = trim(n.director_id)
WHERE trim(n.director_id) <> n.director_id
"""

SELF_DIRECTED_EXCLUSIONS_SQL = FEED_RELATIONS_SQL + """
, candidates AS (
  SELECT title_id, actor_id, bool_and(actor_name IS NULL) AS unnamed
  FROM credit_rows WHERE title_id IS NOT NULL AND actor_id IS NOT NULL
    AND (title_id, actor_id) IN (SELECT title_id, unnest(string_split(directors, ',')) FROM clean_crew)
  GROUP BY ALL),
latest AS (
  SELECT *, CASE WHEN regexp_full_match(start_year, '[+-]?[0-9]+') THEN TRY_CAST(start_year AS INTEGER) END AS year
  FROM title_rows WHERE title_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
judged AS (
  SELECT c.title_id, c.actor_id, list_filter([
    CASE WHEN e.title_id IS NULL AND l.title_id IS NULL THEN 'no title' END,
    CASE WHEN e.title_id IS NULL AND l.title_id IS NOT NULL AND
      (l.title_type IS NULL OR l.original_title IS NULL OR l.start_year IS NULL OR l.genres IS NULL) THEN 'missing value' END,
    CASE WHEN e.title_id IS NULL AND l.title_type <> 'movie' THEN 'type' END,
    CASE WHEN e.title_id IS NULL AND l.start_year IS NOT NULL AND (l.year IS NULL OR l.year NOT BETWEEN 1931 AND 1940) THEN 'year' END,
    CASE WHEN c.unnamed THEN 'no name' END], lambda r: r IS NOT NULL) AS reasons
  FROM candidates c LEFT JOIN latest l ON l.title_id = c.title_id LEFT JOIN eligible e ON e.title_id = c.title_id)
SELECT * FROM judged WHERE len(reasons) > 0
"""
