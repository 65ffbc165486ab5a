"""Jobs that split, explode and rebuild the crew's director lists and per-title sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.fields import id_list
from marquee.operators import clean, lists
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.sources.feeds import Feeds


def split_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean crew row's director list as an array, order and repeats kept."""
    crew = clean.clean_crew(Feeds(spark, folder).crew)
    return crew.select("title_id", id_list("directors").alias("director_ids"))


def explode_directors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per crew line and director, skipping missing-marker elements."""
    return lists.explode_directors(clean.crew_rows(Feeds(spark, folder).crew))


def redelimit_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean crew row's director list rewritten with spaces."""
    crew = clean.clean_crew(Feeds(spark, folder).crew)
    return lists.redelimit_id_list(crew.select("title_id", "directors"))


def director_list_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct director ids per title over all its crew lines, space-separated."""
    pairs = lists.explode_directors(clean.crew_rows(Feeds(spark, folder).crew))
    return lists.director_list_per_title(pairs.where(F.col("title_id").isNotNull()))


def actor_set_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct actor ids per title from the clean credits."""
    return lists.actor_set_per_title(clean.clean_credits(Feeds(spark, folder).credits))


def first_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Compact 1931-1940 movie rows reduced to title, first genre and year, every line kept."""
    rows = clean.filter_title_type(clean.compact_rows(Feeds(spark, folder).compact))
    return lists.first_genre(rows.where(clean.parse_year("start_year").between(1931, 1940)))


SPLIT_ID_LIST_SQL = FEED_RELATIONS_SQL + """
SELECT title_id, list_filter(string_split(directors, ','), lambda x: x <> '') AS director_ids
FROM clean_crew
"""
EXPLODE_DIRECTORS_SQL = FEED_RELATIONS_SQL + """
, numbered AS (
  SELECT line_pos, title_id, unnest(l) AS director_id, generate_subscripts(l, 1) AS position
  FROM (SELECT line_pos, title_id, list_filter(string_split(directors, ','), lambda x: x <> '') AS l
        FROM crew_rows WHERE directors IS NOT NULL))
SELECT line_pos, CAST(position AS INTEGER) AS position, title_id, director_id FROM numbered
WHERE trim(director_id) <> chr(92) || 'N'
"""
REDELIMIT_ID_LIST_SQL = FEED_RELATIONS_SQL + """
SELECT title_id,
       array_to_string(list_filter(string_split(directors, ','), lambda x: x <> ''), ' ') AS directors
FROM clean_crew
"""
DIRECTOR_LIST_PER_TITLE_SQL = FEED_RELATIONS_SQL + """
SELECT title_id, array_to_string(list_sort(list(director_id)), ' ') AS directors
FROM all_director_pairs GROUP BY title_id
"""
ACTOR_SET_PER_TITLE_SQL = FEED_RELATIONS_SQL + """
SELECT title_id, list_sort(list(DISTINCT actor_id)) AS actor_ids, count(DISTINCT actor_id) AS n_actors
FROM clean_credits GROUP BY title_id
"""
FIRST_GENRE_SQL = FEED_RELATIONS_SQL + """
SELECT line_pos, title_id, title, split_part(genres, ',', 1) AS genre,
       CAST(TRY_CAST(start_year AS INTEGER) AS VARCHAR) AS year
FROM compact_rows
WHERE title_type = 'movie' AND regexp_full_match(start_year, '[+-]?[0-9]+')
  AND TRY_CAST(start_year AS INTEGER) BETWEEN 1931 AND 1940
"""
