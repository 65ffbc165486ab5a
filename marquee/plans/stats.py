"""Counting and statistics jobs over the cleaned catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clean, stats
from marquee.operators.relate import match_acting_directors
from marquee.operators.skew import heavy_credit_keys
from marquee.operators.self_directed import self_directed_movies as _self_directed_movies
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.sources.feeds import Feeds


def _movies(f: Feeds) -> DataFrame:
    """Latest qualifying movie row per title id, any year."""
    return clean.latest_titles(f.titles, title_type="movie")


def cast_size_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: distinct credited actors and credit lines."""
    return stats.cast_sizes(clean.clean_credits(Feeds(spark, folder).credits))


def actor_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor: titles, credit lines and name spellings."""
    return stats.actor_credit_counts(clean.clean_credits(Feeds(spark, folder).credits))


def actor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Actor ids credited under more than one name spelling."""
    return stats.actor_name_variants(clean.clean_credits(Feeds(spark, folder).credits))


def director_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per director: titles directed and how many of them they act in."""
    f = Feeds(spark, folder)
    return stats.director_title_counts(clean.clean_credits(f.credits), clean.clean_crew(f.crew))


def multi_role_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Persons who both act and direct, with how often on the same title."""
    f = Feeds(spark, folder)
    return stats.multi_role_persons(clean.clean_credits(f.credits), clean.clean_crew(f.crew))


def co_directed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with two or more distinct directors."""
    return stats.co_directed_titles(clean.clean_crew(Feeds(spark, folder).crew))


def genre_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of movies per release year and genre."""
    return stats.genre_year_counts(_movies(Feeds(spark, folder)))


def self_directed_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per release year: movies, movies with an acting director, and the share."""
    f = Feeds(spark, folder)
    movies = _movies(f).select("title_id", "title_type", "original_title", "start_year", "genres")
    heavy = heavy_credit_keys(f.credits, 2)
    matched = match_acting_directors(movies, clean.clean_credits(f.credits), clean.clean_crew(f.crew), heavy)
    return stats.self_directed_share_by_year(movies, matched.select("title_id").distinct())


def self_directed_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: 1931-1940 movies with an acting director, and distinct such persons."""
    f = Feeds(spark, folder)
    return stats.self_directed_by_genre(_self_directed_movies(f.titles, f.credits, f.crew))


def acting_director_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: titles they both direct and act in, across the catalog, with year span."""
    f = Feeds(spark, folder)
    titles = clean.latest_titles(f.titles, title_type=None).drop("line_pos")
    heavy = heavy_credit_keys(f.credits, 2)
    matches = match_acting_directors(titles, clean.clean_credits(f.credits), clean.clean_crew(f.crew), heavy)
    return stats.acting_director_summary(matches)


def approx_distinct_actors_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Per release decade: movies and an estimate of distinct actors."""
    f = Feeds(spark, folder)
    return stats.approx_distinct_actors_by_decade(_movies(f), clean.clean_credits(f.credits))


def approx_cast_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of cast size over titles with credits."""
    sizes = stats.cast_sizes(clean.clean_credits(Feeds(spark, folder).credits))
    return stats.approx_cast_size_quantiles(sizes)


def approx_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 actors credited in the most titles."""
    return stats.top_actors(clean.clean_credits(Feeds(spark, folder).credits), 20)


def top_cast_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 titles with the largest casts, with their primary title."""
    f = Feeds(spark, folder)
    sizes = stats.cast_sizes(clean.clean_credits(f.credits))
    rows = clean.title_rows(f.titles).where(F.col("title_id").isNotNull())
    return stats.top_cast_titles(sizes, rows, 100)


def sampled_credit_lines(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent sample of credit lines, the same for the same seed."""
    return stats.sample_lines(Feeds(spark, folder).credits, rate, seed)


_CLEAN_IDS = """
, ids AS (
  SELECT DISTINCT title_id, d AS director_id
  FROM (SELECT title_id, unnest(list_filter(string_split(directors, ','),
                                            lambda x: x <> '' AND x <> chr(92) || 'N')) AS d
        FROM clean_crew))
"""
CAST_SIZE_PER_TITLE_SQL = FEED_RELATIONS_SQL + """
SELECT title_id, count(DISTINCT actor_id) AS n_actors, count(*) AS n_credit_lines
FROM clean_credits GROUP BY title_id
"""
ACTOR_CREDIT_COUNTS_SQL = FEED_RELATIONS_SQL + """
SELECT actor_id, count(DISTINCT title_id) AS n_titles, count(*) AS n_lines,
       count(DISTINCT actor_name) AS n_names
FROM clean_credits GROUP BY actor_id
"""
ACTOR_NAME_VARIANTS_SQL = FEED_RELATIONS_SQL + """
SELECT actor_id, list_sort(list(DISTINCT actor_name)) AS names, count(DISTINCT actor_name) AS n_names
FROM clean_credits GROUP BY actor_id HAVING count(DISTINCT actor_name) >= 2
"""
DIRECTOR_TITLE_COUNTS_SQL = FEED_RELATIONS_SQL + _CLEAN_IDS + """
SELECT i.director_id, count(*) AS n_titles,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clean_credits c
                                      WHERE c.title_id = i.title_id AND c.actor_id = i.director_id)) AS n_acted
FROM ids i GROUP BY i.director_id
"""
MULTI_ROLE_PERSONS_SQL = FEED_RELATIONS_SQL + _CLEAN_IDS + """
, acted AS (SELECT DISTINCT title_id, actor_id AS person_id FROM clean_credits),
directed AS (SELECT title_id, director_id AS person_id FROM ids),
a AS (SELECT person_id, count(*) AS n_acted FROM acted GROUP BY 1),
d AS (SELECT person_id, count(*) AS n_directed FROM directed GROUP BY 1),
b AS (SELECT person_id, count(*) AS n_both FROM (SELECT * FROM acted INTERSECT SELECT * FROM directed) GROUP BY 1)
SELECT a.person_id, a.n_acted, d.n_directed, coalesce(b.n_both, 0) AS n_both
FROM a JOIN d USING (person_id) LEFT JOIN b USING (person_id)
"""
CO_DIRECTED_TITLES_SQL = FEED_RELATIONS_SQL + _CLEAN_IDS + """
SELECT title_id, count(*) AS n_directors, list_sort(list(director_id)) AS director_ids
FROM ids GROUP BY title_id HAVING count(*) >= 2
"""
GENRE_YEAR_COUNTS_SQL = FEED_RELATIONS_SQL + """
SELECT start_year, genre, count(DISTINCT title_id) AS n_movies
FROM (SELECT title_id, start_year, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre
      FROM all_movies)
GROUP BY start_year, genre
"""
SELF_DIRECTED_SHARE_BY_YEAR_SQL = FEED_RELATIONS_SQL + """
, matched AS (
  SELECT DISTINCT m.title_id FROM all_movies m
  JOIN clean_crew_ids w ON w.title_id = m.title_id
  JOIN clean_credits c ON c.title_id = m.title_id AND c.actor_id = w.director_id)
SELECT start_year, count(*) AS n_movies,
       count(*) FILTER (WHERE title_id IN (SELECT title_id FROM matched)) AS n_self_directed,
       count(*) FILTER (WHERE title_id IN (SELECT title_id FROM matched)) / count(*) AS share
FROM all_movies GROUP BY start_year
"""
SELF_DIRECTED_BY_GENRE_SQL = FEED_RELATIONS_SQL + """
SELECT genre, count(DISTINCT title_id) AS n_movies, count(DISTINCT actor_id) AS n_persons
FROM (SELECT title_id, actor_id, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre
      FROM self_directed)
GROUP BY genre
"""
ACTING_DIRECTOR_SUMMARY_SQL = FEED_RELATIONS_SQL + """
, m AS (
  SELECT DISTINCT t.title_id, t.title_type, t.start_year, c.actor_id FROM all_titles t
  JOIN clean_crew_ids w ON w.title_id = t.title_id
  JOIN clean_credits c ON c.title_id = t.title_id AND c.actor_id = w.director_id)
SELECT actor_id, count(*) AS n_titles, count(*) FILTER (WHERE title_type = 'movie') AS n_movies,
       min(start_year) AS first_year, max(start_year) AS last_year
FROM m GROUP BY actor_id
"""
TOP_CAST_TITLES_SQL = FEED_RELATIONS_SQL + """
, sizes AS (SELECT title_id, count(DISTINCT actor_id) AS n_actors FROM clean_credits GROUP BY title_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n_actors DESC, title_id) AS INTEGER) AS rank, title_id, n_actors
           FROM sizes),
latest AS (SELECT title_id, primary_title FROM title_rows WHERE title_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1)
SELECT r.rank, r.title_id, r.n_actors, l.primary_title
FROM ranked r LEFT JOIN latest l USING (title_id) WHERE r.rank <= 100
"""
