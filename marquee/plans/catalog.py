"""Jobs over the whole catalog: publish it, compare snapshots, and list who works together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as ops
from marquee.operators import relink
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.session import scratch_path
from marquee.sources.feeds import Feeds
from marquee.sources.versioned import publish, publish_together, read_current


def publish_catalog(titles_lines: DataFrame, credit_lines: DataFrame, crew_lines: DataFrame, path: str) -> int:
    """Publish the title catalog and the lines it could not use as one new version at ``path``."""
    feeds = (titles_lines, credit_lines, crew_lines)
    return publish_together({"catalog": ops.title_catalog(*feeds), "quarantine": ops.catalog_quarantine(*feeds)}, path)


def title_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed row per title, with a quarantine of unusable lines, and read the catalog back."""
    f, path = Feeds(spark, folder), scratch_path(spark, "title-catalog")
    publish_catalog(f.titles, f.credits, f.crew, path)
    return read_current(spark, path, part="catalog")


def director_actor_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Who keeps working together: directors and actors with the titles and years they share."""
    f = Feeds(spark, folder)
    return ops.director_actor_collaborations(f.titles, f.credits, f.crew)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose data, directors or cast changed since the earlier snapshot of the feeds."""
    f = Feeds(spark, folder)
    earlier = tuple(f.lines(f"{t}_prior") for t in ("title_basics", "title_actors", "title_crew"))
    return ops.catalog_changes(earlier, (f.titles, f.credits, f.crew))


def person_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed row per person as a new version of the person table, and read it back."""
    f, path = Feeds(spark, folder), scratch_path(spark, "person-catalog")
    publish(ops.person_catalog(f.titles, f.credits, f.crew), path)
    return read_current(spark, path)


def title_feed_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the full and the compact title feed disagree, field by field."""
    f = Feeds(spark, folder)
    return ops.title_feed_differences(f.titles, f.compact)


def title_relinks(spark: SparkSession, folder: str) -> DataFrame:
    """Titles withdrawn since the earlier snapshot, with the titles that probably continue them."""
    f = Feeds(spark, folder)
    return relink.title_relinks(f.lines("title_basics_prior"), f.titles)


_PEOPLE_SQL = FEED_RELATIONS_SQL + """
, latest AS (
  SELECT *, CASE WHEN regexp_full_match(start_year, '[+-]?[0-9]+') THEN TRY_CAST(start_year AS INTEGER) END AS year
  FROM title_rows WHERE title_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
directing AS (
  SELECT DISTINCT title_id, d AS director_id
  FROM (SELECT title_id, unnest(string_split(directors, ',')) AS d FROM clean_crew)
  WHERE d <> '' AND trim(d) <> chr(92) || 'N'),
acting AS (SELECT DISTINCT title_id, actor_id FROM clean_credits)
"""
TITLE_CATALOG_SQL = _PEOPLE_SQL + """
SELECT t.title_id, t.title_type, t.original_title, t.year AS start_year,
       list_filter(string_split(t.genres, ','), lambda x: x <> '') AS genres,
       coalesce((SELECT list(director_id ORDER BY director_id) FROM directing d WHERE d.title_id = t.title_id),
                CAST([] AS VARCHAR[])) AS director_ids,
       (SELECT count(*) FROM acting a WHERE a.title_id = t.title_id) AS n_actors,
       coalesce((SELECT list(director_id ORDER BY director_id) FROM directing d
                 JOIN acting a ON a.title_id = d.title_id AND a.actor_id = d.director_id
                 WHERE d.title_id = t.title_id), CAST([] AS VARCHAR[])) AS acting_director_ids
FROM latest t
"""
DIRECTOR_ACTOR_COLLABORATIONS_SQL = _PEOPLE_SQL + """
SELECT d.director_id, a.actor_id, count(*) AS n_titles, min(t.year) AS first_year, max(t.year) AS last_year
FROM directing d JOIN acting a ON a.title_id = d.title_id AND a.actor_id <> d.director_id
LEFT JOIN latest t ON t.title_id = d.title_id
GROUP BY d.director_id, a.actor_id
"""
PERSON_CATALOG_SQL = _PEOPLE_SQL + """
, spelled AS (
  SELECT actor_id, actor_name, count(DISTINCT title_id) AS n FROM clean_credits WHERE actor_name <> '' GROUP BY ALL),
names AS (
  SELECT actor_id, actor_name FROM spelled
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY n DESC, actor_name) = 1),
roles AS (
  SELECT title_id, person_id, bool_or(acts) AS acts, bool_or(NOT acts) AS directs
  FROM (SELECT title_id, actor_id AS person_id, true AS acts FROM acting
        UNION ALL SELECT title_id, director_id, false FROM directing)
  GROUP BY ALL),
known AS (SELECT r.*, t.year, t.genres FROM roles r LEFT JOIN latest t ON t.title_id = r.title_id),
kinds AS (
  SELECT person_id, list(DISTINCT genre ORDER BY genre) AS genres
  FROM (SELECT person_id, unnest(string_split(genres, ',')) AS genre FROM known) WHERE genre <> '' GROUP BY person_id)
SELECT k.person_id, any_value(n.actor_name) AS name,
       count(*) FILTER (acts) AS n_acted, count(*) FILTER (directs) AS n_directed, count(*) FILTER (acts AND directs) AS n_both,
       min(year) FILTER (acts) AS first_acted_year, min(year) FILTER (directs) AS first_directed_year, max(year) AS last_year,
       coalesce(any_value(g.genres), CAST([] AS VARCHAR[])) AS genres
FROM known k LEFT JOIN names n ON n.actor_id = k.person_id LEFT JOIN kinds g ON g.person_id = k.person_id
GROUP BY k.person_id
"""
TITLE_FEED_DIFFERENCES_SQL = _PEOPLE_SQL + """
, compact AS (
  SELECT *, CASE WHEN regexp_full_match(start_year, '[+-]?[0-9]+') THEN TRY_CAST(start_year AS INTEGER) END AS year
  FROM compact_rows WHERE title_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
both_feeds AS (SELECT b, c FROM latest b FULL JOIN compact c ON b.title_id = c.title_id)
SELECT coalesce(b.title_id, c.title_id) AS title_id, 'title_id' AS field, b.title_id AS basics_value, c.title_id AS compact_value
FROM both_feeds WHERE b.title_id IS NULL OR c.title_id IS NULL
UNION ALL SELECT b.title_id, 'title_type', b.title_type, c.title_type FROM both_feeds
WHERE b.title_id = c.title_id AND b.title_type IS DISTINCT FROM c.title_type
UNION ALL SELECT b.title_id, 'title', b.original_title, c.title FROM both_feeds
WHERE b.title_id = c.title_id AND b.original_title IS DISTINCT FROM c.title
UNION ALL SELECT b.title_id, 'start_year', b.start_year, c.start_year FROM both_feeds
WHERE b.title_id = c.title_id AND b.year IS DISTINCT FROM c.year
UNION ALL SELECT b.title_id, 'genres', b.genres, c.genres FROM both_feeds
WHERE b.title_id = c.title_id AND b.genres IS DISTINCT FROM c.genres
"""
TITLE_RELINKS_SQL = r"""
WITH line AS (
  SELECT 'old' AS side, line_pos, string_split(rtrim(line_text, chr(9)), chr(9)) AS f FROM title_basics_prior
  UNION ALL SELECT 'new', line_pos, string_split(rtrim(line_text, chr(9)), chr(9)) FROM title_basics),
latest AS (
  SELECT side, f[1] AS title_id, f[2] AS title_type, f[4] AS name, f[6] AS year FROM line
  WHERE len(f) >= 9 AND f[1] NOT IN ('tconst', chr(92) || 'N')
  QUALIFY row_number() OVER (PARTITION BY side, f[1] ORDER BY line_pos DESC) = 1),
named AS (
  SELECT side, title_id, title_type, TRY_CAST(year AS INTEGER) AS year,
         list_distinct(list_filter(string_split(lower(name), ' '), lambda w: w <> '')) AS words
  FROM latest
  WHERE title_type <> chr(92) || 'N' AND name <> chr(92) || 'N' AND regexp_full_match(year, '[+-]?[0-9]+'))
SELECT o.title_id AS old_title_id, n.title_id AS new_title_id,
       len(list_intersect(o.words, n.words)) / len(list_distinct(list_concat(o.words, n.words))) AS similarity
FROM named o JOIN named n ON o.title_type = n.title_type AND abs(o.year - n.year) <= 1
WHERE o.side = 'old' AND n.side = 'new' AND len(o.words) > 0 AND similarity >= 0.8
  AND o.title_id NOT IN (SELECT title_id FROM latest WHERE side = 'new')
"""
