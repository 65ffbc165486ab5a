"""Validation and data-profile jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.fields import MISSING, is_year
from marquee.operators import clean, validate
from marquee.operators.skew import heavy_credit_keys, heavy_line_keys, salted_join
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.sources import feeds as src
from marquee.sources.feeds import COMPACT_COLUMNS, CREDIT_COLUMNS, CREW_COLUMNS, FEEDS, TITLE_COLUMNS, Feeds


def _known_title_ids(f: Feeds) -> DataFrame:
    """The first field of every non-header title line with 9 or more fields, not the marker."""
    return clean.title_rows(f.titles).where(F.col("title_id").isNotNull()).select("title_id").distinct()


def orphan_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Clean credits whose title id has no title line at all."""
    f = Feeds(spark, folder)
    credits = clean.clean_credits(f.credits)
    orphans = salted_join(credits, _known_title_ids(f), ["title_id"], "left_anti", heavy_credit_keys(f.credits, 1), "line_pos")
    return orphans.select("line_pos", "title_id", "actor_id", "actor_name")


def crew_without_title(spark: SparkSession, folder: str) -> DataFrame:
    """Crew lines whose title id has no title line, directors as written."""
    f = Feeds(spark, folder)
    crew = clean.drop_header_rows(src.scan_crew(f.crew)).where(F.col("title_id") != F.lit(MISSING))
    heavy = heavy_line_keys(f.crew, "\t", ("title_id",))
    lost = salted_join(crew, _known_title_ids(f), ["title_id"], "left_anti", heavy, "line_pos")
    return lost.select("line_pos", "title_id", "directors")


def year_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Title lines whose start year is present but is not an integer year."""
    rows = clean.drop_header_rows(src.scan_titles(Feeds(spark, folder).titles))
    bad = (F.col("start_year") != F.lit(MISSING)) & ~is_year("start_year")
    return rows.where(bad).select("line_pos", "title_id", "start_year")


def missing_marker_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and field, how many parsed rows carry the missing-value marker."""
    f = Feeds(spark, folder)
    parsed = [
        ("title_basics", clean.drop_header_rows(src.scan_titles(f.titles)), TITLE_COLUMNS),
        ("title_compact", clean.drop_header_rows(src.scan_titles_compact(f.compact)), COMPACT_COLUMNS),
        ("title_actors", src.scan_credits(f.credits), CREDIT_COLUMNS),
        ("title_crew", clean.drop_header_rows(src.scan_crew(f.crew)), CREW_COLUMNS),
    ]
    return validate.union_all([validate.missing_marker_profile(df, feed, cols) for feed, df, cols in parsed])


def field_count_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, how many lines have each field count."""
    f = Feeds(spark, folder)
    return validate.union_all([validate.field_count_profile(f.lines(feed), feed) for feed in FEEDS])


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line the jobs cannot use, with the first reason that applies."""
    f = Feeds(spark, folder)
    return validate.union_all([validate.quarantine(f.lines(feed), feed) for feed in FEEDS])


def feed_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, how many lines are usable and how many are rejected for each reason."""
    f = Feeds(spark, folder)
    tagged = validate.union_all([validate.line_status(f.lines(feed), feed) for feed in FEEDS])
    return validate.validation_summary(tagged)


def conflicting_title_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids stated by several title lines, with the number of distinct versions."""
    rows = clean.drop_header_rows(src.scan_titles(Feeds(spark, folder).titles))
    rows = rows.where(F.col("title_id") != F.lit(MISSING))
    version = F.struct(*TITLE_COLUMNS)
    return (
        rows.groupBy("title_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(version).alias("n_versions"),
            F.min("line_pos").alias("first_pos"),
            F.max("line_pos").alias("last_pos"),
        )
        .where(F.col("n_lines") >= 2)
    )


def conflicting_crew_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids with several crew lines, and how many distinct director lists they state.

    Crew rows are non-header crew lines with at least 2 fields and a title id;
    a version is the director list as written (a missing list counts as one
    version).  Late corrections of who directed a title show up here, and they
    decide which credits match.
    """
    rows = clean.drop_header_rows(src.scan_crew(Feeds(spark, folder).crew))
    rows = rows.where(F.col("title_id") != F.lit(MISSING))
    return (
        rows.groupBy("title_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("directors").alias("n_versions"),
            F.min("line_pos").alias("first_pos"),
            F.max("line_pos").alias("last_pos"),
        )
        .where(F.col("n_lines") >= 2)
    )


def duplicate_credit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Credit lines that occur more than once, with their count and first and last positions."""
    lines = Feeds(spark, folder).credits
    return (
        lines.groupBy("line_text")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_pos").alias("first_pos"),
            F.max("line_pos").alias("last_pos"),
        )
        .where(F.col("copies") >= 2)
    )


_KNOWN_IDS = """
, known AS (SELECT title_id FROM title_rows WHERE title_id IS NOT NULL)
"""
ORPHAN_CREDITS_SQL = FEED_RELATIONS_SQL + _KNOWN_IDS + """
SELECT line_pos, title_id, actor_id, actor_name FROM clean_credits
WHERE title_id NOT IN (SELECT title_id FROM known)
"""
CREW_WITHOUT_TITLE_SQL = FEED_RELATIONS_SQL + _KNOWN_IDS + """
SELECT line_pos, title_id, directors FROM scan_crew
WHERE title_id <> 'tconst' AND title_id <> chr(92) || 'N'
  AND title_id NOT IN (SELECT title_id FROM known)
"""
YEAR_PARSE_FAILURES_SQL = FEED_RELATIONS_SQL + """
SELECT line_pos, title_id, start_year FROM scan_titles
WHERE title_id <> 'tconst' AND start_year <> chr(92) || 'N'
  AND NOT regexp_full_match(start_year, '[+-]?[0-9]+')
"""
MISSING_MARKER_PROFILE_SQL = FEED_RELATIONS_SQL + """
, t AS (SELECT * FROM scan_titles WHERE title_id <> 'tconst'),
c AS (SELECT * FROM scan_compact WHERE title_id <> 'tconst'),
w AS (SELECT * FROM scan_crew WHERE title_id <> 'tconst'),
m AS (SELECT chr(92) || 'N' AS v)
SELECT 'title_basics' AS feed, u.field, count(*) AS rows, count(*) FILTER (WHERE u.value = (SELECT v FROM m)) AS missing
FROM (SELECT unnest(['title_id', 'title_type', 'primary_title', 'original_title', 'is_adult', 'start_year',
                     'end_year', 'runtime_minutes', 'genres']) AS field,
             unnest([title_id, title_type, primary_title, original_title, is_adult, start_year, end_year,
                     runtime_minutes, genres]) AS value FROM t) u GROUP BY u.field
UNION ALL
SELECT 'title_compact', u.field, count(*), count(*) FILTER (WHERE u.value = (SELECT v FROM m))
FROM (SELECT unnest(['title_id', 'title_type', 'title', 'start_year', 'genres']) AS field,
             unnest([title_id, title_type, title, start_year, genres]) AS value FROM c) u GROUP BY u.field
UNION ALL
SELECT 'title_actors', u.field, count(*), count(*) FILTER (WHERE u.value = (SELECT v FROM m))
FROM (SELECT unnest(['title_id', 'actor_id', 'actor_name']) AS field,
             unnest([title_id, actor_id, actor_name]) AS value FROM scan_credits) u GROUP BY u.field
UNION ALL
SELECT 'title_crew', u.field, count(*), count(*) FILTER (WHERE u.value = (SELECT v FROM m))
FROM (SELECT unnest(['title_id', 'directors']) AS field, unnest([title_id, directors]) AS value FROM w) u
GROUP BY u.field
"""
FIELD_COUNT_PROFILE_SQL = FEED_RELATIONS_SQL + """
SELECT 'title_basics' AS feed, CAST(len(f) AS INTEGER) AS n_fields, count(*) AS lines FROM basics_f GROUP BY 2
UNION ALL SELECT 'title_compact', CAST(len(f) AS INTEGER), count(*) FROM compact_f GROUP BY 2
UNION ALL SELECT 'title_actors', CAST(len(f) AS INTEGER), count(*) FROM actors_f GROUP BY 2
UNION ALL SELECT 'title_crew', CAST(len(f) AS INTEGER), count(*) FROM crew_f GROUP BY 2
"""
_LINE_STATUS = """
, status AS (
  SELECT 'title_basics' AS feed, line_pos, line_text,
         CASE WHEN line_text = '' THEN 'blank' WHEN f[1] = 'tconst' THEN 'header'
              WHEN len(f) < 9 THEN 'too_few_fields' WHEN f[1] = chr(92) || 'N' THEN 'missing_key'
              ELSE 'ok' END AS status FROM basics_f
  UNION ALL
  SELECT 'title_compact', line_pos, line_text,
         CASE WHEN line_text = '' THEN 'blank' WHEN f[1] = 'tconst' THEN 'header'
              WHEN len(f) < 5 THEN 'too_few_fields' WHEN len(f) > 5 THEN 'too_many_fields'
              WHEN f[1] = chr(92) || 'N' THEN 'missing_key' ELSE 'ok' END FROM compact_f
  UNION ALL
  SELECT 'title_actors', line_pos, line_text,
         CASE WHEN line_text = '' THEN 'blank'
              WHEN len(f) < 3 THEN 'too_few_fields' WHEN len(f) > 3 THEN 'too_many_fields'
              WHEN f[1] = chr(92) || 'N' THEN 'missing_key' ELSE 'ok' END FROM actors_f
  UNION ALL
  SELECT 'title_crew', line_pos, line_text,
         CASE WHEN line_text = '' THEN 'blank' WHEN f[1] = 'tconst' THEN 'header'
              WHEN len(f) < 2 THEN 'too_few_fields' WHEN f[1] = chr(92) || 'N' THEN 'missing_key'
              ELSE 'ok' END FROM crew_f)
"""
FEED_LINE_QUARANTINE_SQL = FEED_RELATIONS_SQL + _LINE_STATUS + """
SELECT feed, line_pos, line_text, status AS reason FROM status WHERE status <> 'ok'
"""
FEED_VALIDATION_SUMMARY_SQL = FEED_RELATIONS_SQL + _LINE_STATUS + """
SELECT feed, status, count(*) AS lines FROM status GROUP BY feed, status
"""
CONFLICTING_TITLE_ROWS_SQL = FEED_RELATIONS_SQL + """
SELECT title_id, count(*) AS n_lines,
       count(DISTINCT (title_id, title_type, primary_title, original_title, is_adult, start_year, end_year,
                       runtime_minutes, genres)) AS n_versions,
       min(line_pos) AS first_pos, max(line_pos) AS last_pos
FROM scan_titles WHERE title_id <> 'tconst' AND title_id <> chr(92) || 'N'
GROUP BY title_id HAVING count(*) >= 2
"""
CONFLICTING_CREW_ROWS_SQL = FEED_RELATIONS_SQL + """
SELECT title_id, count(*) AS n_lines, count(DISTINCT directors) AS n_versions,
       min(line_pos) AS first_pos, max(line_pos) AS last_pos
FROM scan_crew WHERE title_id <> 'tconst' AND title_id <> chr(92) || 'N'
GROUP BY title_id HAVING count(*) >= 2
"""
DUPLICATE_CREDIT_LINES_SQL = """
SELECT line_text, count(*) AS copies, min(line_pos) AS first_pos, max(line_pos) AS last_pos
FROM title_actors GROUP BY line_text HAVING count(*) >= 2
"""
