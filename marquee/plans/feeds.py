"""Jobs that scan and clean single feeds: the building blocks, run on whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.fields import TAB
from marquee.operators import clean
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.sources import feeds as src
from marquee.sources.feeds import TITLE_COLUMNS, Feeds


def scan_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-field title feed as string columns by position, headers included."""
    return src.scan_titles(Feeds(spark, folder).titles)


def scan_titles_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The compact title feed, only lines with exactly five fields."""
    return src.scan_titles_compact(Feeds(spark, folder).compact)


def scan_credits(spark: SparkSession, folder: str) -> DataFrame:
    """The credit CSV read leniently: first three comma fields, names cut at a comma."""
    return src.scan_credits(Feeds(spark, folder).credits)


def scan_credits_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The credit CSV read strictly: only lines with exactly three fields."""
    return src.scan_credits(Feeds(spark, folder).credits, exact=True)


def scan_crew(spark: SparkSession, folder: str) -> DataFrame:
    """The crew feed's title id and director list by position."""
    return src.scan_crew(Feeds(spark, folder).crew)


def filter_field_count(spark: SparkSession, folder: str) -> DataFrame:
    """Title lines with exactly the nine expected fields."""
    return clean.filter_field_count(Feeds(spark, folder).titles, TAB, len(TITLE_COLUMNS), exact=True)


def null_marker_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned title rows with every field that is exactly the marker made null."""
    return clean.null_marker_to_null(scan_titles(spark, folder))


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned crew rows without header rows, wherever they stand."""
    return clean.drop_header_rows(scan_crew(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned credit rows with none of their three values missing."""
    return clean.clean_credits(Feeds(spark, folder).credits)


def filter_title_type(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned title rows of type ``movie`` exactly."""
    return clean.filter_title_type(scan_titles(spark, folder))


def filter_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned title rows with a start year from 1931 to 1940, the year as an int."""
    return clean.filter_year_range(scan_titles(spark, folder))


def eligible_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per eligible 1931-1940 movie with its original title."""
    return clean.eligible_titles(Feeds(spark, folder).titles)


def last_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest title row of each title id, whatever its values."""
    rows = clean.title_rows(Feeds(spark, folder).titles).where("title_id IS NOT NULL")
    return clean.last_row_per_key(rows, "title_id")


SCAN_TITLES_SQL = FEED_RELATIONS_SQL + "SELECT * FROM scan_titles"
SCAN_TITLES_COMPACT_SQL = FEED_RELATIONS_SQL + "SELECT * FROM scan_compact"
SCAN_CREDITS_SQL = FEED_RELATIONS_SQL + "SELECT * FROM scan_credits"
SCAN_CREDITS_EXACT_SQL = FEED_RELATIONS_SQL + "SELECT * FROM scan_credits_exact"
SCAN_CREW_SQL = FEED_RELATIONS_SQL + "SELECT * FROM scan_crew"
FILTER_FIELD_COUNT_SQL = FEED_RELATIONS_SQL + "SELECT line_pos, line_text FROM basics_f WHERE len(f) = 9"
NULL_MARKER_TO_NULL_SQL = FEED_RELATIONS_SQL + """
SELECT line_pos,
       nullif(title_id, chr(92) || 'N') AS title_id,
       nullif(title_type, chr(92) || 'N') AS title_type,
       nullif(primary_title, chr(92) || 'N') AS primary_title,
       nullif(original_title, chr(92) || 'N') AS original_title,
       nullif(is_adult, chr(92) || 'N') AS is_adult,
       nullif(start_year, chr(92) || 'N') AS start_year,
       nullif(end_year, chr(92) || 'N') AS end_year,
       nullif(runtime_minutes, chr(92) || 'N') AS runtime_minutes,
       nullif(genres, chr(92) || 'N') AS genres
FROM scan_titles
"""
DROP_HEADER_ROWS_SQL = FEED_RELATIONS_SQL + "SELECT * FROM scan_crew WHERE title_id <> 'tconst'"
DROP_INCOMPLETE_ROWS_SQL = FEED_RELATIONS_SQL + "SELECT * FROM clean_credits"
FILTER_TITLE_TYPE_SQL = FEED_RELATIONS_SQL + "SELECT * FROM scan_titles WHERE title_type = 'movie'"
FILTER_YEAR_RANGE_SQL = FEED_RELATIONS_SQL + """
SELECT line_pos, title_id, title_type, primary_title, original_title, is_adult,
       TRY_CAST(start_year AS INTEGER) AS start_year, end_year, runtime_minutes, genres
FROM scan_titles
WHERE regexp_full_match(start_year, '[+-]?[0-9]+')
  AND TRY_CAST(start_year AS INTEGER) BETWEEN 1931 AND 1940
"""
ELIGIBLE_TITLES_SQL = FEED_RELATIONS_SQL + """
SELECT title_id, title_type, original_title, start_year, genres FROM eligible
"""
LAST_ROW_PER_KEY_SQL = FEED_RELATIONS_SQL + """
SELECT * FROM title_rows WHERE title_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1
"""
