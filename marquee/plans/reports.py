"""Batch report jobs: from the three raw feeds to a folder of report lines.

Run from the command line with the input line tables and a new output folder::

    python -m marquee.plans.reports self_directed_movies TITLES CREDITS CREW OUTPUT

The job exits with a failing status on any error, including an output
folder that already exists.  ``--resume`` accepts what a stopped run left
behind and still refuses a finished output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import clean
from marquee.operators import self_directed as sd
from marquee.operators.report import format_report_lines
from marquee.plans import relations
from marquee.plans.feed_sql import FEED_RELATIONS_SQL
from marquee.session import build_session, scratch_path
from marquee.sources.feeds import Feeds, read_lines
from marquee.sources.sink import read_report, write_report


def self_directed_movies_lines(titles: DataFrame, credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Layout-A lines, one per 1931-1940 movie and acting director's credited name."""
    return format_report_lines(sd.self_directed_movies(titles, credits, crew), "A")


def run_report(
    spark: SparkSession,
    job: str,
    titles_path: str,
    credits_path: str,
    crew_path: str,
    output_path: str,
    resume: bool = False,
    title_type: str = clean.DEFAULT_TITLE_TYPE,
    lo: int = clean.DEFAULT_FIRST_YEAR,
    hi: int = clean.DEFAULT_LAST_YEAR,
) -> str:
    """Run one report job over line tables at the given paths; returns the output folder.

    ``job`` is ``self_directed_movies``, ``self_directed_last_credit`` or
    ``actor_director_credits`` (whose titles path is the compact title feed).
    Titles count if they have ``title_type`` and start in a year from ``lo`` to ``hi``.
    """
    titles, credits, crew = (read_lines(spark, p) for p in (titles_path, credits_path, crew_path))
    if job == "self_directed_movies":
        lines = format_report_lines(sd.self_directed_movies(titles, credits, crew, title_type, lo, hi), "A")
    elif job == "self_directed_last_credit":
        lines = format_report_lines(sd.self_directed_last_credit(titles, credits, crew, title_type, lo, hi), "A")
    elif job == "actor_director_credits":
        pairs = relations.actor_director_credits_from(titles, credits, crew, title_type=title_type, lo=lo, hi=hi)
        lines = format_report_lines(pairs, "B")
    else:
        raise ValueError(f"unknown report job {job!r}")
    return write_report(lines, output_path, resume=resume)


def _run_on_folder(spark: SparkSession, folder: str, job: str, titles_table: str) -> DataFrame:
    f = Feeds(spark, folder)
    out = scratch_path(spark, f"{job}_report")
    run_report(spark, job, f.path(titles_table), f.path("title_actors"), f.path("title_crew"), out)
    return read_report(spark, out)


def self_directed_movies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the main report into a new folder and read its lines back."""
    return _run_on_folder(spark, folder, "self_directed_movies", "title_basics")


def self_directed_last_credit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the one-credit-rule report into a new folder and read its lines back."""
    return _run_on_folder(spark, folder, "self_directed_last_credit", "title_basics")


def actor_director_credits_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the acting-director pairs report into a new folder and read its lines back."""
    return _run_on_folder(spark, folder, "actor_director_credits", "title_compact")


def write_report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every title feed line through the text sink and read the folder back."""
    lines = Feeds(spark, folder).titles.select("line_text")
    out = scratch_path(spark, "title_lines")
    write_report(lines, out)
    return read_report(spark, out)


def format_report_lines_both(spark: SparkSession, folder: str) -> DataFrame:
    """Layout-A lines of the main answer together with layout-B lines of the pairs report."""
    f = Feeds(spark, folder)
    a = self_directed_movies_lines(f.titles, f.credits, f.crew)
    b = format_report_lines(relations.actor_director_credits_from(f.compact, f.credits, f.crew), "B")
    return a.unionByName(b)


_LAYOUT_A_SQL = """
SELECT chr(9) || concat_ws(',', coalesce(title_type, ''), coalesce(original_title, ''),
                           coalesce(CAST(start_year AS VARCHAR), ''), coalesce(genres, ''),
                           coalesce(actor_name, '')) AS value
"""
_LAYOUT_B_SQL = """
SELECT title_id || chr(9) || concat_ws(',', title, directors, actor_id, genre, year) AS value
FROM actor_director_credits
"""
SELF_DIRECTED_MOVIES_REPORT_SQL = FEED_RELATIONS_SQL + _LAYOUT_A_SQL + "FROM self_directed"
SELF_DIRECTED_LAST_CREDIT_REPORT_SQL = FEED_RELATIONS_SQL + """
, last_credit AS (
  SELECT title_id, actor_id, actor_name FROM clean_credits
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY actor_id DESC, line_pos DESC) = 1),
last_match AS (
  SELECT e.title_type, e.original_title, e.start_year, e.genres, l.actor_name
  FROM eligible e JOIN clean_crew w ON w.title_id = e.title_id JOIN last_credit l ON l.title_id = e.title_id
  WHERE list_contains(list_filter(string_split(w.directors, ','), lambda x: x <> ''), l.actor_id))
""" + _LAYOUT_A_SQL + "FROM last_match"
ACTOR_DIRECTOR_CREDITS_REPORT_SQL = FEED_RELATIONS_SQL + _LAYOUT_B_SQL
WRITE_REPORT_ROUNDTRIP_SQL = "SELECT line_text AS value FROM title_basics"
FORMAT_REPORT_LINES_BOTH_SQL = (
    FEED_RELATIONS_SQL + _LAYOUT_A_SQL + "FROM self_directed UNION ALL " + _LAYOUT_B_SQL
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee.plans.reports", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["self_directed_movies", "self_directed_last_credit", "actor_director_credits"])
    parser.add_argument("titles")
    parser.add_argument("credits")
    parser.add_argument("crew")
    parser.add_argument("output")
    parser.add_argument("--resume", action="store_true", help="accept leftovers of a stopped run")
    parser.add_argument("--type", default=clean.DEFAULT_TITLE_TYPE, help="title type, matched exactly")
    parser.add_argument("--from-year", type=int, default=clean.DEFAULT_FIRST_YEAR)
    parser.add_argument("--to-year", type=int, default=clean.DEFAULT_LAST_YEAR)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"marquee-{args.job}")
    try:
        paths = (args.titles, args.credits, args.crew, args.output)
        run_report(spark, args.job, *paths, args.resume, args.type, args.from_year, args.to_year)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
