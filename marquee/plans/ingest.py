"""Ingest jobs: raw text files into line tables, and a feed's lines into a typed table and a quarantine.

The tables of one run are published as one new version (see
:mod:`marquee.sources.versioned`), so a rerun replaces them together.
From the command line::

    python -m marquee.plans.ingest lines TARGET title_basics=FILES title_actors=FILES ...
    python -m marquee.plans.ingest title_basics LINES TARGET

The feed is ``title_basics``, ``title_actors`` or ``title_crew``; FILES is a path or pattern of text files. The job
exits with a failing status on any error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import ingest
from marquee.session import build_session, scratch_path
from marquee.sources.feeds import Feeds, read_lines
from marquee.sources.text_files import files_end_to_end, read_text_files
from marquee.sources.versioned import publish_together, read_current, version_path


def ingest_text_files(
    spark: SparkSession, feeds: dict[str, list[tuple[str, int]]], path: str, split_bytes: int | None = None
) -> str:
    """Publish a line table for each feed, given its text files with their positions, as a new version at ``path``.

    Returns the version's folder, which the jobs over a catalog folder take as it is.
    """
    tables = {f"{feed}.parquet": read_text_files(spark, files, split_bytes) for feed, files in feeds.items()}
    return version_path(path, publish_together(tables, path))


def ingest_feed(spark: SparkSession, feed: str, lines: DataFrame, path: str) -> int:
    """Load one feed's lines into a new version at ``path``, parts ``table`` and ``quarantine``; returns its number."""
    builders = {
        "title_basics": (ingest.titles_table, ingest.titles_quarantine),
        "title_actors": (ingest.credits_table, ingest.credits_quarantine),
        "title_crew": (ingest.crew_table, ingest.crew_quarantine),
    }
    table, rejected = builders[feed]
    return publish_together({"table": table(lines), "quarantine": rejected(lines)}, path)


def _ingest_on_folder(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    path = scratch_path(spark, f"{feed}_tables")
    ingest_feed(spark, feed, Feeds(spark, folder).lines(feed), path)
    return read_current(spark, path, part="table")


def ingest_titles_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the title feed into a typed, one-row-per-title table."""
    return _ingest_on_folder(spark, folder, "title_basics")


def ingest_credits_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the credit feed into a typed credit table."""
    return _ingest_on_folder(spark, folder, "title_actors")


def ingest_crew_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the crew feed into a table of each title's latest director ids."""
    return _ingest_on_folder(spark, folder, "title_crew")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee.plans.ingest", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None)
    jobs = parser.add_subparsers(dest="job", required=True)
    for feed in ("title_basics", "title_actors", "title_crew"):
        typed = jobs.add_parser(feed, help="load the feed's line table into a typed table")
        typed.add_argument("lines", help="the feed's line table")
        typed.add_argument("target", help="folder of the versions, each with a typed table and its quarantine")
    raw = jobs.add_parser("lines", help="read raw text files into line tables")
    raw.add_argument("target", help="folder of the versions, each with a line table per feed")
    raw.add_argument("feeds", nargs="+", metavar="FEED=FILES", help="a feed and the path or pattern of its text files")
    for job in jobs.choices.values():
        # Also accepted after the job's own arguments; left out there, it keeps the value given before them.
        job.add_argument("--master", default=argparse.SUPPRESS)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"marquee-ingest-{args.job}")
    try:
        if args.job == "lines":
            files = {feed: files_end_to_end(spark, pattern) for feed, pattern in (f.split("=", 1) for f in args.feeds)}
            missing = [feed for feed, found in files.items() if not found]
            if missing:
                raise FileNotFoundError(f"no text files for {', '.join(missing)}")
            print(f"published {ingest_text_files(spark, files, args.target)}")
        else:
            version = ingest_feed(spark, args.job, read_lines(spark, args.lines), args.target)
            print(f"published version {version} of {args.target}")
    finally:
        spark.stop()
    return 0


INGEST_TITLES_TABLE_SQL = r"""
WITH f AS (
  SELECT line_pos, CASE WHEN rtrim(line_text, chr(9)) = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(line_text, chr(9)), chr(9)) END AS f
  FROM title_basics),
r AS (
  SELECT line_pos, [nullif(x, chr(92) || 'N') FOR x IN f[1:9]] AS v FROM f
  WHERE len(f) >= 9 AND f[1] <> 'tconst' AND f[1] <> chr(92) || 'N'
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_pos DESC) = 1)
SELECT v[1] AS title_id, v[2] AS title_type, v[3] AS primary_title, v[4] AS original_title, v[5] AS is_adult,
       CASE WHEN regexp_full_match(v[6], '[+-]?[0-9]+') THEN TRY_CAST(v[6] AS INTEGER) END AS start_year,
       v[6] AS start_year_text, v[7] AS end_year, v[8] AS runtime_minutes,
       list_filter(string_split(v[9], ','), lambda x: x <> '') AS genres, line_pos
FROM r
"""
INGEST_CREDITS_TABLE_SQL = r"""
WITH f AS (
  SELECT line_pos, CASE WHEN rtrim(line_text, ',') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(line_text, ','), ',') END AS f
  FROM title_actors)
SELECT line_pos, f[1] AS title_id, f[2] AS actor_id, f[3] AS actor_name, len(f) > 3 AS name_cut
FROM f
WHERE len(f) >= 3 AND f[1] <> chr(92) || 'N' AND f[2] <> chr(92) || 'N' AND f[3] <> chr(92) || 'N'
"""
INGEST_CREW_TABLE_SQL = r"""
WITH f AS (
  SELECT line_pos, CASE WHEN rtrim(line_text, chr(9)) = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(line_text, chr(9)), chr(9)) END AS f
  FROM title_crew)
SELECT f[1] AS title_id,
       list_filter(string_split(f[2], ','), lambda x: x <> '' AND trim(x) <> chr(92) || 'N') AS director_ids,
       line_pos
FROM f
WHERE len(f) >= 2 AND f[1] <> 'tconst' AND f[1] <> chr(92) || 'N' AND f[2] <> chr(92) || 'N'
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_pos DESC) = 1
"""


if __name__ == "__main__":
    sys.exit(main())
