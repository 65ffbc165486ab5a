"""The four catalog feeds and their positional layouts.

A feed is stored as a line table: one row per line of the original delimited
text file, with ``line_pos`` (the position of the line's first byte, unique and
increasing through the file) and ``line_text`` (the line without its break).
Nothing in a line table is parsed; the scans here bind fields by position with
an explicit all-string schema.  Spark's CSV reader is not used because it
interprets quotes and turns empty fields into nulls, which the feeds do not
mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.fields import COMMA, TAB, split_fields

# Field names of each feed, in the order the fields stand on a line.
TITLE_COLUMNS = (
    "title_id",
    "title_type",
    "primary_title",
    "original_title",
    "is_adult",
    "start_year",
    "end_year",
    "runtime_minutes",
    "genres",
)
COMPACT_COLUMNS = ("title_id", "title_type", "title", "start_year", "genres")
CREDIT_COLUMNS = ("title_id", "actor_id", "actor_name")
CREW_COLUMNS = ("title_id", "directors")


@dataclass(frozen=True)
class FeedLayout:
    """How the lines of one feed are laid out."""

    table: str
    sep: str
    columns: tuple[str, ...]
    max_fields: int | None  # None: surplus fields are allowed and ignored
    has_header: bool


FEEDS = {
    "title_basics": FeedLayout("title_basics", TAB, TITLE_COLUMNS, None, True),
    "title_compact": FeedLayout("title_compact", TAB, COMPACT_COLUMNS, 5, True),
    "title_actors": FeedLayout("title_actors", COMMA, CREDIT_COLUMNS, 3, False),
    "title_crew": FeedLayout("title_crew", TAB, CREW_COLUMNS, None, True),
}

LINE_SCHEMA = "line_pos bigint, line_text string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table (Parquet with ``line_pos`` and ``line_text``).

    The schema is given, so no file footer is read to infer it.
    """
    return spark.read.schema(LINE_SCHEMA).parquet(path)


class Feeds:
    """The four line tables of one catalog folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def lines(self, table: str) -> DataFrame:
        return read_lines(self.spark, self.path(table))

    @property
    def titles(self) -> DataFrame:
        return self.lines("title_basics")

    @property
    def compact(self) -> DataFrame:
        return self.lines("title_compact")

    @property
    def credits(self) -> DataFrame:
        return self.lines("title_actors")

    @property
    def crew(self) -> DataFrame:
        return self.lines("title_crew")


def with_fields(lines: DataFrame, sep: str, *keep: str) -> DataFrame:
    """The ``keep`` columns of ``lines`` plus ``_fields``, the line split at ``sep``.

    The split is produced by a generator of exactly one row per line.
    Catalyst pushes filters below plain projections by copying the
    projected expression into every condition, which would split each line
    once per condition; filters on a generator's output stay above it, so
    each line is split once.
    """
    one = F.array(F.struct(split_fields(F.col("line_text"), sep).alias("_fields")))
    return lines.select(*keep, F.inline(one))


def _scan(lines: DataFrame, sep: str, columns: tuple[str, ...], exact: bool) -> DataFrame:
    n = F.size(F.col("_fields"))
    keep: Column = n == len(columns) if exact else n >= len(columns)
    return (
        with_fields(lines, sep, "line_pos")
        .where(keep)
        .select("line_pos", *[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(columns)])
    )


def scan_titles(lines: DataFrame) -> DataFrame:
    """Title lines with at least 9 fields, the first nine bound by position.

    Values stay as written (``\\N`` is still text, header lines stay); blank
    and short lines give no row, and surplus fields are ignored.
    """
    return _scan(lines, TAB, TITLE_COLUMNS, exact=False)


def scan_titles_compact(lines: DataFrame) -> DataFrame:
    """Compact title lines with exactly 5 fields, bound by position."""
    return _scan(lines, TAB, COMPACT_COLUMNS, exact=True)


def scan_credits(lines: DataFrame, exact: bool = False) -> DataFrame:
    """Credit lines split at every comma.

    Leniently (the default) a line needs at least 3 fields and only the first
    three are kept, so a name holding a comma is cut at it.  With ``exact``
    only lines with exactly 3 fields are read.
    """
    return _scan(lines, COMMA, CREDIT_COLUMNS, exact=exact)


def scan_crew(lines: DataFrame) -> DataFrame:
    """Crew lines with at least 2 fields: title id and the director list as written."""
    return _scan(lines, TAB, CREW_COLUMNS, exact=False)
