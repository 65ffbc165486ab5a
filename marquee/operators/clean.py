"""Cleaning: missing markers, headers, incomplete rows, type and year filters.

The cleaned relations defined here are shared by every report:

* **title rows**: non-header title lines with at least 9 fields, ``\\N`` as null;
* **eligible movies**: title rows with all five key fields present, type
  ``movie`` and a start year in a window, the latest line per title id;
* **clean credits**: credit rows with none of their three fields missing;
* **clean crew rows**: per title id, the latest crew row with a director list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import HEADER_TOKEN, TAB, missing_to_null, parse_year
from marquee.sources.feeds import scan_credits, scan_crew, scan_titles, scan_titles_compact, with_fields

# The title fields that must all be present for a movie to count.
TITLE_KEY_FIELDS = ("title_id", "title_type", "original_title", "start_year", "genres")
# Defaults of the main question: movies released from 1931 to 1940.
DEFAULT_TITLE_TYPE = "movie"
DEFAULT_FIRST_YEAR = 1931
DEFAULT_LAST_YEAR = 1940


def null_marker_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn fields that are exactly the missing marker into nulls.

    Only string columns are touched (``line_pos`` never is); a value that
    merely contains the marker stays as written.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    return df.select(
        *[missing_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def drop_header_rows(df: DataFrame, key: str = "title_id", token: str = HEADER_TOKEN) -> DataFrame:
    """Drop header rows, wherever they stand: rows whose ``key`` is exactly ``token``."""
    return df.where(~F.col(key).eqNullSafe(F.lit(token)))


def drop_incomplete_rows(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.dropna(how="any", subset=list(required))


def filter_title_type(df: DataFrame, title_type: str = DEFAULT_TITLE_TYPE) -> DataFrame:
    """Keep rows of one title type, matched exactly (``tvMovie`` is not ``movie``)."""
    return df.where(F.col("title_type") == F.lit(title_type))


def filter_year_range(
    df: DataFrame,
    lo: int = DEFAULT_FIRST_YEAR,
    hi: int = DEFAULT_LAST_YEAR,
    column: str = "start_year",
) -> DataFrame:
    """Keep rows whose year parses and lies in ``[lo, hi]``; the column becomes an int.

    A value that is not a year is dropped without error.
    """
    year = parse_year(column)
    return df.withColumn(column, year).where(F.col(column).between(lo, hi))


def last_row_per_key(df: DataFrame, key: str | list[str], order_by: str = "line_pos") -> DataFrame:
    """Keep, per key, the row with the largest ``order_by`` value.

    This is an aggregation, not a window: each task first reduces its own rows
    to one per key, so a key holding a large share of the rows costs one row
    per task in the shuffle rather than all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.col(order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[c].alias(c) for c in rest]).select(
        *df.columns
    )


def title_rows(lines: DataFrame) -> DataFrame:
    """Title rows: scanned title lines without headers, ``\\N`` as null."""
    return null_marker_to_null(drop_header_rows(scan_titles(lines)))


def compact_rows(lines: DataFrame) -> DataFrame:
    """Compact rows: 5-field compact title lines without headers, ``\\N`` as null."""
    return null_marker_to_null(drop_header_rows(scan_titles_compact(lines)))


def credit_rows(lines: DataFrame, exact: bool = False) -> DataFrame:
    """Credit rows (lenient or exact scan), ``\\N`` as null."""
    return null_marker_to_null(scan_credits(lines, exact=exact))


def crew_rows(lines: DataFrame) -> DataFrame:
    """Crew rows: crew lines with at least 2 fields, no headers, ``\\N`` as null."""
    return null_marker_to_null(drop_header_rows(scan_crew(lines)))


def clean_credits(lines: DataFrame) -> DataFrame:
    """Credits with title id, actor id and actor name all present; repeats stay."""
    return drop_incomplete_rows(credit_rows(lines), ["title_id", "actor_id", "actor_name"])


def clean_crew(lines: DataFrame) -> DataFrame:
    """Per title id, its latest crew row that has a director list."""
    rows = drop_incomplete_rows(crew_rows(lines), ["title_id", "directors"])
    return last_row_per_key(rows, "title_id")


def lines_with_type(lines: DataFrame, title_type: str) -> DataFrame:
    """Lines that can hold a title of ``title_type`` in their second field.

    The type stands between the first and third fields, so such a line
    contains the type with a TAB on either side.  This substring test needs
    no split, so it drops most lines of other types before they are
    parsed.  It only removes lines that could not qualify, so results are
    unchanged.
    """
    return lines.where(F.col("line_text").contains(TAB + title_type + TAB))


def typed_titles(rows: DataFrame, title_type: str | None = DEFAULT_TITLE_TYPE) -> DataFrame:
    """Title rows with the five key fields present and an integer start year.

    ``title_type=None`` keeps every type.  Several rows of one title id may
    remain; see :func:`latest_titles`.
    """
    df = drop_incomplete_rows(rows, TITLE_KEY_FIELDS).withColumn("start_year", parse_year("start_year"))
    df = df.where(F.col("start_year").isNotNull())
    if title_type is not None:
        df = filter_title_type(df, title_type)
    return df


def latest_titles(
    lines: DataFrame,
    title_type: str | None = DEFAULT_TITLE_TYPE,
    lo: int | None = None,
    hi: int | None = None,
) -> DataFrame:
    """One row per title id: its latest title row that qualifies.

    Rows are filtered first (key fields present, integer year, optional type
    and year window) and then the latest one is kept.  Columns: ``line_pos``
    and the five key fields, ``start_year`` as an int.
    """
    if title_type is not None:
        lines = lines_with_type(lines, title_type)
    df = typed_titles(title_rows(lines), title_type)
    if lo is not None:
        df = df.where(F.col("start_year") >= lo)
    if hi is not None:
        df = df.where(F.col("start_year") <= hi)
    df = df.select("line_pos", *TITLE_KEY_FIELDS)
    return last_row_per_key(df, "title_id")


def eligible_titles(
    lines: DataFrame,
    title_type: str = DEFAULT_TITLE_TYPE,
    lo: int = DEFAULT_FIRST_YEAR,
    hi: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """Eligible movies: one row per title id with its original title.

    Columns: ``title_id, title_type, original_title, start_year (int), genres``.
    """
    return latest_titles(lines, title_type, lo, hi).select(*TITLE_KEY_FIELDS)


def filter_field_count(lines: DataFrame, sep: str, columns: int, exact: bool = True) -> DataFrame:
    """Keep lines with exactly (or, if not ``exact``, at least) ``columns`` fields.

    Fields are counted as :func:`marquee.functions.split_fields` does, so
    trailing empty fields do not count.
    """
    n = F.size("_fields")
    parsed = with_fields(lines, sep, *lines.columns)
    return parsed.where(n == columns if exact else n >= columns).select(*lines.columns)
