"""Column expressions that read one delimited feed line.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no row ever crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the feeds: TAB for the title and crew feeds, comma for credits.
TAB = "\t"
COMMA = ","
# The feeds' missing-value marker: a backslash followed by a capital N.
MISSING = "\\N"
# A header line is one whose first field is exactly this token.
HEADER_TOKEN = "tconst"
# A start year is an optional sign and ASCII digits, making up the whole value.
YEAR_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters with a meaning in a Java regex.
_REGEX_META = ".$|()[{^?*+\\"


def _literal_pattern(sep: str) -> str:
    """A Java regex that matches ``sep`` literally (``split`` takes a regex).

    A single character without regex meaning, such as TAB or comma, is passed
    as it is: Java's ``String.split`` then takes its fast path and compiles no
    pattern for each row.
    """
    if len(sep) == 1 and sep not in _REGEX_META:
        return sep
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a line at every ``sep``; trailing empty fields do not count.

    ``a<TAB>b<TAB><TAB>`` gives ``[a, b]``; inner empty fields stay as ``""``.
    A line that is empty, or holds nothing but separators, has no fields.
    """
    stripped = F.rtrim(_col(line), F.lit(sep))
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, _literal_pattern(sep), -1)
    )


def field_count(line: Column | str, sep: str) -> Column:
    """Number of fields of a line, counted as :func:`split_fields` does."""
    return F.size(split_fields(line, sep))


def missing_to_null(c: Column | str) -> Column:
    """Null when the whole value is the missing-value marker, else the value."""
    return F.nullif(_col(c), F.lit(MISSING))


def is_year(c: Column | str) -> Column:
    """True when the value is written as a whole integer in ASCII digits."""
    return _col(c).rlike(YEAR_PATTERN)


def parse_year(c: Column | str) -> Column:
    """The integer a year field states, or null when it states none.

    ``+1935`` is 1935; `` 1935``, ``1935.0``, ``1930s`` and digits of other
    scripts are not years.  A value too large for an int is null.
    """
    c = _col(c)
    return F.when(is_year(c), c.try_cast("int"))


def id_list(c: Column | str) -> Column:
    """A comma list as an array: empty elements dropped, order and repeats kept."""
    return F.array_remove(F.split(_col(c), _literal_pattern(COMMA), -1), "")


def ids_without_marker(c: Column | str) -> Column:
    """:func:`id_list` without elements that are exactly the missing-value marker."""
    return F.filter(id_list(c), lambda x: x != F.lit(MISSING))


def ids_without_trimmed_marker(c: Column | str) -> Column:
    """:func:`id_list` without elements that are the marker once spaces are trimmed."""
    return F.filter(id_list(c), lambda x: F.trim(x) != F.lit(MISSING))


def first_genre(c: Column | str) -> Column:
    """The text of a genre list up to its first comma (all of it if none)."""
    return F.substring_index(_col(c), ",", 1)
