"""Rendering results as unquoted report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import TAB

# Layout A: an empty key, a TAB, then these fields joined by commas.
LAYOUT_A_FIELDS = ("title_type", "original_title", "start_year", "genres", "actor_name")
# Layout B: the title id, a TAB, then these fields joined by commas.
LAYOUT_B_FIELDS = ("title", "directors", "actor_id", "genre", "year")


def _joined(fields: tuple[str, ...]) -> Column:
    # concat_ws skips nulls, which would shift fields; render a null as empty text instead.
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])


def format_report_lines(df: DataFrame, layout: str) -> DataFrame:
    """Render rows as text lines in column ``value``; nothing is quoted or escaped.

    Layout ``"A"``: ``<TAB>title_type,original_title,start_year,genres,actor_name``.
    Layout ``"B"``: ``title_id<TAB>title,directors,actor_id,genre,year``.
    """
    if layout == "A":
        line = F.concat(F.lit(TAB), _joined(LAYOUT_A_FIELDS))
    elif layout == "B":
        line = F.concat(F.coalesce(F.col("title_id"), F.lit("")), F.lit(TAB), _joined(LAYOUT_B_FIELDS))
    else:
        raise ValueError(f"unknown report layout {layout!r}")
    return df.select(line.alias("value"))
