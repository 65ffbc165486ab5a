"""Line validation: why a feed line cannot be used, and profiles of the feeds.

Rejected lines are kept with a reason rather than lost silently, so a data
team can see what each feed drops and fix it at the source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import HEADER_TOKEN, MISSING
from marquee.sources.feeds import FEEDS, with_fields

# Reasons a line is rejected, in the order they are tested; the first that applies wins.
REASONS = ("blank", "header", "too_few_fields", "too_many_fields", "missing_key")
OK_STATUS = "ok"


def line_status(lines: DataFrame, feed: str) -> DataFrame:
    """Tag every line of a feed with ``status``: its rejection reason, or ``ok``.

    Columns: ``feed, line_pos, line_text, status``.
    """
    layout = FEEDS[feed]
    n = F.size("_fields")
    first = F.get(F.col("_fields"), 0)
    status = F.when(F.col("line_text") == F.lit(""), F.lit("blank"))
    if layout.has_header:
        status = status.when(first.eqNullSafe(F.lit(HEADER_TOKEN)), F.lit("header"))
    status = status.when(n < len(layout.columns), F.lit("too_few_fields"))
    if layout.max_fields is not None:
        status = status.when(n > layout.max_fields, F.lit("too_many_fields"))
    status = status.when(first == F.lit(MISSING), F.lit("missing_key")).otherwise(F.lit(OK_STATUS))
    parsed = with_fields(lines, layout.sep, "line_pos", "line_text")
    return parsed.select(F.lit(feed).alias("feed"), "line_pos", "line_text", status.alias("status"))


def quarantine(lines: DataFrame, feed: str) -> DataFrame:
    """The lines of a feed that fail its layout, with ``reason``."""
    tagged = line_status(lines, feed)
    return tagged.where(F.col("status") != OK_STATUS).withColumnRenamed("status", "reason")


def validation_summary(tagged: DataFrame) -> DataFrame:
    """Per feed and status, the number of lines."""
    return tagged.groupBy("feed", "status").agg(F.count(F.lit(1)).alias("lines"))


def field_count_profile(lines: DataFrame, feed: str) -> DataFrame:
    """Per number of fields, how many lines of the feed have it."""
    n = F.size("_fields").cast("int")
    return with_fields(lines, FEEDS[feed].sep).groupBy(n.alias("n_fields")).agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit(feed).alias("feed"), "n_fields", "lines"
    )


def missing_marker_profile(rows: DataFrame, feed: str, columns: tuple[str, ...]) -> DataFrame:
    """Per field of parsed (not yet null-converted) rows: row count and marker count.

    One global aggregation, combined inside each task, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c) == F.lit(MISSING), F.lit(1))).alias(f"_m{i}") for i, c in enumerate(columns)
    ]
    totals = rows.agg(*aggs)
    per_field = F.explode(
        F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(columns)])
    )
    return totals.select(F.lit(feed).alias("feed"), F.col("_rows").alias("rows"), per_field.alias("_p")).select(
        "feed", "_p.field", "rows", "_p.missing"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
