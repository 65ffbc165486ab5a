"""Loading feeds into typed tables, with a quarantine for unusable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import COMMA, MISSING, id_list, parse_year
from marquee.operators.clean import crew_rows, last_row_per_key, title_rows
from marquee.operators.validate import OK_STATUS, line_status
from marquee.sources.feeds import with_fields

TITLE_TABLE_SCHEMA = (
    "title_id string, title_type string, primary_title string, original_title string, is_adult string, "
    "start_year int, start_year_text string, end_year string, runtime_minutes string, genres array<string>, "
    "line_pos bigint"
)
CREDIT_TABLE_SCHEMA = "line_pos bigint, title_id string, actor_id string, actor_name string, name_cut boolean"
CREW_TABLE_SCHEMA = "title_id string, director_ids array<string>, line_pos bigint"
QUARANTINE_SCHEMA = "line_pos bigint, line_text string, reason string"


def titles_table(lines: DataFrame) -> DataFrame:
    """One typed row per title id, from its latest title line whatever its values."""
    rows = title_rows(lines).where(F.col("title_id").isNotNull())
    latest = last_row_per_key(rows, "title_id")
    return latest.select(
        "title_id",
        "title_type",
        "primary_title",
        "original_title",
        "is_adult",
        parse_year("start_year").alias("start_year"),
        F.col("start_year").alias("start_year_text"),
        "end_year",
        "runtime_minutes",
        id_list("genres").alias("genres"),
        "line_pos",
    )


def titles_quarantine(lines: DataFrame) -> DataFrame:
    """Title lines that are blank, headers, short, or lack a title id."""
    tagged = line_status(lines, "title_basics")
    return tagged.where(F.col("status") != OK_STATUS).select("line_pos", "line_text", F.col("status").alias("reason"))


def credit_status(lines: DataFrame) -> DataFrame:
    """Credit lines with their fields and ``reason``: null if usable, else why not.

    A line is usable with at least 3 comma fields, none of the first three the
    missing marker.  Reasons: ``too_few_fields``, ``missing_value``.
    """
    parsed = with_fields(lines, COMMA, "line_pos", "line_text")
    first3 = [F.get(F.col("_fields"), i) for i in range(3)]
    reason = F.when(F.size("_fields") < 3, F.lit("too_few_fields")).when(
        first3[0].eqNullSafe(F.lit(MISSING)) | first3[1].eqNullSafe(F.lit(MISSING)) | first3[2].eqNullSafe(F.lit(MISSING)),
        F.lit("missing_value"),
    )
    return parsed.select(
        "line_pos",
        "line_text",
        first3[0].alias("title_id"),
        first3[1].alias("actor_id"),
        first3[2].alias("actor_name"),
        (F.size("_fields") > 3).alias("name_cut"),
        reason.alias("reason"),
    )


def credits_table(lines: DataFrame) -> DataFrame:
    """Every usable credit line, typed; repeats stay, and ``name_cut`` flags a name cut at a comma."""
    return credit_status(lines).where(F.col("reason").isNull()).select(
        "line_pos", "title_id", "actor_id", "actor_name", "name_cut"
    )


def credits_quarantine(lines: DataFrame) -> DataFrame:
    """Credit lines that are short or miss one of their three values."""
    return credit_status(lines).where(F.col("reason").isNotNull()).select("line_pos", "line_text", "reason")


def crew_table(lines: DataFrame) -> DataFrame:
    """Per title id, the director ids of its latest usable crew line."""
    rows = crew_rows(lines).where(F.col("title_id").isNotNull() & F.col("directors").isNotNull())
    latest = last_row_per_key(rows, "title_id")
    ids = F.filter(id_list("directors"), lambda x: F.trim(x) != F.lit(MISSING))
    return latest.select("title_id", ids.alias("director_ids"), "line_pos")


def crew_quarantine(lines: DataFrame) -> DataFrame:
    """Crew lines that are blank, headers, short, or miss the title id or the director list."""
    tagged = line_status(lines, "title_crew")
    directors = F.get(F.split(F.col("line_text"), "\t", 3), 1)
    reason = F.when(F.col("status") != OK_STATUS, F.col("status")).when(
        directors == F.lit(MISSING), F.lit("missing_directors")
    )
    return tagged.select("line_pos", "line_text", reason.alias("reason")).where(F.col("reason").isNotNull())
