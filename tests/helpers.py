"""Building small line tables inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, text_lines: list[str], start: int = 0) -> DataFrame:
    """A line table for the given lines, ``line_pos`` being each line's byte offset."""
    rows, pos = [], start
    for line in text_lines:
        rows.append((pos, line))
        pos += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "line_pos bigint, line_text string")


def tsv(*rows: str) -> list[str]:
    """Lines written with ``|`` for TAB, as in the fixture tables below."""
    return [r.replace("|", "\t") for r in rows]
