"""Streaming sources of feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.feeds import LINE_SCHEMA


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line-table Parquet files that arrive in ``folder``, with a fixed schema.

    ``max_files_per_trigger`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
