"""Streaming upsert of the title feed into a stored latest-row table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.clean import last_row_per_key, title_rows
from marquee.sources.bucketed import BucketedTable
from marquee.sources.feeds import TITLE_COLUMNS
from marquee.sources.versioned import VersionExistsError

LATEST_TITLES_SCHEMA = "line_pos bigint, " + ", ".join(f"{c} string" for c in TITLE_COLUMNS)


def latest_titles_table(spark: SparkSession, path: str) -> BucketedTable:
    """The stored table with the latest title row per title id."""
    return BucketedTable(spark, path, LATEST_TITLES_SCHEMA)


def upsert_latest(batch: DataFrame, table_path: str, version: int) -> bool:
    """Merge title rows into the stored table, keeping the largest ``line_pos`` per title id.

    Only the buckets of the batch's titles are read and rewritten.  If ``version`` already exists the batch was
    applied before and nothing is written.  Returns whether a version was written.
    """
    table = latest_titles_table(batch.sparkSession, table_path)
    if table.version >= version:
        return False
    touched = table.touched_by(batch)
    stored = table.read(touched)
    merged = last_row_per_key(stored.unionByName(batch.select(*stored.columns)), "title_id")
    try:
        table.replace(merged, touched, version)
    except VersionExistsError:
        return False
    return True


def latest_titles_stream(
    title_stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain one row per title id, upserted with its latest title line as lines arrive.

    Each micro-batch is reduced to one row per title id and merged into the
    stored table as version ``batch_id + 1``; an older line never replaces a
    newer one, and a batch replayed after a restart is recognised by its
    version and skipped.
    """
    rows = title_rows(title_stream).where(F.col("title_id").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(last_row_per_key(batch, "title_id"), table_path, batch_id + 1)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path).queryName(
        "latest_titles"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
