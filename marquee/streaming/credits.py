"""Streaming jobs over the credit feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.clean import (
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    DEFAULT_TITLE_TYPE,
    clean_credits,
    clean_crew,
    eligible_titles,
)
from marquee.operators.ingest import credit_status
from marquee.operators.relate import RESULT_COLUMNS, directing_pairs
from marquee.session import scratch_path

RESULT_KEY = ["title_id", "actor_id", "actor_name"]


def _start(df: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_directing_pairs(pairs: DataFrame) -> DataFrame:
    """Write the director pairs once to the shared folder, bucketed by ``(title_id, actor_id)``.

    Each micro-batch then joins its new credits against the stored pairs:
    only the credits are shuffled, into the same buckets, and the pairs are
    read in place rather than recomputed or shuffled again.
    """
    spark = pairs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    name = f"marquee_directing_pairs_{uuid.uuid4().hex}"
    path = scratch_path(spark, "directing_pairs")
    pairs.write.bucketBy(buckets, "title_id", "actor_id").option("path", path).saveAsTable(name)
    return spark.table(name)


def self_directed_movies_stream(
    credit_stream: DataFrame,
    titles_lines: DataFrame,
    crew_lines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    title_type: str = DEFAULT_TITLE_TYPE,
    lo: int = DEFAULT_FIRST_YEAR,
    hi: int = DEFAULT_LAST_YEAR,
) -> StreamingQuery:
    """Keep the main answer current while credit lines arrive.

    The title and crew side (one row per eligible movie and director) is
    computed once and stored in the shared folder, bucketed by the join key
    (:func:`stored_directing_pairs`), so each micro-batch joins its new
    credits against stored data instead of re-reading the title and crew
    feeds or shuffling the pairs again.  Matches are de-duplicated on
    ``(title_id, actor_id, actor_name)`` in the query's state, which holds
    only result keys, so a credit line arriving again much later adds
    nothing.  The Parquet sink commits each batch once.
    """
    pairs = stored_directing_pairs(
        directing_pairs(eligible_titles(titles_lines, title_type, lo, hi), clean_crew(crew_lines))
    )
    credits = clean_credits(credit_stream).select("title_id", "actor_id", "actor_name")
    matched = credits.join(pairs, ["title_id", "actor_id"]).select(*RESULT_COLUMNS)
    return _start(matched.dropDuplicates(RESULT_KEY), sink_path, checkpoint_path, available_now, "self_directed_movies")


def credit_quarantine_stream(
    credit_stream: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Split streamed credit lines into clean credits and a quarantine with reasons.

    Two queries read the same source, each with its own checkpoint and file
    sink, so every line lands exactly once in exactly one of the two tables.
    """
    tagged = credit_status(credit_stream)
    clean = tagged.where(F.col("reason").isNull()).select("line_pos", "title_id", "actor_id", "actor_name")
    rejected = tagged.where(F.col("reason").isNotNull()).select("line_pos", "line_text", "reason")
    q1 = _start(clean, clean_path, f"{checkpoint_path}/clean", available_now, "credit_clean")
    q2 = _start(rejected, quarantine_path, f"{checkpoint_path}/quarantine", available_now, "credit_quarantine")
    return q1, q2
