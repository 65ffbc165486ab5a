"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.session import scratch_path

# Settings of one step: its shuffle files leave the disks when it ends, not when the session happens to collect its
# garbage, and whole texts reach Python in batches of a few megabytes, which executor and worker both hold.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """:data:`STEP_CONF` for the actions inside; the session's own settings come back after them."""
    before = {key: spark.conf.get(key, None) for key in STEP_CONF}
    try:
        for key, value in STEP_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Later steps start from files every executor reaches, so a lost executor
    costs only its own running tasks, and nothing upstream is computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    with step_settings(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
