"""Session settings the jobs are tuned for."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins and partition counts from real sizes at
# run time: it turns a join into a broadcast only when the measured side is
# small, coalesces small shuffle partitions, and splits skewed join
# partitions (one title may hold a large share of all credits).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "marquee", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied; ``conf`` overrides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage output write below it.  On a cluster it
    must be set, since a folder local to one machine is not seen by the
    others.  Only a local session (as in tests) with no setting gets a fresh
    folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"marquee-{uuid.uuid4().hex}")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below :func:`shared_folder` for one run's output."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below :func:`shared_folder` and read back.

    Jobs that go on in many steps store each one, so a lost executor costs only its running tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
