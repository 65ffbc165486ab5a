"""Text report sink: headerless UTF-8 part files, published all at once.

Spark's file commit leaves a half-written folder behind when a run is
stopped, and that folder would block the next run.  Here the lines are
written to a hidden staging folder beside the target and the finished folder
(holding Spark's ``_SUCCESS`` marker) is renamed onto the target in one
filesystem rename.  Readers therefore see no target folder or a complete
one.  File system access goes through Hadoop's ``FileSystem`` so the same
code works on HDFS, object stores and local disks (on stores without atomic
rename the publish step is a copy and not atomic).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
log = logging.getLogger(__name__)


class OutputExistsError(FileExistsError):
    """The output folder of a report already exists and is left untouched."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding the success marker."""
    fs, p = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)))


def write_report(lines: DataFrame, path: str, resume: bool = False) -> str:
    """Write the single string column of ``lines`` as text files into the new folder ``path``.

    Lines are written as they are: no header, quoting or escaping, one line
    per row, UTF-8.  An existing ``path`` is refused with
    :class:`OutputExistsError` and left as it was.  With ``resume``, a
    ``path`` without the success marker (left by a run stopped by other
    means) is moved aside to ``<path>.incomplete-<id>`` instead, and a
    complete one is still refused.  Returns ``path``.
    """
    if len(lines.columns) != 1:
        raise ValueError(f"a report has one text column, got {lines.columns}")
    spark = lines.sparkSession
    fs, target = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    run_id = uuid.uuid4().hex
    if fs.exists(target):
        if not resume or is_complete(spark, path):
            raise OutputExistsError(f"output folder exists: {path}")
        aside = Path(target.getParent(), f"{target.getName()}.incomplete-{run_id}")
        if not fs.rename(target, aside):
            raise OSError(f"could not move aside the incomplete folder {path}")
        log.warning("moved incomplete output %s aside to %s", path, aside.toString())
    staging = Path(target.getParent(), f".{target.getName()}.staging-{run_id}")
    lines.write.mode("errorifexists").option("lineSep", "\n").text(staging.toString())
    if fs.exists(target):
        raise OutputExistsError(f"output folder appeared while writing: {path}")
    if not fs.rename(staging, target):
        raise OSError(f"could not publish {staging.toString()} as {path}")
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back, one row per line, in column ``value``."""
    return spark.read.option("lineSep", "\n").text(path)
