"""Tables that are replaced atomically: every write publishes a new version folder.

A table at ``path`` holds version folders ``path/v00000001``, ``v00000002``, ...
Each version is first written to a hidden staging folder inside ``path`` and
then renamed to its version name in one filesystem rename, so a reader, who
takes the highest version, sees the old table or the new one and never a
partial write.  Where a rename is a copy, a stopped publish can leave part of a
folder; a version counts only with the success marker, and publishing it again
moves the rest aside.  Writing a version number that already exists is refused,
which lets a caller apply numbered batches at most once.  Old versions are
kept; removing them is left to a retention job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.sink import _hadoop_path, is_complete

_VERSION = re.compile(r"^v(\d{8})$")


class VersionExistsError(FileExistsError):
    """The version being published is already there."""


def list_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory() and is_complete(spark, status.getPath().toString()):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, path: str) -> int | None:
    versions = list_versions(spark, path)
    return versions[-1] if versions else None


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:08d}"


def read_current(spark: SparkSession, path: str, schema: str | None = None, part: str | None = None) -> DataFrame:
    """The table's newest version; an empty table of ``schema`` if none exists yet.

    ``part`` names one of several tables published together.
    """
    version = current_version(spark, path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no version of table {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(path, version) + (f"/{part}" if part else ""))


def publish(df: DataFrame, path: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the table at ``path``; returns the version number.

    Without ``version`` the next number after the newest is used.
    """
    return _publish(df.sparkSession, path, version, lambda staging: df.write.mode("errorifexists").parquet(staging))


def publish_together(tables: dict[str, DataFrame], path: str, version: int | None = None) -> int:
    """Publish several tables as one version, so that readers see all of it or none.

    Each is a folder of the version, read with ``part``.  The version's success marker is
    written after all of them.
    """
    spark = next(iter(tables.values())).sparkSession

    def write(staging: str) -> None:
        for name, table in tables.items():
            table.write.mode("errorifexists").parquet(f"{staging}/{name}")
        fs, marker = _hadoop_path(spark, f"{staging}/_SUCCESS")
        fs.create(marker).close()

    return _publish(spark, path, version, write)


def _publish(spark: SparkSession, path: str, version: int | None, write: Callable[[str], None]) -> int:
    fs, p = _hadoop_path(spark, path)
    if version is None:
        version = (current_version(spark, path) or 0) + 1
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    target = Path(version_path(path, version))
    if fs.exists(target):
        if is_complete(spark, target.toString()):
            raise VersionExistsError(f"version {version} of {path} exists")
        if not fs.rename(target, Path(p, f".incomplete-{uuid.uuid4().hex}")):
            raise OSError(f"could not move aside the incomplete version {version} of {path}")
    fs.mkdirs(p)
    staging = Path(p, f".staging-{uuid.uuid4().hex}")
    write(staging.toString())
    if fs.exists(target) or not fs.rename(staging, target):
        raise VersionExistsError(f"could not publish version {version} of {path}")
    return version
