"""Tables kept in hash buckets, so that a small change rewrites only the buckets it touches.

Every row lies in the bucket that a hash of its key decides.  A version of the table is a manifest: a small table that
lists the folders holding each bucket's rows.  A change writes new folders for its own buckets and publishes a manifest
that names these and, for all other buckets, the folders of the version before.  Readers see one version or
the next, never a mixture, and a numbered change is applied at most once (see :mod:`marquee.sources.versioned`).
Folders that no manifest of interest names any more are left to a retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.sink import _hadoop_path
from marquee.sources.versioned import current_version, publish, read_current

MANIFEST_SCHEMA = "bucket int, folder string"
# Tasks that write one bucket, so that a bucket with a very large key is not left to a single one.
WRITERS = 4


@dataclass(frozen=True)
class BucketedTable:
    """A table of ``schema`` at ``path``, bucketed by ``key``; ``buckets`` must stay as it was at the first write."""

    spark: SparkSession
    path: str
    schema: str
    key: str = "title_id"
    buckets: int = 64

    @property
    def version(self) -> int:
        """Number of the last change, 0 before the first."""
        return current_version(self.spark, f"{self.path}/manifest") or 0

    def folders(self) -> set[tuple[int, str]]:
        """Bucket and folder of everything in the current version."""
        return {tuple(row) for row in read_current(self.spark, f"{self.path}/manifest", MANIFEST_SCHEMA).collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> set[int]:
        """The buckets of the keys in ``rows``."""
        return {row[0] for row in rows.select(self._bucket()).distinct().collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some ``buckets`` without opening the others."""
        chosen = None if buckets is None else set(buckets)
        return self._rows({(b, folder) for b, folder in self.folders() if chosen is None or b in chosen})

    def replace(self, rows: DataFrame, buckets: set[int], version: int) -> None:
        """Publish ``rows`` as the whole content of ``buckets``, whose keys alone they may have."""
        kept = {entry for entry in self.folders() if entry[0] not in buckets}
        self._publish(kept | self._write(rows), version)

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Publish ``rows`` in addition to those there are; returns them as read from the new files."""
        added = self._write(rows)
        self._publish(self.folders() | added, version)
        return self._rows(added)

    def _rows(self, entries: set[tuple[int, str]]) -> DataFrame:
        paths = [f"{folder}/_bucket={b}" for b, folder in sorted(entries)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame) -> set[tuple[int, str]]:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        writer = F.pmod(F.xxhash64(*rows.columns), F.lit(WRITERS))
        placed = rows.withColumn("_bucket", self._bucket()).repartition(F.col("_bucket"), writer)
        placed.write.partitionBy("_bucket").parquet(folder)
        fs, path = _hadoop_path(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
        return {(int(name.removeprefix("_bucket=")), folder) for name in names if name.startswith("_bucket=")}

    def _publish(self, entries: set[tuple[int, str]], version: int) -> None:
        publish(self.spark.createDataFrame(sorted(entries), MANIFEST_SCHEMA).coalesce(1), f"{self.path}/manifest", version)
