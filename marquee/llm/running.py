"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one bucket, the most that one window of a running total holds on average.
BUCKET_ROWS = 20_000


def running_total(rows: DataFrame, group: str, key: str, value: Column, total_rows: int, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the group's rows before each row.

    Rows are dealt into buckets by a hash of ``key`` (unique within the group)
    and ordered by bucket and key, so the order is pseudorandom but fixed.  Bucket
    sums are added up first, then each bucket alone; a group holding most of the
    table is spread over many tasks.  ``group`` must not be null.
    """
    buckets = max(1, -(-total_rows // BUCKET_ROWS))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets))).withColumn("_value", value)
    sums = dealt.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    # Compressed files look small enough to broadcast long before their rows are.
    placed = dealt.join(bases.hint("merge"), [group, "_bucket"])
    before = F.coalesce(F.sum("_value").over(inside), F.lit(0)) + F.col("_base")
    return placed.withColumn(name, before).drop("_bucket", "_value", "_base")
