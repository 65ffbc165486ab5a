"""Joins that stay balanced when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third
of the rows leaves one task with a third of the work.  Here such heavy keys
are found first, and their rows are spread over many tasks by a salt: each
big-side row of a heavy key draws a salt from a hash of a column that differs
between rows, and the small side's row for that key is repeated once per
salt.  Rows of other keys get salt 0 and join as before.  Every row is still
joined exactly once; finding the heavy keys only decides which keys are
spread, and over how many tasks.

What counts as heavy follows from the rows one task handles when they are dealt
evenly over ``spark.sql.shuffle.partitions`` tasks.  A key of half such a share is
heavy, and it gets one salt per half share it holds, so the rows per salt stay
the same however large the feed or the key.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Expected sample hits of a key that holds just enough rows to be heavy.
SAMPLE_HITS = 20


def heavy_keys(keys: DataFrame, total_rows: int, hits: int = SAMPLE_HITS, seed: int = 17) -> DataFrame | None:
    """Keys of ``keys`` (one row per input row) to spread, with ``_salts``, or ``None`` if there are none.

    Judged from a Bernoulli sample sized so that the least heavy key is expected ``hits``
    times.  The sample holds about ``2 * hits`` rows per shuffle partition, so at most about
    four keys per partition come out, whatever the feed's size.  They are fetched once, and both sides of a
    join use the same list, so a rerun of a task cannot see another one.
    """
    spark = keys.sparkSession
    half_share = total_rows / (2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    if half_share < 1:
        return None
    fraction = min(1.0, hits / half_share)
    counted = keys.sample(fraction=fraction, seed=seed).groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("_hits"))
    found = counted.where(F.col("_hits") >= half_share * fraction / 2).collect()
    salted = [(*r[:-1], math.ceil(r["_hits"] / fraction / half_share)) for r in found]
    salted = [r for r in salted if r[-1] > 1]
    if not salted:
        return None
    # From an Arrow table the list becomes part of the plan; from rows it would take Python workers in every join.
    columns = {c: pa.array(values) for c, values in zip([*keys.columns, "_salts"], zip(*salted))}
    kinds = {f.name: f.dataType for f in keys.schema} | {"_salts": "int"}
    return spark.createDataFrame(pa.table(columns)).select(*(F.col(c).cast(kind).alias(c) for c, kind in kinds.items()))


def heavy_line_keys(lines: DataFrame, sep: str, names: tuple[str, ...]) -> DataFrame | None:
    """Heavy keys of a feed: its first ``len(names)`` fields, cut from the raw lines.

    Keys are read by plain prefix cuts, without the full parse, and the
    total is the line table's row count (read from file metadata for Parquet).
    """
    prefix = F.split(F.substring_index("line_text", sep, len(names)), sep, -1)
    return heavy_keys(lines.select(*[F.get(prefix, i).alias(c) for i, c in enumerate(names)]), lines.count())


def heavy_credit_keys(credit_lines: DataFrame, n_keys: int) -> DataFrame | None:
    """Heavy ``title_id`` (``n_keys=1``) or ``(title_id, actor_id)`` (``n_keys=2``) keys of the credit feed."""
    return heavy_line_keys(credit_lines, ",", ("title_id", "actor_id")[:n_keys])


def salted_join(
    big: DataFrame, small: DataFrame, on: list[str], how: str, heavy: DataFrame | None, spread_by: str
) -> DataFrame:
    """``big.join(small, on, how)`` with the rows of heavy keys spread over their ``_salts`` tasks.

    ``how`` is one that keeps or filters ``big``'s rows: ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.  ``spread_by`` names a ``big`` column
    whose values differ between rows of one key (a line position).
    ``heavy`` is the list from :func:`heavy_keys`; without it this is a plain join.
    """
    if heavy is None:
        return big.join(small, on, how)
    flag, salts = F.broadcast(heavy), F.coalesce("_salts", F.lit(1))
    big_salted = big.join(flag, on, "left").withColumn("_salt", F.pmod(F.xxhash64(spread_by), salts).cast("int"))
    small_salted = small.join(flag, on, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return big_salted.drop("_salts").join(small_salted.drop("_salts"), [*on, "_salt"], how).drop("_salt")
