"""Embeddings projected on their leading components and scaled to equal variance.

Every entry becomes a whole number, its cell of width 1/64, so that counts, sums and products are exact and a rerun or
another partitioning gives the same components.  The components come from each distinct vector once: tasks add up
sums, and then products of the entries less the nearest whole mean.  Only these sums, of a size that the number of
dimensions fixes, reach the driver, where :mod:`marquee.llm.feast` finds the leading eigenvectors of the covariance.

Defined results: rows without a vector, with a null or non-finite entry, or with an entry beyond ±10 billion are left
out, as are vectors of another length than most have (of lengths equally common, the largest stays); components without
variance are left out, so identical vectors, a single one or an empty table give no components; repeated rows and ids
give a row each; a deviation beyond 64 bits is null; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.feast import leading_eigenpairs
from marquee.llm.storage import stored

CELLS, OFFSET, LARGEST = 64, 1_000_000, 1e10
COMPONENTS = 16
# Vectors multiplied at once, few enough for exact sums.
BLOCK = 4096


@dataclass(frozen=True)
class Whitener:
    """What the distinct vectors say: their number, sums per dimension, and the scaled components."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # dimensions x components, each divided by the root of its variance
    explained: np.ndarray
    identity_error: float


def cells_of(rows: DataFrame, column: str, length: int) -> DataFrame:
    """``vec_id, cells``: the whole numbers of every usable vector of ``length`` entries, as 64-bit integers in bytes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
            usable = (np.abs(entries) <= LARGEST).all(axis=1)  # false for null and NaN
            cells = np.floor(CELLS * entries[usable]).astype("<i8") + OFFSET
            packed = pa.array([row.tobytes() for row in cells], pa.binary())
            yield pa.record_batch([batch.column("vec_id").filter(pa.array(usable)), packed], names=["vec_id", "cells"])

    vectors = rows.select(F.col("vec_id").cast("bigint"), F.col(column).cast("array<double>").alias("vector"))
    return vectors.where(F.size("vector") == length).mapInArrow(cut, "vec_id bigint, cells binary")


def _unpacked(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("cells").to_pylist()), "<i8").reshape(-1, length)


def _added_up(distinct: DataFrame, length: int, middle: np.ndarray | None) -> np.ndarray:
    """Sums over all vectors: of 1 and the cells, or with ``middle`` of all products of the cells less ``middle``."""
    height = 1 if middle is None else length

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, length + (middle is None)), np.int64 if middle is None else float)
        for batch in batches:
            cells = _unpacked(batch, length)
            for a in range(0, len(cells), BLOCK):
                part = cells[a : a + BLOCK]
                if middle is None:
                    total += np.append(part.sum(axis=0), len(part))
                else:
                    centred = (part - middle).astype(float)
                    total += centred.T @ centred
        yield pa.record_batch([pa.array(range(height), pa.int32()), pa.array(total.tolist())], names=["i", "line"])

    def merge(lines: pa.Table) -> pa.Table:
        total = sum(np.array(line) for line in lines.column("line").to_pylist())
        return pa.table({"i": lines.column("i")[:1], "line": pa.array([total.tolist()])})

    kind = f"i int, line array<{'bigint' if middle is None else 'double'}>"
    lines = distinct.mapInArrow(add, kind).groupBy("i").applyInArrow(merge, kind).collect()
    return np.array([r["line"] for r in sorted(lines)]).reshape(-1, length + (middle is None))


def fit_whitener(cells: DataFrame, length: int, components: int = COMPONENTS) -> Whitener | None:
    """The whitener of the distinct vectors in ``cells``; ``None`` if there are none."""
    distinct = stored(cells.select("cells").distinct(), "distinct-vectors")
    totals = _added_up(distinct, length, None)
    if not len(totals) or not totals[0, -1]:
        return None
    sums, n = totals[0, :-1], int(totals[0, -1])
    middle = np.round(sums / n).astype(np.int64)
    rest = (sums - n * middle) / n
    covariance = _added_up(distinct, length, middle) / n - np.outer(rest, rest)
    values, vectors = leading_eigenpairs(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0)
    return Whitener(n, sums, scaled, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of every usable vector.

    ``whitened`` and ``explained`` hold one entry per component, by falling variance.  ``n`` is the number of distinct
    vectors, ``deviation`` the squared distance of the vector's cells from their mean, times ``n`` squared.
    """
    schema = "vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    lengths = rows.groupBy(F.size(F.col(column)).alias("length")).count().where("length > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    cells = cells_of(rows, column, common["length"]) if common else None
    fitted = fit_whitener(cells, common["length"], components) if common else None
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle = np.round(fitted.sums / fitted.n).astype(np.int64)
        rest = fitted.sums - fitted.n * middle
        for batch in batches:
            centred = _unpacked(batch, len(middle)) - middle
            far = fitted.n * centred - rest
            fits = (fitted.n * centred.astype(float) - rest) ** 2
            deviation = pa.array((far * far).sum(axis=1), mask=fits.sum(axis=1) >= 2.0**63)
            whitened = (centred - rest / fitted.n) @ fitted.components
            same = lambda value, kind: pa.array([value] * len(centred), kind)
            columns = [
                batch.column("vec_id"),
                same(fitted.n, pa.int64()),
                deviation,
                pa.array(whitened.tolist(), pa.list_(pa.float64())),
                same(fitted.explained.tolist(), pa.list_(pa.float64())),
                same(fitted.identity_error, pa.float64()),
            ]
            yield pa.record_batch(columns, names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return cells.mapInArrow(project, schema)


def component_rows(whitened: DataFrame) -> DataFrame:
    """One row per vector and component, numbered from 1."""
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    rows = whitened.select("vec_id", "n", "deviation", "identity_error", pairs)
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error"
    )
