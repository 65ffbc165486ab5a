"""Runs in texts: stretches of words that repeat with a fixed period.

A run is a stretch of at least two periods and :data:`LEAST_WORDS` words that no neighbouring word
extends.  Every factor of 1, 2, 4, ... words gets a name that equal factors of the same text share (a dictionary
of basic factors).  Where a factor of m words occurs again m to 2m words later, the distance is proposed as a period.
The next occurrence at least m words on and the next at least 1.5 m on are enough: if both missed a run's period,
the overlapping occurrences would give its stretch a smaller one.  Proposals that follow each other at one
distance form an arithmetic progression and are extended once, by comparing names; the same stretch found
with several periods keeps the smallest.  Factors that occur once have no longer factor that occurs twice,
so ordinary prose is done after a few lengths.

Defined results: a null text has no words and no runs; words are case-sensitive and split at blanks only; rows
with equal ids, or without one, each give a row; an empty table gives an empty result; other columns are ignored.
Texts are read whole: memory grows with the longest text, by about four bytes per word and factor length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.dart_minhash import chunks

LEAST_WORDS = 12
RUNS_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def factor_names(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ...: the length, every place's name, and the places that share theirs, by name and place.

    A factor that occurs once is named by a negative number of its own.
    """
    n, size = len(symbols), 1
    places, keys = np.arange(n), symbols.astype(np.int64)
    while len(places):
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        shared = ~(fresh & np.concatenate([fresh[1:], [True]]))
        names = -1 - np.arange(n, dtype=np.int32)
        places, numbers = places[shared], np.cumsum(fresh)[shared]
        names[places] = numbers
        yield size, names, places
        places = np.sort(places[places < n - size])
        places = places[names[places + size] >= 0]
        keys = names[places].astype(np.int64) * (n + 1) + names[places + size]
        size *= 2


def proposed_periods(size: int, names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and the distances, from ``size`` to twice that, at which their factor occurs again."""
    stride = 2 * len(names) + 2
    keys = names[places].astype(np.int64) * stride + places
    found = []
    for least in {size, -(-3 * size // 2)}:
        at = np.searchsorted(keys, keys + least)
        distance = keys[np.minimum(at, len(keys) - 1)] - keys
        near = (at < len(keys)) & (distance < 2 * size)
        found.append((places[near], distance[near]))
    place, period = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # One proposal stands for a progression of neighbouring places at the same distance.
    follows = (np.diff(place, prepend=-2) <= 1) & (np.diff(period, prepend=-1) == 0)
    return place[~follows], period[~follows]


def matched_words(levels: list[np.ndarray], low: np.ndarray, high: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``low`` and ``high`` on (or before them) are equal in turn."""
    n, length = len(levels[0]), np.zeros(len(low), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        size, more = 1 << k, True
        while more:
            x, y = (low + length, high + length) if forward else (low - length - size, high - length - size)
            same = (x >= 0) & (y < n)
            same[same] = levels[k][x[same]] == levels[k][y[same]]
            length += same * size
            more = k == len(levels) - 1 and same.any()
    return length


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, length, period`` of every run in a sequence of numbers, ordered by start and length."""
    levels, proposals = [], [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for size, names, places in factor_names(symbols):
        levels.append(names)
        if len(places):
            proposals.append(proposed_periods(size, names, places))
    place, period = (np.concatenate(part) for part in zip(*proposals))
    if not len(place):
        return place, place, period
    start = place - matched_words(levels, place, place + period, forward=False)
    length = place + period + matched_words(levels, place, place + period, forward=True) - start
    long = length >= np.maximum(LEAST_WORDS, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    return start[first], length[first], period[first]


def _runs_of_texts(texts: list[bytes]) -> Iterator[tuple[int, list[dict], str]]:
    """Per text its number of words, its runs, and its words without the repeats."""
    words = [text.split() for text in texts]  # bytes split at ASCII blanks only
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    codes: dict[bytes, int] = {}
    code = np.fromiter((codes.setdefault(w, len(codes)) for w in chain.from_iterable(words)), np.int64, int(sizes.sum()))
    # A word counts as another one in every text, so that no factor recurs across texts.
    start, length, period = find_runs(np.repeat(np.arange(len(texts)), sizes) * (len(codes) + 1) + code)
    edges = np.zeros(len(code) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    repeated = np.cumsum(edges[:-1]) > 0
    owner = np.searchsorted(ends, start, "right")
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, mine in enumerate(words):
        a, z, base = bounds[i], bounds[i + 1], int(ends[i] - sizes[i])
        if a < z:
            mine = [mine[k] for k in np.flatnonzero(~repeated[base : base + len(mine)])]
        runs = sorted(zip((start[a:z] - base).tolist(), period[a:z].tolist(), length[a:z].tolist()))
        yield int(sizes[i]), [{"start": s, "length": n, "period": p} for s, p, n in runs], b" ".join(mine).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every document.

    ``runs`` are ordered by start and period and count words from 0.  ``collapsed`` is the text's words, joined by
    single spaces, without those that a run holds after its first period.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            for a, z in chunks(texts):
                n_words, runs, collapsed = zip(*_runs_of_texts(texts[a:z]))
                columns = [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())]
                yield pa.record_batch(
                    [batch.slice(a, z - a).column("doc_id"), *columns], names=["doc_id", "n_words", "runs", "collapsed"]
                )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(find, RUNS_SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """One line per document of :func:`periodic_runs`: its longest run, and digests of all runs and of what is left."""
    rank = lambda r: F.struct(-r["length"], r["start"], r["period"])
    top = F.array_min(F.transform("runs", lambda r: F.struct(rank(r).alias("rank"), r.alias("run"))))["run"]
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = found.withColumn("top", top)
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.floor(1000 * F.col("top.length") / F.col("top.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
