"""Secret scan: fixed patterns, and a character network that judges every other candidate.

The patterns find assignments to names like ``password``, access keys and long hex
strings.  Every other run of eight or more key characters is a candidate, ordinary words included: a small
convolutional network reads all its characters with their surroundings, in overlapping
windows, and adds it as a finding if the highest calibrated probability reaches a threshold.

The network is trained here, in numpy, on texts whose secrets are labelled: reviewed ones, or
the made-up ones of :mod:`marquee.llm.secret_examples`.  The patterns play no part in its training.
Its threshold is the highest that still recalls :data:`MIN_RECALL` of the secrets held
out from training, so it is tuned to miss little.

Defined results: a null text is empty; a very long text is read whole, in time proportional to its
length; an empty table gives an empty result; rows are judged alone, so repeated rows get equal findings;
with labelled texts that lack either secrets or other candidates, no network is trained and
only the patterns count; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.secret_examples import labelled_texts

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())])
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{8,}={0,2}")

# What the network sees at once: so many characters before a place in the finding, and from there on.
BEFORE, WITHIN = 16, 32
# Distance of the windows over a finding, and how far they go beyond its end.
STEP, AFTER = 24, 12
LEAST_SEEN = 16
# The most labelled texts to train on; a hash of the text decides which.
MAX_TRAINING_TEXTS = 6_000
# Windows judged at a time.
BLOCK = 250
MIN_RECALL = 0.99


def pattern_findings(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of the fixed patterns, by start and kind; offsets in code points."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], f[2]))


def find_candidates(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of every run of key characters but rules and fillers, which repeat one or two of them."""
    return [m.span() for m in CANDIDATE.finditer(text) if len(set(m[0])) > 2]


def windows(text: str, candidates: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Where the network looks at each candidate: the candidate's number and the place, per window."""
    if not candidates:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = np.array(candidates).T
    last = np.minimum(end + AFTER, len(text)) - WITHIN
    n = np.maximum(0, -(-(last - start) // STEP)) + 1
    number = np.repeat(np.arange(len(n)), n)
    return number, start[number] + STEP * (np.arange(len(number)) - np.repeat(np.cumsum(n) - n, n))


class Reader:
    """A text as the network sees it: character codes, apart for those within and around the candidate."""

    CODES = 96

    def __init__(self, text: str):
        raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where((raw >= 32) & (raw < 127), raw - 32, self.CODES - 1).astype(np.int16)
        self.codes = np.concatenate([np.zeros(BEFORE, np.int16), codes, np.zeros(WITHIN + STEP, np.int16)])

    def seen(self, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One row of codes per window at ``at``, for the candidates from ``start`` to ``end``."""
        place = at[:, None] + np.arange(-BEFORE, WITHIN)
        inside = (place >= start[:, None]) & (place < end[:, None])
        return self.codes[place + BEFORE] + np.int16(self.CODES) * inside


def training_windows(texts: list[tuple[str, list[tuple[int, int]]]]) -> tuple[np.ndarray, np.ndarray]:
    """What the network reads of every candidate in labelled texts, and whether a secret is in it.

    Windows that show less than :data:`LEAST_SEEN` characters of a secret are left out.
    """
    seen, labels = [np.zeros((0, BEFORE + WITHIN), np.int16)], []
    for text, secrets in texts:
        candidates = find_candidates(text)
        number, at = windows(text, candidates)
        if not len(number):
            continue
        start, end = np.array(candidates)[number].T
        known = []
        for place, low, high in zip(at, np.maximum(start, at - BEFORE), np.minimum(end, at + WITHIN)):
            parts = [(min(z, high) - max(a, low), z - a) for a, z in secrets if a < high and low < z]
            known.append(any(part >= min(whole, LEAST_SEEN) for part, whole in parts) or (None if parts else False))
        use = np.array([k is not None for k in known])
        seen.append(Reader(text).seen(at[use], start[use], end[use]))
        labels += [k for k in known if k is not None]
    return np.concatenate(seen), np.array(labels, bool)


class CharacterNetwork:
    """One convolution over character classes and letters, the strongest response per filter, one output."""

    WIDTH, FILTERS, CODES = 4, 24, 2 * Reader.CODES

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.15, (self.WIDTH, self.CODES, self.FILTERS))
        self.bias, self.out, self.out_bias = np.zeros(self.FILTERS), rng.normal(0, 0.2, self.FILTERS), 0.0
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = codes.shape[1] - self.WIDTH + 1
        sums = self.bias + sum(self.filters[k][codes[:, k : k + n]] for k in range(self.WIDTH))
        best = sums.argmax(1)
        top = np.take_along_axis(sums, best[:, None], 1)[:, 0]
        return top, best, np.maximum(top, 0) @ self.out + self.out_bias

    def probability(self, seen: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        n, filters = seen.shape[1] - self.WIDTH + 1, self.filters.astype(np.float32)
        seen = seen.astype(np.intp)
        sums = np.take(filters[0], seen[:, :n], axis=0, mode="clip")
        for k in range(1, self.WIDTH):
            sums += np.take(filters[k], seen[:, k : k + n], axis=0, mode="clip")
        top = np.maximum(sums.max(1) + self.bias, 0)
        return _sigmoid((top @ self.out + self.out_bias) * self.scale + self.shift)

    def train(self, codes: np.ndarray, secret: np.ndarray, epochs: int = 12, rate: float = 0.3) -> CharacterNetwork:
        """Fit on three quarters of the windows, calibrate and set the threshold on the rest."""
        labels = np.asarray(secret, float)
        order = np.random.default_rng(11).permutation(len(labels))
        held, used = np.array_split(order, [max(1, len(order) // 4)])
        weight = np.where(labels > 0, 0.5 / max(labels[used].mean(), 1e-3), 0.5 / max(1 - labels[used].mean(), 1e-3))
        for epoch in range(epochs):
            for batch in np.array_split(np.random.default_rng(epoch).permutation(used), max(1, len(used) // 64)):
                self._step(codes[batch], labels[batch], weight[batch], rate / (1 + epoch / 4))
        logits = np.concatenate([self._responses(codes[i])[2] for i in np.array_split(held, len(held) // 2000 + 1)])
        self._calibrate(logits, labels[held])
        true = np.sort(_sigmoid(logits * self.scale + self.shift)[labels[held] > 0])
        if len(true):
            self.threshold = float(true[int((1 - MIN_RECALL) * len(true))])
        return self

    def _step(self, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray, rate: float) -> None:
        top, best, logits = self._responses(codes)
        error = weight * (_sigmoid(logits) - labels) / len(labels)
        back = error[:, None] * self.out * (top > 0)
        for k in range(self.WIDTH):
            at = np.take_along_axis(codes, best + k, 1)
            np.subtract.at(self.filters[k], (at, np.arange(self.FILTERS)[None, :]), rate * back)
        self.bias -= rate * back.sum(0)
        self.out -= rate * (np.maximum(top, 0).T @ error)
        self.out_bias -= rate * error.sum()

    def _calibrate(self, logits: np.ndarray, labels: np.ndarray) -> None:
        """Logistic fit of the held-out labels on the network's output."""
        for _ in range(300):
            error = _sigmoid(logits * self.scale + self.shift) - labels
            self.scale = max(0.05, self.scale - 0.1 * float((error * logits).mean()))
            self.shift -= 0.1 * float(error.mean())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(texts: list[tuple[str, list[tuple[int, int]]]]) -> CharacterNetwork | None:
    """A network fitted to labelled ``texts``, or ``None`` if they lack secrets or other candidates."""
    seen, secret = training_windows(texts)
    if min(secret.sum(), (~secret).sum()) < 8:
        return None
    return CharacterNetwork().train(seen, secret)


def added_findings(text: str, patterns: list[tuple[int, int, int]], network: CharacterNetwork) -> list[tuple[int, int, int]]:
    """The candidates of ``text`` apart from ``patterns`` that the network takes for secrets."""
    candidates = find_candidates(text)
    if patterns and candidates:
        covered = np.zeros(len(text) + 1, np.int64)
        for start, end, _ in patterns:
            covered[start + 1 : end + 1] = 1
        covered = np.cumsum(covered)
        candidates = [(a, z) for a, z in candidates if covered[a] == covered[z]]
    number, at = windows(text, candidates)
    if not len(number):
        return []
    reader, (start, end), secret = Reader(text), np.array(candidates).T, np.zeros(len(candidates), bool)
    for i in range(0, len(number), BLOCK):
        some = number[i : i + BLOCK]
        chances = network.probability(reader.seen(at[i : i + BLOCK], start[some], end[some]))
        secret[some[chances >= network.threshold]] = True
    return [(int(start[i]), int(end[i]), 3) for i in np.flatnonzero(secret)]


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every document's findings: ``doc_id, findings array<struct<start, end, kind>>``, by start and kind.

    ``kind`` indexes :data:`KINDS`; offsets count code points.  ``labelled`` are reviewed texts to train
    on, with ``text`` and ``secrets array<struct<start, end>>``; by default made-up ones are used.
    """
    if labelled is None:
        texts = labelled_texts(MAX_TRAINING_TEXTS)
    else:
        drawn = labelled.where("text is not null").orderBy(F.xxhash64("text"), "text").limit(MAX_TRAINING_TEXTS)
        texts = [(r["text"], [tuple(s) for s in r["secrets"] or []]) for r in drawn.select("text", "secrets").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(train_network(texts))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = pattern_findings(text or "")
                if network and text:
                    found = sorted(found + added_findings(text, found, network), key=lambda f: (f[0], f[2]))
                rows.append([{"start": a, "end": z, "kind": k} for a, z, k in found])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "findings": pa.array(rows, pa.list_(_SPAN))})

    texts_only = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts_only.mapInArrow(scan, "doc_id bigint, findings array<struct<start:bigint,end:bigint,kind:int>>")
