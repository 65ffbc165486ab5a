"""Periodic runs against a search that tries every period."""

import random

import numpy as np

from marquee.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tests.llm.test_text_operators import ODD


def plain_runs(words):
    """``start, length, period`` of every run, by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating(draw):
    words = [draw.choice("abcde"[: draw.randrange(1, 6)]) for _ in range(draw.randrange(90))]
    if words:
        a = draw.randrange(len(words))
        period = draw.randrange(1, len(words) - a + 1)
        words = [w if i < a else words[a + (i - a) % period] for i, w in enumerate(words)]
        if draw.random() < 0.3:
            words[draw.randrange(len(words))] = "z"
    return words


def test_runs_match_a_plain_search():
    draw = random.Random(4)
    for _ in range(1500):
        words = repeating(draw)
        got = find_runs(np.array([ord(w) for w in words], np.int64))
        assert sorted(zip(*(part.tolist() for part in got))) == plain_runs(words), words


def test_documents_keep_their_runs_apart(spark, documents):
    draw = random.Random(9)
    # Neighbouring texts of the same word would form one long run if they were not kept apart.
    texts = [*ODD, "a " * 8, "a\t" * 8, "a " * 13, " ".join(["x", *"abc" * 9]), *(" \n".join(repeating(draw)) for _ in range(60))]
    got = {r["doc_id"]: r for r in periodic_runs(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert got[i]["n_words"] == len(words)
        assert sorted(map(tuple, got[i]["runs"])) == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_digest_names_the_longest_run(spark, documents):
    rows = run_digests(periodic_runs(documents([None, "a " * 12 + "b c " * 6, "a " * 13 + "b " * 14]))).collect()
    got = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in rows}
    assert got == {0: (0, None, None, None, None), 1: (2, 0, 12, 1, 12000), 2: (2, 13, 14, 1, 14000)}
    assert periodic_runs(documents([])).count() == 0
