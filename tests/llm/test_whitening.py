"""Whitened embeddings against numpy's own eigenvectors, on rows that include odd ones."""

import math

import numpy as np
import pytest

from marquee.llm import feast, whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string, cells string"


def symmetric(seed, n):
    a = np.random.default_rng(seed).standard_normal((n, n))
    return a + a.T


@pytest.mark.parametrize("n", [1, 2, 7, 40])
def test_inertia_counts_eigenvalues(n):
    a = symmetric(n, n)
    for shift in np.linspace(-4, 4, 9):
        assert feast.count_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()


def test_leading_eigenpairs_with_repeated_eigenvalues():
    basis = np.linalg.qr(symmetric(1, 40))[0]
    for spectrum in (np.arange(40.0), np.repeat([5.0, 1.0], 20), np.repeat([2.0, 0.0], [3, 37])):
        a = (basis * spectrum) @ basis.T
        values, vectors = feast.leading_eigenpairs(a, 16)
        want = np.sort(spectrum[spectrum > 0])[::-1][:16]
        assert np.allclose(values, want, atol=1e-12)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)


def test_whitened_vectors_match_a_plain_version(spark):
    drawn = np.random.default_rng(5).normal(0, 0.3, (60, 5)) * [1, 2, 3, 4, 5]
    good = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(drawn)] + [(100, None), (3, None)]
    good[60], good[61] = (100, good[0][1]), (3, good[4][1])  # a repeated vector, and a repeated id
    odd = [(200, None), (201, []), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [math.nan] * 5), (204, [math.inf] * 5), (205, [1.0, 2.0]), (206, [1e30] * 5)]
    rows = spark.createDataFrame([(*r, "x", "y") for r in good + odd], SCHEMA).repartition(3)
    got = whitening.component_rows(whitening.whiten(rows, components=4)).collect()
    x = np.floor(64 * np.array([v for _, v in good])).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    plain = np.abs((x - sums / n) @ vectors / np.sqrt(values))
    want = sorted(
        (i, k + 1, n, int(((n * x[r] - sums) ** 2).sum()), round(plain[r, k], 6)) for r, (i, _) in enumerate(good) for k in range(4)
    )
    assert sorted((r["vec_id"], r["component"], r["n"], r["deviation"], round(abs(r["whitened"]), 6)) for r in got) == want
    assert max(r["identity_error"] for r in got) < 1e-9
    assert np.allclose([r["explained"] for r in got if r["vec_id"] == 7], values / np.cov(distinct.T, bias=True).trace())


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, "", "")], [(1, [0.5, 0.5], "", ""), (2, [0.5, 0.5], "", "")]):
        assert whitening.component_rows(whitening.whiten(spark.createDataFrame(rows, SCHEMA))).count() == 0
