import math
from fractions import Fraction

import numpy as np
import pytest

from sifter.llm.whitening import whiten


def table(spark, vectors):
    """Embeddings with columns of odd names beside them."""
    rows = [(i, v, 1, [0]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, weight int, x array<int>").repartition(3)


def expected(vectors, weigh_copies=False):
    """(rows, n, deviations, covariance) by exact arithmetic."""
    fine = {i: v for i, v in enumerate(vectors) if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    size = max(map(len, fine.values()))
    xs = {i: tuple(math.floor(float(np.float32(c)) * 256) for c in v) + (0,) * (size - len(v)) for i, v in fine.items()}
    fit = list(xs.values()) if weigh_copies else list(set(xs.values()))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    off = [[Fraction(c) - Fraction(s, n) for c, s in zip(x, sums)] for x in fit]
    covariance = np.array([[float(sum(o[i] * o[j] for o in off) / n) for j in range(size)] for i in range(size)])
    return xs, n, {i: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for i, x in xs.items()}, np.array(sums) / n, covariance


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_components_equal_those_of_exact_sums(spark, weigh_copies):
    rng = np.random.default_rng(2)
    vectors = [(rng.normal(size=6) * [3, 2, 1, .5, .1, .1] + 7).astype(np.float32).tolist() for _ in range(80)]
    vectors += [vectors[0]] * 40 + [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [2.0, 1.0]]
    xs, n, deviations, mean, covariance = expected(vectors, weigh_copies)
    values, axes = np.linalg.eigh(covariance)
    got = whiten(table(spark, vectors), weigh_copies=weigh_copies).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in sorted(xs) for c in range(1, 5)]
    signs = {}
    for r in sorted(got, key=lambda r: r.component):
        projected = (np.array(xs[r.vec_id]) - mean) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, 1 if projected * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * projected, abs=1e-9)
        assert (r.n, r.deviation) == (n, deviations[r.vec_id]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_vectors_without_variance_or_entries(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [None, [], []])).collect() == []
    alone = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [(1, 0, None, 0.0, None)] * 6
    line = whiten(table(spark, [[0.0, 5.0], [2.0, 5.0]])).collect()
    assert sorted((r.component, r.whitened is None or abs(r.whitened)) for r in line) == [(1, 1.0), (1, 1.0), (2, True), (2, True)]


def test_entries_too_large_for_a_long(spark):
    got = whiten(table(spark, [[3e38, 1.0], [-3e38, 2.0], [0.0, 3.0]])).collect()
    assert len(got) == 6 and all(r.deviation is None for r in got if r.vec_id < 2)
