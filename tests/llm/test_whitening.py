import math
import random
from fractions import Fraction

import numpy as np
import pytest

from banklens.llm.whitening import cross_products, whiten


@pytest.mark.parametrize("high", [1, 3000, 2 ** 40])
def test_cross_products_are_exact(high):
    x = np.random.default_rng(3).integers(-high, high, (1003, 5))
    sums, products = cross_products(x)
    rows = [[int(v) for v in r] for r in x]
    assert list(sums) == [sum(r[i] for r in rows) for i in range(5)]
    assert products.tolist() == [[sum(r[i] * r[j] for r in rows) for j in range(5)] for i in range(5)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<float>, whitened double")


def test_equals_plain_computation(spark):
    pick = random.Random(2)
    rows = [(i, [pick.gauss(0, s) for s in (3, 1, 1e-1, 2, 0.5, 1, 1, 1, 2, 3)]) for i in range(400)]
    rows += [rows[5], (6, rows[7][1]), (None, rows[8][1]), (900, [0.0] * 10)]
    odd = [(1, None), (2, []), (3, [1.0]), (4, [None] + [1.0] * 9), (5, [math.nan] * 10), (6, [math.inf] + [0.0] * 9), (7, [3e38] * 10)]
    got = whiten(table(spark, rows + odd)).collect()
    n = len(rows)
    x = [[math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for _, v in rows]
    sums = [sum(col) for col in zip(*x)]
    deviation = sorted(sum((n * c - s) ** 2 for c, s in zip(r, sums)) for r in x for _ in range(8))
    assert len(got) == 8 * n and {r.n for r in got} == {n} and sorted(int(r.deviation) for r in got) == deviation
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(r, sums)] for r in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(1, 9):
        mine = {r.vec_id: r.whitened for r in got if r.component == k and r.vec_id not in (5, 6)}
        plain = dict(zip([i for i, _ in rows], centred @ axes[:, -k] / math.sqrt(values[-k])))
        sign = np.sign(mine[0] * plain[0])
        assert all(abs(sign * v - plain[i]) < 1e-7 for i, v in mine.items())
        assert {round(r.explained, 12) for r in got if r.component == k} == {round(values[-k] / values.sum(), 12)}
    assert {r.identity_error < 1e-9 for r in got} == {True}


def test_without_variance(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, [1.0, 2.0])])).collect() == []
    line = whiten(table(spark, [(i, [float(i), 2.0 * i, 7.0]) for i in range(9)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 9
