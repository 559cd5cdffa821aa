"""The custom operators against brute-force versions on small inputs with odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from banklens.operators.ranks import sum_before
from banklens.operators import approx_quantile, exact_quantile, exact_uniform_sample, order_statistic, previous_values, row_numbers


def _np_quantile(values, q):
    vals = [v for v in values if v is not None]
    return None if not vals else float(np.quantile(np.array(vals, dtype=float), q))


@pytest.mark.parametrize("n,q,local_max", [(0, 0.8, 100), (1, 0.8, 100), (2, 0.5, 100), (7, 0.8, 100),
                                           (5000, 0.8, 100), (5000, 0.9, 1), (20000, 0.1, 50), (3000, 0.5, 10 ** 6)])
def test_exact_quantile_matches_numpy(spark, n, q, local_max):
    rnd = random.Random(n)
    # heavy ties (a value holding a third of the rows), nulls and a long tail
    values = [None if rnd.random() < 0.05 else (100.0 if rnd.random() < 0.33 else round(rnd.expovariate(0.01), 2))
              for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    # small local_max and few buckets force several narrowing passes
    got = exact_quantile(df, "v", q, buckets=8, local_max=local_max).first()
    want = _np_quantile(values, q)
    assert got["n"] == sum(v is not None for v in values)
    if want is None:
        assert got["value"] is None
    else:
        assert got["value"] == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_order_statistic_kth_smallest(spark):
    rnd = random.Random(5)
    values = [rnd.randint(0, 50) * 1.0 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = order_statistic(df, "v", lambda n: n - int(0.99 * n), buckets=4, local_max=5).first()
    s = sorted(values)
    k = len(values) - int(0.99 * len(values))
    assert r["k"] == k and r["value"] == s[k - 1]
    assert r["below"] == sum(1 for v in values if v < s[k - 1])


def _brute_prev(rows):
    """rows: (key, o1, o2, val, id); previous val per key in (o1, o2, val) order, nulls first."""
    def sk(x):
        return tuple((0, 0) if v is None else (1, v) for v in x)
    out = {}
    by_key = {}
    for r in rows:
        if r[0] is not None:
            by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: sk((r[1], r[2], r[3])))
        for i, r in enumerate(rs):
            out[r[4]] = (i > 0, rs[i - 1][3] if i else None)
    for r in rows:
        if r[0] is None:
            out[r[4]] = (False, None)
    return out


@pytest.mark.parametrize("min_hot_rows", [1, 10_000_000])
def test_previous_values_matches_brute_force(spark, min_hot_rows):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        key = None if rnd.random() < 0.03 else ("HOT" if rnd.random() < 0.4 else f"k{rnd.randint(0, 60)}")
        o1 = None if rnd.random() < 0.05 else rnd.randint(0, 40)
        o2 = None if rnd.random() < 0.05 else f"{rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}"
        val = None if rnd.random() < 0.05 else float(i)   # distinct values: the sequence is total
        rows.append((key, o1, o2, val, i))
    df = spark.createDataFrame(rows, "k string, o1 int, o2 string, v double, id int")
    chunk = F.concat(F.when(F.col("o1").isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.lpad(F.col("o1").cast("string"), 3, "0"))),
                     F.lit("|"), F.when(F.col("o2").isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.substring("o2", 1, 2))))
    got = previous_values(df, "k", ["o1", "o2"], ["v"], chunk, hot_fraction=0.0001, min_hot_rows=min_hot_rows)
    res = {r.id: (r.has_prev, r.prev_v) for r in got.collect()}
    assert res == _brute_prev(rows)


def test_previous_values_splits_only_hot_keys(spark):
    df = spark.createDataFrame([("A", i, float(i)) for i in range(50)] + [("B", 1, 1.0)], "k string, o int, v double")
    chunk = F.lpad(F.col("o").cast("string"), 5, "0")   # must order like o
    out = previous_values(df, "k", ["o"], ["v"], chunk, hot_fraction=0.1, min_hot_rows=10)
    assert out.count() == 51
    assert out.where("k = 'A' and o = 10").first().prev_v == 9.0


def test_row_numbers_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["d1", "d2", "d3"]), rnd.randint(0, 1000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "day string, o int, id int").repartition(7)
    got = row_numbers(df, ["o", "id"], ["day"], "rn").collect()
    for day in ["d1", "d2", "d3"]:
        mine = sorted((r.rn, r.o, r.id) for r in got if r.day == day)
        want = sorted((o, i) for d, o, i in rows if d == day)
        assert [(o, i) for _, o, i in mine] == want
        assert [rn for rn, _, _ in mine] == list(range(1, len(want) + 1))


def test_row_numbers_plan_has_no_row_window(spark):
    """Rows are never numbered by a window; the only global window runs over the per-partition
    counts (one row per Spark partition)."""
    df = spark.range(100).withColumn("o", F.col("id") % 7)
    plan = row_numbers(df, ["o", "id"], name="rn")._jdf.queryExecution().executedPlan().toString()
    assert "row_number()" not in plan


def test_exact_uniform_sample_size_subset_and_seed(spark):
    rows = [(i % 37, f"x{i % 5}") for i in range(12345)]   # repeated rows count separately
    df = spark.createDataFrame(rows, "a int, b string")
    s1 = exact_uniform_sample(df, 0.01, seed=9)
    got = s1.collect()
    assert len(got) == 12345 - int(0.99 * 12345)
    from collections import Counter
    have, pool = Counter(tuple(r) for r in got), Counter(rows)
    assert all(pool[k] >= c for k, c in have.items())
    assert Counter(tuple(r) for r in exact_uniform_sample(df, 0.01, seed=9).collect()) == have
    tiny = spark.createDataFrame([(1,)], "a int")
    assert exact_uniform_sample(tiny, 0.01, seed=1).count() == 1
    assert exact_uniform_sample(spark.createDataFrame([], "a int"), 0.01, seed=1).count() == 0


def test_extreme_and_heavy_tailed_values(spark):
    values = [-1e300, -5.0, 0.0, 0.0, 1e-300, 3.0, 3.0, 3.0, 7.5, 1e300] * 50 + [2.0 ** k for k in range(60)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.0, 0.1, 0.37, 0.5, 0.8, 0.9, 1.0):
        got = exact_quantile(df, "v", q, buckets=4, local_max=3).first()["value"]
        assert got == pytest.approx(float(np.quantile(np.array(values), q)), rel=1e-12)


@pytest.mark.parametrize("q", [0.1, 0.8, 0.9])
def test_approx_quantile_rank_bound(spark, q):
    rnd = random.Random(21)
    values = [round(rnd.lognormvariate(5, 2), 2) for _ in range(30000)] + [42.0] * 5000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = approx_quantile(df, "v", q, rank_error=0.001, buckets=64).first()["value"]
    s = sorted(values)
    m = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    assert ranks and min(abs(r - q * m) for r in ranks) <= 0.001 * m + 1


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 as k")
    some = [sorted(exact_uniform_sample(rows.repartition(n), 0.01, seed=3).collect()) for n in (1, 3, 8)]
    assert some[0] == some[1] == some[2] and len(some[0]) == 50


def test_sample_draws_copies_independently(spark):
    rows = spark.createDataFrame([("copy",)] * 99 + [("single",)], "a string")
    drawn = [exact_uniform_sample(rows, 0.1, seed=s).collect() for s in range(12)]
    assert all(len(d) == 10 for d in drawn)
    assert sum(r.a == "single" for d in drawn for r in d) <= 5  # 1.2 expected


def test_sum_before(spark):
    values = [(i % 3, float(i), i) for i in range(500)]
    got = sum_before(spark.createDataFrame(values, "g int, v double, c long").repartition(7), ["g", "v"], "c").collect()
    running, expected = 0, {}
    for g, v, c in sorted(values):
        expected[g, v] = running
        running += c
    assert {(r.g, r.v): r.before for r in got} == expected
