"""Exact order statistics and quantiles by distributed histogram narrowing.

Spark's exact ``percentile`` keeps every distinct value in one task, and the merge of
``percentile_approx`` sketches happens in one task that receives one sketch per input
partition.  Neither holds at billions of values and hundreds of thousands of partitions.

Here the k-th smallest value is found by narrowing a value range ``[lo, hi]`` that is known to
contain it:

1. one aggregation gives the count, minimum and maximum;
2. each pass splits the current range into ``buckets`` equal-width buckets (the first pass on
   a signed log scale, so heavy tails do not crowd one bucket) and aggregates (count, min, max)
   per bucket.  Partial aggregation leaves at most ``buckets`` rows per task, and the final
   aggregation is spread over the reducers by bucket, so no task sees more than a bucket's
   partial rows.  The bucket holding the k-th value becomes the next range (its own min and
   max), and the values below it are added to the running rank;
3. when the range holds a single value, that is the answer; when it holds at most
   ``local_max`` values, they are collapsed by value and ranked by a running count in one task
   (bounded by ``local_max``).

The range filter is a plain comparison on the value, so on a raw column it reaches the Parquet
scan.  Only per-bucket counts and the final scalars reach the driver.  Ties are free: a value
repeated a billion times is one (value, count) row after partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 4096
DEFAULT_LOCAL_MAX = 1_000_000
_MAX_PASSES = 64


def _signed_log(x):
    return math.copysign(math.log1p(abs(x)), x)


def _non_null(values: DataFrame, col: str) -> DataFrame:
    v = F.col(col).cast("double")
    return values.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))


def _kth(v: DataFrame, t: int, lo: float, hi: float, count: int, buckets: int, local_max: int,
         stop_at: int = 0):
    """The value at 0-based sorted position ``t`` among the values of ``v`` (all in [lo, hi],
    ``count`` of them), and the numbers of values below it and up to it.

    With ``stop_at`` > 0 the search stops as soon as the range holding position ``t`` has at most
    ``stop_at`` values and returns the smallest of them: its position is then within
    ``stop_at - 1`` of ``t`` (an approximate answer with a hard rank bound)."""
    below = 0
    log_scale = True
    for _ in range(_MAX_PASSES):
        in_range = v.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        if lo == hi:
            return lo, below, below + count
        if count <= stop_at:
            return lo, below, None
        if count <= local_max:
            by_value = in_range.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
            run = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ranked = by_value.withColumn("_end", F.sum("c").over(run) + F.lit(below))
            row = (ranked.where((F.col("_end") - F.col("c") <= F.lit(t)) & (F.lit(t) < F.col("_end")))
                         .select("v", (F.col("_end") - F.col("c")).alias("below"), "_end").first())
            return row["v"], row["below"], row["_end"]
        if log_scale:
            x = F.signum("v") * F.log1p(F.abs("v"))
            x_lo, x_hi = _signed_log(lo), _signed_log(hi)
        else:
            x, x_lo, x_hi = F.col("v"), lo, hi
        width = x_hi - x_lo
        if not (width > 0 and math.isfinite(width)):
            log_scale = not log_scale
            continue
        bucket = F.least(F.greatest(F.floor((x - F.lit(x_lo)) / F.lit(width) * buckets), F.lit(0)),
                         F.lit(buckets - 1)).cast("int")
        rows = sorted(in_range.groupBy(bucket.alias("b"))
                              .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
                              .collect())  # at most `buckets` rows
        seen = below
        for r in rows:
            if seen + r["c"] > t:
                progressed = (r["mn"], r["mx"]) != (lo, hi)
                below, lo, hi, count = seen, r["mn"], r["mx"], r["c"]
                break
            seen += r["c"]
        else:
            raise ValueError("rank outside the values")
        if not progressed:
            log_scale = not log_scale
    raise RuntimeError("order statistic did not converge")


def order_statistic(values: DataFrame, col: str, rank_of_n, *, buckets: int = DEFAULT_BUCKETS,
                    local_max: int = DEFAULT_LOCAL_MAX) -> DataFrame:
    """One-row DataFrame ``(n, k, value, below)``: the k-th smallest non-null value of ``col``
    (1-based ``k = rank_of_n(n)``, a Python function of the count) and the number of values
    strictly smaller than it.  ``value`` is null when there are no values."""
    spark = values.sparkSession
    v = _non_null(values, col)
    s = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = s["n"]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("k", T.LongType()),
                           T.StructField("value", T.DoubleType()), T.StructField("below", T.LongType())])
    if n == 0:
        return spark.createDataFrame([(0, 0, None, 0)], schema)
    k = int(rank_of_n(n))
    value, below, _ = _kth(v, k - 1, s["lo"], s["hi"], n, buckets, local_max)
    return spark.createDataFrame([(n, k, float(value), int(below))], schema)


def exact_quantile(values: DataFrame, col: str, q: float, *, buckets: int = DEFAULT_BUCKETS,
                   local_max: int = DEFAULT_LOCAL_MAX) -> DataFrame:
    """One-row DataFrame ``(n, value)``: the q-quantile of the non-null values of ``col``,
    interpolated linearly between neighbouring sorted values at position ``q * (n - 1)``
    (counting from 0), the definition used by pandas and NumPy.  Null when there are no values.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    spark = values.sparkSession
    v = _non_null(values, col)
    s = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = s["n"]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("value", T.DoubleType())])
    if n == 0:
        return spark.createDataFrame([(0, None)], schema)
    pos = q * (n - 1)
    i_lo = math.floor(pos)
    frac = pos - i_lo
    v_lo, _, upto = _kth(v, i_lo, s["lo"], s["hi"], n, buckets, local_max)
    if frac == 0 or i_lo + 1 >= n:
        return spark.createDataFrame([(n, float(v_lo))], schema)
    if i_lo + 1 < upto:
        v_hi = v_lo
    else:
        v_hi = v.where(F.col("v") > F.lit(v_lo)).agg(F.min("v")).first()[0]
    diff = v_hi - v_lo
    # NumPy's two-sided linear interpolation: exact at both ends of the interval
    value = v_hi - diff * (1 - frac) if frac >= 0.5 else v_lo + diff * frac
    return spark.createDataFrame([(n, float(value))], schema)


def approx_quantile(values: DataFrame, col: str, q: float, rank_error: float = 0.001, *,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One-row DataFrame ``(n, value)``: a value of the non-null values of ``col`` whose rank r
    (1 = smallest) satisfies ``|r - q * n| <= rank_error * n + 1``.

    The histogram narrowing stops once the bucket holding rank ``q * n`` has at most
    ``rank_error * n`` values, usually after one or two passes; unlike a sketch merged in one
    task, every pass is a distributed aggregation."""
    spark = values.sparkSession
    v = _non_null(values, col)
    s = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = s["n"]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("value", T.DoubleType())])
    if n == 0:
        return spark.createDataFrame([(0, None)], schema)
    target = min(max(int(round(q * n)), 1), n) - 1
    stop_at = max(1, int(rank_error * n))
    value, _, _ = _kth(v, target, s["lo"], s["hi"], n, buckets, local_max=0, stop_at=stop_at)
    return spark.createDataFrame([(n, float(value))], schema)
