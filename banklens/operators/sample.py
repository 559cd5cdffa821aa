"""Exact-size uniform sample without replacement.

``DataFrame.sample`` keeps each row independently, so the sample size varies.  Here every row
draws a seeded random key and the sample is the k rows with the smallest keys; the k-th smallest
key is found with the distributed order statistic (no global sort, no single-task limit).  Keys are
drawn for the hash of a row and the number of its copy, so that copies are drawn independently and
only two numbers per row pass through the sampling; the rows themselves are read at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.operators.quantile import order_statistic
from banklens.session import ensure_checkpoint_dir

#: Copies of a row that are numbered at once.
COPIES = 100_000


def exact_uniform_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ``k = n - floor((1 - fraction) * n)`` rows of ``df``, each equally likely.

    A row's random number is a hash of the seed, its values and the number of its copy, so the same
    seed on the same rows gives the same sample, however files are split and tasks are run."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    line = F.xxhash64(*cols)
    counts = df.groupBy(line.alias("_line")).agg(F.count(F.lit(1)).alias("_copies"))
    # in two steps, so that a row with very many copies needs no array of that length
    spans = counts.select("_line", "_copies", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES).cast("long"))).alias("_from"))
    last = F.least(F.col("_copies"), F.col("_from") + COPIES) - 1
    keyed = spans.select("_line", F.explode(F.sequence("_from", last)).alias("_copy")).withColumn(
        "_u", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_line", "_copy"), 11) / float(2 ** 53)).checkpoint(eager=True)

    kth = order_statistic(keyed, "_u", lambda n: n - math.floor((1.0 - fraction) * n))
    value, need = kth.select("value").scalar(), kth.select(F.col("k") - F.col("below")).scalar()
    ties = keyed.where(F.col("_u") == value).withColumn("_place", F.row_number().over(Window.orderBy("_line", "_copy")))
    drawn = keyed.where(F.col("_u") < value).select("_line").unionByName(ties.where(F.col("_place") <= need).select("_line"))
    times = drawn.groupBy("_line").agg(F.count(F.lit(1)).alias("_times"))
    picked = df.withColumn("_line", line).join(times, "_line").groupBy(*cols).agg(F.first("_times").alias("_times"))
    return picked.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(*cols)
