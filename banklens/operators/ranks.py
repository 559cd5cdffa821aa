"""Sums over all smaller values without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.session import ensure_checkpoint_dir


def sum_before(df: DataFrame, order_cols: Sequence[str], value: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in ``order_cols``.

    ``df`` has one row for each combination of ``order_cols``.  The rows are range-partitioned and
    checkpointed, summed up within their partition, and raised by the totals of the partitions before."""
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition
    starts = placed.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        F.col("_part").alias("_of"), F.coalesce(F.sum("_sum").over(earlier(Window.orderBy("_part"))), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum(value).over(earlier(Window.partitionBy("_part").orderBy(*order_cols))), F.lit(0))
    return (placed.withColumn(name, within).join(F.broadcast(starts), F.col("_part") == F.col("_of"))
                  .withColumn(name, F.col(name) + F.col("_start")).drop("_part", "_of", "_start"))
