"""Dense row numbers 1..n in a given order without a single-partition window.

``row_number()`` over a window without ``partitionBy`` moves all rows into one task.  Here the
rows are range-partitioned and sorted on the order (Spark samples the keys, so partitions stay
balanced even when a key is hot), each row gets a position inside its Spark partition, and the
small table of per-partition counts gives every partition its offset.  The numbered rows are
checkpointed to the shared checkpoint folder so that positions and offsets come from one and
the same materialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.session import ensure_checkpoint_dir


def row_numbers(df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = (),
                name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n per group of ``partition_cols`` following ``order_cols`` (ascending,
    nulls first; rows tied on every order column are numbered in any order)."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*partition_cols, *order_cols]
    numbered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("_mid", F.monotonically_increasing_id())
                  .checkpoint(eager=True)
                  .withColumn("_pid", F.shiftright(F.col("_mid"), 33)))
    counts = numbered.groupBy("_pid", *partition_cols).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*partition_cols).orderBy("_pid") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    offsets = offsets.select(*[F.col(c).alias("_o_" + c) for c in offsets.columns])
    cond = [numbered["_pid"] == offsets["_o__pid"]]
    cond += [numbered[c].eqNullSafe(offsets["_o_" + c]) for c in partition_cols]
    out = numbered.join(offsets, cond, "inner")
    out = out.withColumn(name, F.col("_o__off") + (F.col("_mid") - F.col("_o__first")) + 1)
    return out.drop("_mid", "_pid", *[c for c in offsets.columns])
