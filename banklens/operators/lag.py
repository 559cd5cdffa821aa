"""Previous row of a per-key ordered sequence, safe against hot keys.

``lag`` over ``Window.partitionBy(key)`` moves every row of a key into one task; when one
customer or account holds a third of all rows, that task holds a third of the data.  Here a key
whose row count exceeds both ``min_hot_rows`` and ``hot_fraction * n`` is split into chunks by a
caller-supplied chunk expression that is monotone in the sequence order (for example the date
and minute of the row).  The lag runs per (key, chunk); the first row of each chunk then takes
the last row of the key's previous chunk from a small per-chunk table.

The set of hot keys has at most ``1 / hot_fraction`` rows, so it is broadcast with a proven size
bound.  Rows with a null key have no sequence; they are spread by a row id instead of piling up
in one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 1e-5
DEFAULT_MIN_HOT_ROWS = 1_000_000


def previous_values(df: DataFrame, key: str, order_cols: Sequence[str], value_cols: Sequence[str],
                    chunk: Column, *, hot_fraction: float = DEFAULT_HOT_FRACTION,
                    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS, prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><v>`` for every value column (its value on the key's previous row) and
    ``has_prev`` (false on a key's first row and on rows with a null key).

    ``order_cols`` are column names, ascending with nulls first; the value columns break the
    remaining ties so that the sequence is the same in every part of the computation.
    ``chunk`` must be a string expression whose ascending order never contradicts the order of
    ``order_cols`` (rows of one chunk are contiguous in the sequence).
    """
    order = [*order_cols, *[c for c in value_cols if c not in order_cols]]
    # one aggregation gives both the per-key counts and (summed) the number of rows
    key_counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_kc"))
    n = key_counts.agg(F.sum("_kc")).scalar()
    hot = (key_counts.where(F.col(key).isNotNull())
             .where((F.col("_kc") >= F.lit(min_hot_rows)) & (F.col("_kc") > n * F.lit(hot_fraction)))
             .select(key, F.lit(True).alias("_hot")))
    # at most 1 / hot_fraction keys can exceed hot_fraction of all rows: a bounded broadcast
    base = df.join(F.broadcast(hot), on=key, how="left")
    base = base.withColumn(
        "_chunk",
        F.when(F.col(key).isNull(), F.concat(F.lit("~"), F.monotonically_increasing_id().cast("string")))
         .when(F.col("_hot"), F.coalesce(chunk, F.lit(""))))

    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    seq = base.withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    for c in value_cols:
        seq = seq.withColumn("_lag_" + c, F.lag(c).over(w))

    last = (base.where(F.col("_hot"))
                .groupBy(key, "_chunk")
                .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")))
    wc = Window.partitionBy(key).orderBy("_chunk")
    prev_last = last.select(key, "_chunk",
                            F.lag("_last").over(wc).alias("_prev_last"),
                            F.lag(F.lit(1)).over(wc).isNotNull().alias("_prev_chunk"))

    out = seq.join(prev_last, on=[key, "_chunk"], how="left")
    first = F.col("_first")
    out = out.withColumn("has_prev", F.when(first, F.coalesce(F.col("_prev_chunk"), F.lit(False)))
                                      .otherwise(F.lit(True)))
    for c in value_cols:
        out = out.withColumn(prefix + c, F.when(first, F.col("_prev_last")[c]).otherwise(F.col("_lag_" + c)))
    helpers = ["_hot", "_chunk", "_first", "_prev_last", "_prev_chunk", *["_lag_" + c for c in value_cols]]
    return out.drop(*helpers)
