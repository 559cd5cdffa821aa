"""Connected components of an undirected graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.session import work_dir


def _stored(df: DataFrame) -> DataFrame:
    """Write a round's result to the folder that all executors share and read it back."""
    path = work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (columns a, b: long), a written table.

    Returns node and component.  Every round links each node's neighbours to the smallest of
    them (large-star), then each node's smaller neighbours to their smallest (small-star), until
    each node has only its component's smallest node as neighbour; the number of rounds grows with
    the logarithm of the graph.  A node with very many neighbours is split by the joins, not
    gathered in one task.  No links give no rows."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = _stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.max("b").alias("high")))
        if not low.agg(F.count_if((F.col("low") < F.col("a")) & (F.col("low") < F.col("high")))).first()[0]:
            return low.select(F.col("a").alias("node"), F.col("low").alias("component"))
        large = _stored(both.where("b > a").join(low.select("a", "low"), "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")))
        low = _stored(large.groupBy("a").agg(F.min("b").alias("low")))
        pairs = _stored(large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").union(low))
