"""One spelling per town for the locations that customers typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.functions.spelling import with_normal_form


def location_spelling_map(txn: DataFrame) -> DataFrame:
    """Every typed location with its town's most frequent spelling (ties: the first in binary order).

    Spellings belong together when they differ in case, accents and white space only.  The feed is
    counted once per distinct spelling; only those are normalised."""
    typed = txn.where("cust_location IS NOT NULL").groupBy("cust_location").agg(F.count(F.lit(1)).alias("lines"))
    formed = with_normal_form(typed, "cust_location", "form")
    towns = formed.groupBy("form").agg(F.min(F.struct((-F.col("lines")).alias("order"), "cust_location")).alias("best"))
    return formed.join(towns, "form").select("cust_location", F.col("best.cust_location").alias("town"), "lines")
