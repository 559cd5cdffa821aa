"""Approximate figures for very large feeds: bounded-memory sketches instead of exact state.

* thresholds: histogram narrowing stopped early (``operators.approx_quantile``): the returned
  value's rank is within 0.001 n + 1 of the wanted rank, found by one or two distributed
  aggregations instead of sketches merged in a single task;
* distinct customers per month: HyperLogLog++ (``approx_count_distinct``) at 1 % relative
  standard deviation;
* frequent locations: per-location line counts.  Counting is exact here because the grouping
  collapses map-side to one row per location and task; an exact count trivially meets the
  heavy-hitter error bound, and only the locations above the support are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.functions.parsing import real_month
from banklens.operators.quantile import approx_quantile
from banklens.session import ensure_checkpoint_dir

RANK_ERROR = 0.001
DISTINCT_RSD = 0.01


def approx_high_value_threshold(txn: DataFrame, customer_q: float = 0.8, txn_q: float = 0.9,
                                rank_error: float = RANK_ERROR) -> DataFrame:
    """One row: a customer-total threshold near the ``customer_q`` quantile and a transaction
    threshold near the ``txn_q`` quantile, each a member of its set with rank error at most
    ``rank_error * m + 1``.  The per-customer totals are checkpointed once, so the narrowing
    passes read them instead of the feed."""
    ensure_checkpoint_dir(txn.sparkSession)
    per_customer = (txn.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                       .agg(F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total"))
                       .checkpoint(eager=True))
    a = approx_quantile(per_customer, "total", customer_q, rank_error)
    b = approx_quantile(txn, "transaction_amount", txn_q, rank_error)
    return a.select(F.col("value").alias("customer_threshold"),
                    b.select("value").scalar().alias("transaction_threshold"))


def approx_distinct_customers_by_month(txn: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    month = real_month("transaction_date")
    return (txn.select(month.alias("month"), "customer_id").where(F.col("month").isNotNull())
               .groupBy("month").agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
WITH t AS (SELECT customer_id, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d FROM bank_txn)
SELECT strftime(d, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers FROM t
WHERE d IS NOT NULL GROUP BY 1
"""


def approx_top_locations(txn: DataFrame, support: float = 0.01) -> DataFrame:
    """Locations holding at least ``support`` of all lines, with their line counts."""
    n = txn.agg(F.count(F.lit(1))).scalar()
    counts = (txn.where(F.col("cust_location").isNotNull()).groupBy("cust_location")
                 .agg(F.count(F.lit(1)).alias("lines")))
    return counts.where(F.col("lines") >= F.lit(support) * n)


APPROX_TOP_LOCATIONS_SQL = """
SELECT cust_location, count(*) AS lines FROM bank_txn WHERE cust_location IS NOT NULL
GROUP BY cust_location HAVING count(*) >= 0.01 * (SELECT count(*) FROM bank_txn)
"""
