"""Transaction monitoring: amounts far above what a customer usually spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banklens.functions.parsing import real_date
from banklens.plans.scores import exact_amount


def txn_unusual_amounts(txn: DataFrame, days: int = 90, factor: int = 10, min_lines: int = 5) -> DataFrame:
    """Lines whose amount is more than ``factor`` times the mean of the customer's preceding ``days`` days.

    Repeated lines count once.  Lines of the same day are not part of the history, which needs at least
    ``min_lines`` lines.  The history is summed per customer and day first, so the window of a customer
    with very many lines holds one row per day."""
    lines = (txn.dropDuplicates().withColumn("day", real_date("transaction_date"))
                .where("customer_id IS NOT NULL AND transaction_amount IS NOT NULL AND day IS NOT NULL"))
    daily = lines.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("lines"), F.sum(exact_amount()).alias("amount"))
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    history = daily.select("customer_id", "day", F.sum("lines").over(before).alias("history_lines"),
                           F.sum("amount").over(before).alias("history_amount")).where(F.col("history_lines") >= min_lines)
    return (lines.join(history, ["customer_id", "day"])
                 .where(exact_amount() * F.col("history_lines") > F.col("history_amount") * factor)
                 .select("transaction_id", "customer_id", F.col("day").alias("transaction_date"), "transaction_time",
                         "transaction_amount", "history_lines",
                         (F.col("history_amount").cast("double") / F.col("history_lines")).alias("usual_amount")))


TXN_UNUSUAL_AMOUNTS_SQL = """
WITH t AS (SELECT *, CAST(transaction_amount AS DECIMAL(28,8)) AS a,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d FROM (SELECT DISTINCT * FROM bank_txn)),
u AS (SELECT * FROM t WHERE customer_id IS NOT NULL AND a IS NOT NULL AND d IS NOT NULL),
h AS (SELECT *, count(*) OVER w AS n, sum(a) OVER w AS s FROM u
  WINDOW w AS (PARTITION BY customer_id ORDER BY d RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT transaction_id, customer_id, d AS transaction_date, transaction_time, transaction_amount,
  n AS history_lines, CAST(s AS DOUBLE) / n AS usual_amount FROM h WHERE n >= 5 AND a * n > s * 10
"""
