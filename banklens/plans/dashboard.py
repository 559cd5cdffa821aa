"""Transaction dashboard datasets: rankings, temporal counts, balance-change patterns, monthly
revenue, tenure and age bands.  Every job runs over the whole feed (repeated lines included,
no sampling); each result is a small chart-ready DataFrame.

Scale notes: all groupings are hash aggregations with map-side partial aggregation, so a hot
location or customer collapses before the shuffle; top-20 lists use Spark's per-partition
top-k (``TakeOrderedAndProject``); the balance change uses the hot-key-splitting lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql import types as T

from banklens.functions.parsing import (
    DAY_NAMES, day_name, feed_features, real_date, real_month, time_hour,
)
from banklens.operators.lag import DEFAULT_HOT_FRACTION, DEFAULT_MIN_HOT_ROWS, previous_values
from banklens.plans.feed_sql import BALANCE_CTE, FEED_CTE

# the main locations of the temporal charts, matched exactly
MAIN_LOCATIONS = ["MUMBAI", "NEW DELHI", "DELHI", "BANGALORE", "GURGAON"]
PEAK_HOURS = (9, 20)
TOP_N = 20
# customer age bands, right-closed: (label, order, lower bound exclusive, upper bound inclusive)
AGE_BANDS = [("<25", 1, 0, 25), ("25-40", 2, 25, 40), ("40-55", 3, 40, 55), ("55+", 4, 55, 100)]


def _amount_sum(col: str = "transaction_amount"):
    """Sum that is 0 (not null) when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0.0))


# --- rankings -------------------------------------------------------------------------------

def top_locations_by_amount(txn: DataFrame, n: int = TOP_N) -> DataFrame:
    return (txn.where(F.col("cust_location").isNotNull())
               .groupBy("cust_location").agg(_amount_sum().alias("transaction_amount"))
               .orderBy(F.desc("transaction_amount"), F.asc("cust_location")).limit(n))


TOP_LOCATIONS_BY_AMOUNT_SQL = """
SELECT cust_location, coalesce(sum(transaction_amount), 0.0) AS transaction_amount
FROM bank_txn WHERE cust_location IS NOT NULL GROUP BY cust_location
ORDER BY transaction_amount DESC, cust_location ASC LIMIT 20
"""


def top_customers_by_amount(txn: DataFrame, n: int = TOP_N) -> DataFrame:
    return (txn.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(_amount_sum().alias("transaction_amount"))
               .orderBy(F.desc("transaction_amount"), F.asc("customer_id")).limit(n))


TOP_CUSTOMERS_BY_AMOUNT_SQL = """
SELECT customer_id, coalesce(sum(transaction_amount), 0.0) AS transaction_amount
FROM bank_txn WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY transaction_amount DESC, customer_id ASC LIMIT 20
"""


# --- temporal counts ------------------------------------------------------------------------

def _in_locations(txn: DataFrame, locations: Sequence[str]) -> DataFrame:
    # an IN list on the raw column: pushed into the Parquet scan
    return txn.where(F.col("cust_location").isin(list(locations)))


def monthly_counts_top_locations(txn: DataFrame, locations: Sequence[str] = MAIN_LOCATIONS) -> DataFrame:
    f = feed_features(_in_locations(txn, locations))
    return (f.where(F.col("txn_month").isNotNull()).groupBy(F.col("txn_month").alias("month"))
             .agg(F.count(F.lit(1)).alias("total_transactions")))


_LOC_SQL = "cust_location IN ('MUMBAI', 'NEW DELHI', 'DELHI', 'BANGALORE', 'GURGAON')"

MONTHLY_COUNTS_TOP_LOCATIONS_SQL = FEED_CTE + f"""
SELECT m AS month, count(*) AS total_transactions FROM t
WHERE {_LOC_SQL} AND m IS NOT NULL GROUP BY m
"""


def weekday_dimension(spark) -> DataFrame:
    """Seven rows: day_of_week_num 0 (Monday) .. 6 and the English name."""
    rows = [(i, name) for i, name in enumerate(DAY_NAMES)]
    schema = T.StructType([T.StructField("day_of_week_num", T.IntegerType(), False),
                           T.StructField("day_of_week", T.StringType(), False)])
    return spark.createDataFrame(rows, schema)


def weekday_counts_top_locations(txn: DataFrame, locations: Sequence[str] = MAIN_LOCATIONS) -> DataFrame:
    f = feed_features(_in_locations(txn, locations))
    counts = (f.where(F.col("txn_weekday").isNotNull())
               .groupBy(F.col("txn_weekday").cast("int").alias("day_of_week_num"))
               .agg(F.count(F.lit(1)).alias("total_transactions")))
    dim = weekday_dimension(txn.sparkSession)
    return (dim.join(F.broadcast(counts), "day_of_week_num", "left")
               .select("day_of_week_num", "day_of_week",
                       F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions")))


WEEKDAY_COUNTS_TOP_LOCATIONS_SQL = FEED_CTE + f"""
, dim AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
  (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) v(day_of_week_num, day_of_week))
, c AS (SELECT wd, count(*) AS n FROM t WHERE {_LOC_SQL} AND wd IS NOT NULL GROUP BY wd)
SELECT dim.day_of_week_num, dim.day_of_week, CAST(coalesce(c.n, 0) AS BIGINT) AS total_transactions
FROM dim LEFT JOIN c ON c.wd = dim.day_of_week_num
"""


def hourly_counts_top_locations(txn: DataFrame, locations: Sequence[str] = MAIN_LOCATIONS) -> DataFrame:
    return hourly_counts_all(_in_locations(txn, locations))


HOURLY_COUNTS_TOP_LOCATIONS_SQL = FEED_CTE + f"""
SELECT h AS hour, count(*) AS total_transactions FROM t
WHERE {_LOC_SQL} AND h IS NOT NULL GROUP BY h
"""


def hourly_counts_all(txn: DataFrame) -> DataFrame:
    hour = time_hour("transaction_time")
    return (txn.select(hour.alias("hour")).where(F.col("hour").isNotNull())
               .groupBy("hour").agg(F.count(F.lit(1)).alias("total_transactions")))


HOURLY_COUNTS_ALL_SQL = FEED_CTE + """
SELECT h AS hour, count(*) AS total_transactions FROM t WHERE h IS NOT NULL GROUP BY h
"""


# --- balance change -------------------------------------------------------------------------

def _sequence_chunk():
    """A text that orders like (date nulls first, first five characters of the time text nulls
    first): the chunk a hot customer's sequence is split by (one chunk per minute)."""
    d = F.col("txn_date")
    t = F.col("transaction_time")
    date_part = F.when(d.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.date_format(d, "yyyy-MM-dd")))
    time_part = F.when(t.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.substring(t, 1, 5)))
    return F.concat(date_part, F.lit("|"), time_part)


def with_balance_change(txn: DataFrame, *, hot_fraction: float = DEFAULT_HOT_FRACTION,
                        min_hot_rows: int = DEFAULT_MIN_HOT_ROWS) -> DataFrame:
    """The feed (with its parsed columns) plus ``account_balance_change``: the balance minus that
    of the customer's previous line, ordered by real date (none first), time text and id (nulls
    first); 0 on a customer's first line, when either balance is null, or without customer."""
    f = feed_features(txn)
    seq = previous_values(f, "customer_id", ["txn_date", "transaction_time", "transaction_id"],
                          ["cust_account_balance"], _sequence_chunk(),
                          hot_fraction=hot_fraction, min_hot_rows=min_hot_rows)
    bal, prev = F.col("cust_account_balance"), F.col("prev_cust_account_balance")
    change = F.when(F.col("has_prev") & bal.isNotNull() & prev.isNotNull(), bal - prev).otherwise(F.lit(0.0))
    return seq.withColumn("account_balance_change", change).drop("prev_cust_account_balance", "has_prev")


def txn_balance_change(txn: DataFrame, **lag_opts) -> DataFrame:
    return with_balance_change(txn, **lag_opts).select(
        "transaction_id", "customer_id", "transaction_date", "transaction_time",
        "cust_account_balance", "account_balance_change")


TXN_BALANCE_CHANGE_SQL = BALANCE_CTE + """
SELECT transaction_id, customer_id, transaction_date, transaction_time, cust_account_balance,
       chg AS account_balance_change FROM b
"""


def balance_change_cells(txn: DataFrame) -> DataFrame:
    """Lines and summed balance change per hour and weekday (null where a line has none): a few
    hundred rows that the three means below share."""
    return (with_balance_change(txn).groupBy("txn_hour", "txn_weekday")
            .agg(F.sum("account_balance_change").alias("total_change"), F.count(F.lit(1)).alias("lines")))


def _mean_change():
    return (F.sum("total_change") / F.sum("lines")).alias("account_balance_change")


def peak_hour_balance_change(cells: DataFrame, hours: tuple[int, int] = PEAK_HOURS) -> DataFrame:
    """Mean change per hour within the peak hours; ``cells`` from ``balance_change_cells``."""
    return (cells.where(F.col("txn_hour").between(*hours))
                 .groupBy(F.col("txn_hour").alias("hour")).agg(_mean_change()))


PEAK_HOUR_BALANCE_CHANGE_SQL = BALANCE_CTE + """
SELECT h AS hour, avg(chg) AS account_balance_change FROM b WHERE h BETWEEN 9 AND 20 GROUP BY h
"""


def weekday_balance_change(cells: DataFrame) -> DataFrame:
    return (cells.where(F.col("txn_weekday").isNotNull())
                 .groupBy(F.col("txn_weekday").cast("int").alias("day_of_week_num")).agg(_mean_change())
                 .select("day_of_week_num", day_name("day_of_week_num").alias("day_of_week"),
                         "account_balance_change"))


WEEKDAY_BALANCE_CHANGE_SQL = BALANCE_CTE + """
SELECT wd AS day_of_week_num, dayname(min(d)) AS day_of_week, avg(chg) AS account_balance_change
FROM b WHERE wd IS NOT NULL GROUP BY wd
"""


def hour_weekday_balance_change(cells: DataFrame) -> DataFrame:
    return (cells.where(F.col("txn_hour").isNotNull() & F.col("txn_weekday").isNotNull())
                 .select(F.col("txn_hour").alias("hour"), F.col("txn_weekday").cast("int").alias("day_of_week_num"),
                         day_name(F.col("txn_weekday").cast("int")).alias("day_of_week"),
                         (F.col("total_change") / F.col("lines")).alias("account_balance_change")))


HOUR_WEEKDAY_BALANCE_CHANGE_SQL = BALANCE_CTE + """
SELECT h AS hour, wd AS day_of_week_num, dayname(min(d)) AS day_of_week, avg(chg) AS account_balance_change
FROM b WHERE h IS NOT NULL AND wd IS NOT NULL GROUP BY h, wd
"""


# --- monthly revenue, tenure, age bands ------------------------------------------------------

def monthly_revenue_wide(txn: DataFrame) -> DataFrame:
    f = txn.withColumn("month", real_month("transaction_date"))
    return (f.where(F.col("month").isNotNull()).groupBy("month")
             .agg(_amount_sum().alias("total_revenue"),
                  F.count("transaction_id").alias("total_transactions")))


MONTHLY_REVENUE_WIDE_SQL = FEED_CTE + """
SELECT m AS month, coalesce(sum(transaction_amount), 0.0) AS total_revenue,
       count(transaction_id) AS total_transactions FROM t WHERE m IS NOT NULL GROUP BY m
"""


def monthly_revenue_long(wide: DataFrame) -> DataFrame:
    """Two rows per month (TotalRevenue, TotalTransactions) from ``monthly_revenue_wide``."""
    w = wide.select("month", F.col("total_revenue").alias("TotalRevenue"),
                    F.col("total_transactions").cast("double").alias("TotalTransactions"))
    return w.unpivot("month", ["TotalRevenue", "TotalTransactions"], "measure", "value")


MONTHLY_REVENUE_LONG_SQL = FEED_CTE + """
, w AS (SELECT m AS month, coalesce(sum(transaction_amount), 0.0) AS rev,
        CAST(count(transaction_id) AS DOUBLE) AS n FROM t WHERE m IS NOT NULL GROUP BY m)
SELECT month, 'TotalRevenue' AS measure, rev AS value FROM w
UNION ALL SELECT month, 'TotalTransactions', n FROM w
"""


def amount_by_tenure(txn: DataFrame) -> DataFrame:
    """Sum of amounts by whole days since the customer's first dated line."""
    f = (txn.select("customer_id", "transaction_amount", real_date("transaction_date").alias("d"))
            .where(F.col("customer_id").isNotNull() & F.col("d").isNotNull()))
    # one row per customer and day first, so that a customer with a large share of all lines is as
    # small as its calendar when its rows meet
    daily = f.groupBy("customer_id", "d").agg(F.sum("transaction_amount").alias("transaction_amount"))
    return (daily.withColumn("first_d", F.min("d").over(Window.partitionBy("customer_id")))
             .groupBy(F.datediff("d", "first_d").alias("customer_tenure"))
             .agg(_amount_sum().alias("transaction_amount")))


AMOUNT_BY_TENURE_SQL = FEED_CTE + """
, f AS (SELECT customer_id, transaction_amount, d FROM t WHERE customer_id IS NOT NULL AND d IS NOT NULL)
, g AS (SELECT customer_id, min(d) AS first_d FROM f GROUP BY customer_id)
SELECT CAST(date_diff('day', g.first_d, f.d) AS INTEGER) AS customer_tenure,
       coalesce(sum(transaction_amount), 0.0) AS transaction_amount
FROM f JOIN g USING (customer_id) GROUP BY 1
"""


def age_band_dimension(spark) -> DataFrame:
    schema = T.StructType([T.StructField("age_group", T.StringType(), False),
                           T.StructField("band_order", T.IntegerType(), False)])
    return spark.createDataFrame([(label, order) for label, order, _, _ in AGE_BANDS], schema)


def age_band_summary(txn: DataFrame) -> DataFrame:
    age = F.col("cust_age")
    band = None
    for label, _, lo, hi in AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    stats = (txn.select(band.alias("age_group"), "transaction_amount", "customer_id")
                .where(F.col("age_group").isNotNull()).groupBy("age_group")
                .agg(F.avg("transaction_amount").alias("avg_transaction_amount"),
                     F.countDistinct("customer_id").alias("total_customers")))
    return (age_band_dimension(txn.sparkSession).join(F.broadcast(stats), "age_group", "left")
            .select("age_group", "band_order", "avg_transaction_amount",
                    F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers")))


AGE_BAND_SUMMARY_SQL = """
WITH dim AS (SELECT * FROM (VALUES ('<25', 1, 0, 25), ('25-40', 2, 25, 40), ('40-55', 3, 40, 55),
  ('55+', 4, 55, 100)) v(age_group, band_order, lo, hi))
, s AS (SELECT dim.age_group, avg(transaction_amount) AS a, count(DISTINCT customer_id) AS c
  FROM bank_txn JOIN dim ON cust_age > dim.lo AND cust_age <= dim.hi GROUP BY dim.age_group)
SELECT dim.age_group, dim.band_order, s.a AS avg_transaction_amount,
       CAST(coalesce(s.c, 0) AS BIGINT) AS total_customers
FROM dim LEFT JOIN s USING (age_group)
"""
