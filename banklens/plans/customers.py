"""Customer value: per-customer totals, lifetime value, the high-value flag (top fifth of
customers by amount), segment shares, the segmentation scatter, headline figures, monthly
activity, and k-means segments.

The 0.8 and 0.9 quantile thresholds are exact and computed distributed
(``operators.exact_quantile``); they reach the rows through a broadcast one-row cross join, so
no value passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banklens.functions.parsing import real_date, real_month
from banklens.operators.quantile import exact_quantile
from banklens.plans.feed_sql import CUSTOMER_CTE, FEED_CTE
from banklens.session import ensure_checkpoint_dir

HIGH_VALUE_CUSTOMER_Q = 0.8
HIGH_VALUE_TXN_Q = 0.9
TOP_N = 20


def customer_totals(txn: DataFrame) -> DataFrame:
    """One row per non-null customer_id: total_transactions (non-null ids), total_amount
    (0 when all amounts are null), average_transaction_amount, last_transaction_date."""
    return (txn.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.count("transaction_id").alias("total_transactions"),
                    F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
                    F.avg("transaction_amount").alias("average_transaction_amount"),
                    F.max(real_date("transaction_date")).alias("last_transaction_date")))


def with_high_value_flag(totals: DataFrame, amount_col: str = "total_amount",
                         q: float = HIGH_VALUE_CUSTOMER_Q, materialize: bool = True) -> DataFrame:
    """Add ``high_value_customer`` = 1 when the amount is at or above the exact q-quantile of the
    amounts over all rows of ``totals``.

    The threshold reads the totals a few times (range, narrowing passes, flag).  With ``materialize``
    the totals are first written once to the shared checkpoint folder (one row per customer,
    a small fraction of the feed), so the feed is scanned and shuffled once instead of once per
    reader, and the stored totals survive the loss of an executor."""
    if materialize:
        ensure_checkpoint_dir(totals.sparkSession)
        totals = totals.checkpoint(eager=True)
    thr = exact_quantile(totals, amount_col, q).select("value").scalar()
    flag = F.coalesce(F.col(amount_col) >= thr, F.lit(False)).cast("int")
    return totals.withColumn("high_value_customer", flag)


def customer_value_stats(txn: DataFrame) -> DataFrame:
    stats = with_high_value_flag(customer_totals(txn))
    return stats.select("customer_id", "total_transactions", "total_amount",
                        "average_transaction_amount", "last_transaction_date",
                        F.col("total_amount").alias("clv"), "high_value_customer")


CUSTOMER_VALUE_STATS_SQL = CUSTOMER_CTE + """
SELECT customer_id, total_transactions, total_amount, avg_amount AS average_transaction_amount,
       last_d AS last_transaction_date, total_amount AS clv,
       CAST(total_amount >= (SELECT q FROM thr) AS INTEGER) AS high_value_customer FROM cs
"""


def top_customers_by_clv(stats: DataFrame, n: int = TOP_N) -> DataFrame:
    """From ``customer_value_stats``: the n customers with the largest clv."""
    return (stats.select("customer_id", "clv", "high_value_customer")
                 .orderBy(F.desc("clv"), F.asc("customer_id")).limit(n))


TOP_CUSTOMERS_BY_CLV_SQL = CUSTOMER_CTE + """
SELECT customer_id, total_amount AS clv,
       CAST(total_amount >= (SELECT q FROM thr) AS INTEGER) AS high_value_customer
FROM cs ORDER BY clv DESC, customer_id ASC LIMIT 20
"""


def high_value_segment_share(stats: DataFrame) -> DataFrame:
    counts = stats.groupBy("high_value_customer").agg(F.count(F.lit(1)).alias("customers"))
    total = stats.agg(F.count(F.lit(1))).scalar()
    return counts.select("high_value_customer", "customers", (F.col("customers") / total).alias("share"))


HIGH_VALUE_SEGMENT_SHARE_SQL = CUSTOMER_CTE + """
, f AS (SELECT CAST(total_amount >= (SELECT q FROM thr) AS INTEGER) AS high_value_customer FROM cs)
SELECT high_value_customer, count(*) AS customers, count(*) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY high_value_customer
"""


def customer_segmentation_points(stats: DataFrame) -> DataFrame:
    return stats.select("customer_id", "total_transactions", "average_transaction_amount", "clv",
                        "high_value_customer")


CUSTOMER_SEGMENTATION_POINTS_SQL = CUSTOMER_CTE + """
SELECT customer_id, total_transactions, avg_amount AS average_transaction_amount, total_amount AS clv,
       CAST(total_amount >= (SELECT q FROM thr) AS INTEGER) AS high_value_customer FROM cs
"""


def high_value_txn_monthly(txn: DataFrame, q: float = HIGH_VALUE_TXN_Q) -> DataFrame:
    """Monthly number of lines whose amount is at or above the exact q-quantile of all amounts
    (lines without a month still count for the threshold)."""
    thr = exact_quantile(txn, "transaction_amount", q).select("value").scalar()
    month = real_month("transaction_date")
    flagged = (txn.select(month.alias("month"), "transaction_amount")
                  .where(F.col("month").isNotNull() & (F.col("transaction_amount") >= thr)))
    return flagged.groupBy("month").agg(F.count(F.lit(1)).alias("high_value_transactions"))


HIGH_VALUE_TXN_MONTHLY_SQL = FEED_CTE + """
, thr AS (SELECT quantile_cont(transaction_amount, 0.9) AS q FROM bank_txn)
SELECT m AS month, count(*) AS high_value_transactions FROM t
WHERE m IS NOT NULL AND transaction_amount >= (SELECT q FROM thr) GROUP BY m
"""


def headline_numbers(txn: DataFrame, stats: DataFrame) -> DataFrame:
    """One row: total_transactions, total_revenue, high_value_customers, average_transaction_amount."""
    totals = txn.agg(F.count("transaction_id").alias("total_transactions"),
                     F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_revenue"),
                     F.avg("transaction_amount").alias("average_transaction_amount"))
    hv = stats.agg(F.coalesce(F.sum("high_value_customer"), F.lit(0)).cast("bigint")).scalar()
    return totals.select("total_transactions", "total_revenue", hv.alias("high_value_customers"),
                         "average_transaction_amount")


HEADLINE_NUMBERS_SQL = CUSTOMER_CTE + """
SELECT (SELECT count(transaction_id) FROM bank_txn) AS total_transactions,
       (SELECT coalesce(sum(transaction_amount), 0.0) FROM bank_txn) AS total_revenue,
       (SELECT count(*) FROM cs WHERE total_amount >= (SELECT q FROM thr)) AS high_value_customers,
       (SELECT avg(transaction_amount) FROM bank_txn) AS average_transaction_amount
"""


def customer_monthly_activity(txn: DataFrame) -> DataFrame:
    month = real_month("transaction_date")
    return (txn.select("customer_id", month.alias("month"), "transaction_amount")
               .where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
               .groupBy("customer_id", "month")
               .agg(F.count(F.lit(1)).alias("transactions"),
                    F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount")))


CUSTOMER_MONTHLY_ACTIVITY_SQL = FEED_CTE + """
SELECT customer_id, m AS month, count(*) AS transactions,
       coalesce(sum(transaction_amount), 0.0) AS total_amount
FROM t WHERE customer_id IS NOT NULL AND m IS NOT NULL GROUP BY customer_id, m
"""


def customer_segment_clusters(stats: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """K-means segments of customers over (transactions, average amount, lifetime value).

    Features are log-scaled (amounts are heavy-tailed) and standardised, then Spark ML's
    distributed k-means (k-means|| initialisation, Lloyd iterations) refines the centres.
    Output: customer_id, the three inputs, segment (0..k-1) and the customer's squared distance
    to its segment centre in standardised units.
    """
    from pyspark import StorageLevel
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    base = stats.select("customer_id", "total_transactions",
                        F.coalesce("average_transaction_amount", F.lit(0.0)).alias("average_transaction_amount"),
                        "clv")

    def signed_log(c):
        return F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))

    feats = base.select("*", signed_log("total_transactions").alias("_f1"),
                        signed_log("average_transaction_amount").alias("_f2"),
                        signed_log("clv").alias("_f3"))
    vec = VectorAssembler(inputCols=["_f1", "_f2", "_f3"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    # the Lloyd iterations read the features once per iteration: keep them for the fit only
    features = scaled.select("_x").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=max_iter).fit(features)
    finally:
        features.unpersist()
    centres = model.clusterCenters()
    out = model.transform(scaled)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    x = vector_to_array("_x")
    dist = F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(2)),
                                   lambda i: F.pow(x[i] - F.element_at(F.element_at(centre_arr, F.col("segment") + 1), i + 1), 2)),
                       F.lit(0.0), lambda acc, v: acc + v)
    return out.select("customer_id", "total_transactions", "average_transaction_amount", "clv",
                      F.col("segment").cast("int").alias("segment"), dist.alias("distance_to_centre"))


def customer_acquisition_cohorts(txn: DataFrame) -> DataFrame:
    """Per acquisition cohort (month of the customer's first real-dated line) and activity month:
    months since acquisition, active customers and their amount.

    Lines are summed per customer and month first; a customer's first date then comes from these few
    rows, whatever share of all lines the customer holds."""
    f = (txn.select("customer_id", "transaction_amount", real_date("transaction_date").alias("d"))
            .where(F.col("customer_id").isNotNull() & F.col("d").isNotNull()))
    monthly = f.groupBy("customer_id", F.trunc("d", "month").alias("m")).agg(F.sum("transaction_amount").alias("amount"))
    cohort = F.min("m").over(Window.partitionBy("customer_id"))
    return (monthly.withColumn("cohort", cohort)
             .groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), F.date_format("m", "yyyy-MM").alias("month"),
                      F.months_between("m", "cohort").cast("int").alias("months_since_first"))
             .agg(F.count("*").alias("customers"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount")))


CUSTOMER_ACQUISITION_COHORTS_SQL = FEED_CTE + """
, f AS (SELECT customer_id, transaction_amount, d FROM t WHERE customer_id IS NOT NULL AND d IS NOT NULL)
, g AS (SELECT customer_id, min(d) AS first_d FROM f GROUP BY customer_id)
SELECT strftime(g.first_d, '%Y-%m') AS cohort_month, strftime(f.d, '%Y-%m') AS month,
       CAST(date_diff('month', date_trunc('month', g.first_d), date_trunc('month', f.d)) AS INTEGER) AS months_since_first,
       count(DISTINCT customer_id) AS customers, coalesce(sum(transaction_amount), 0.0) AS total_amount
FROM f JOIN g USING (customer_id) GROUP BY 1, 2, 3
"""
