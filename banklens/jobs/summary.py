"""Stored summaries of the feed that answer the dashboard without reading the feed again.

* ``summarise_feed`` stores counts and amounts by customer, location, month, weekday and hour; the
  ``*_from_summary`` functions draw the charts' datasets from that one table.
* ``add_customer_sketches`` stores one small sketch of customers per day; ``customers_in_ranges`` merges
  the sketches of any date range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.functions.parsing import feed_features, real_date
from banklens.plans import dashboard
from banklens.plans.feed_sql import FEED_CTE
from banklens.session import ensure_checkpoint_dir

# --- counts and amounts by breakdown --------------------------------------------------------

# the columns of each breakdown, except the one by customer
BREAKDOWNS = {
    "all": [],
    "location": ["cust_location"],
    "month": ["month"],
    "weekday": ["day_of_week_num"],
    "hour": ["hour"],
    "location_month": ["cust_location", "month"],
    "location_weekday": ["cust_location", "day_of_week_num"],
    "location_hour": ["cust_location", "hour"],
}
KEYS = ["cust_location", "month", "day_of_week_num", "hour"]
MEASURES = ["lines", "transactions", "amounts", "total_amount"]


def feed_summary(txn: DataFrame) -> DataFrame:
    """One row per breakdown and combination of its values with at least one line.

    A line without a value that a breakdown needs is missing from that breakdown only.  The feed is read
    twice: once by customer and once by location, month, weekday and hour together.  The second result
    is stored, and the other breakdowns are grouping sets over its rows, not over the lines."""
    ensure_checkpoint_dir(txn.sparkSession)
    measures = [F.count(F.lit(1)).alias("lines"), F.count("transaction_id").alias("transactions"),
                F.count("transaction_amount").alias("amounts"),
                F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount")]
    cells = (feed_features(txn)
             .select("cust_location", F.col("txn_month").alias("month"), F.col("txn_weekday").cast("int").alias("day_of_week_num"),
                     F.col("txn_hour").alias("hour"), "transaction_id", "transaction_amount")
             .groupBy(*KEYS).agg(*measures).checkpoint(eager=True))
    # grouping_id has one bit per key, the first key highest, set where the key is rolled up
    bits = {key: 1 << (len(KEYS) - 1 - i) for i, key in enumerate(KEYS)}
    breakdown, complete = F.lit(None).cast("string"), F.lit(True)
    for name, keys in BREAKDOWNS.items():
        rolled_up = sum(bit for key, bit in bits.items() if key not in keys)
        breakdown = F.when(F.col("_grouping") == rolled_up, F.lit(name)).otherwise(breakdown)
    for key, bit in bits.items():
        complete = complete & ((F.col("_grouping").bitwiseAND(bit) != 0) | F.col(key).isNotNull())
    grouped = (cells.groupingSets([[F.col(k) for k in keys] for keys in BREAKDOWNS.values()], *KEYS)
                    .agg(F.grouping_id().alias("_grouping"), *[F.sum(m).alias(m) for m in MEASURES])
                    .where(complete))
    customers = txn.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*measures)
    columns = ["breakdown", "customer_id", *KEYS, *MEASURES]
    return (grouped.withColumn("breakdown", breakdown).withColumn("customer_id", F.lit(None).cast("string")).select(*columns)
            .unionByName(customers.withColumn("breakdown", F.lit("customer")), allowMissingColumns=True).select(*columns))


FEED_SUMMARY_SQL = FEED_CTE + """
, g AS (
  SELECT grouping_id(customer_id, cust_location, m, wd, h) AS g, customer_id, cust_location, m, wd, h, count(*) AS lines,
         count(transaction_id) AS transactions, count(transaction_amount) AS amounts, coalesce(sum(transaction_amount), 0.0) AS total_amount
  FROM t GROUP BY GROUPING SETS ((), (customer_id), (cust_location), (m), (wd), (h), (cust_location, m), (cust_location, wd), (cust_location, h)))
SELECT CASE g WHEN 31 THEN 'all' WHEN 15 THEN 'customer' WHEN 23 THEN 'location' WHEN 27 THEN 'month' WHEN 29 THEN 'weekday'
              WHEN 30 THEN 'hour' WHEN 19 THEN 'location_month' WHEN 21 THEN 'location_weekday' ELSE 'location_hour' END AS breakdown,
       customer_id, cust_location, m AS month, wd AS day_of_week_num, h AS hour, lines, transactions, amounts, total_amount
FROM g WHERE lines > 0 AND (g & 16 > 0 OR customer_id IS NOT NULL) AND (g & 8 > 0 OR cust_location IS NOT NULL)
  AND (g & 4 > 0 OR m IS NOT NULL) AND (g & 2 > 0 OR wd IS NOT NULL) AND (g & 1 > 0 OR h IS NOT NULL)
"""


def summarise_feed(txn: DataFrame, out_dir: str) -> DataFrame:
    """Write ``feed_summary`` to ``out_dir``, one folder per breakdown, and return the stored table."""
    summary = feed_summary(txn)
    # a breakdown is read alone, so a chart opens its own folder only
    summary.write.mode("overwrite").partitionBy("breakdown").parquet(out_dir)
    return txn.sparkSession.read.schema(summary.schema).parquet(out_dir).select(*summary.columns)


def charts_from_summary(summary: DataFrame, locations: Sequence[str] = dashboard.MAIN_LOCATIONS,
                        n: int = dashboard.TOP_N) -> dict[str, DataFrame]:
    """The datasets of the location, customer, month, weekday and hour charts, by name, with the same rows
    as the functions of ``plans.dashboard`` give from the feed."""
    def of(breakdown):
        return summary.where(F.col("breakdown") == breakdown)

    def top(breakdown, key):
        return (of(breakdown).select(key, F.col("total_amount").alias("transaction_amount"))
                             .orderBy(F.desc("transaction_amount"), F.asc(key)).limit(n))

    def counts(breakdown, key):
        return (of(breakdown).where(F.col("cust_location").isin(list(locations)))
                             .groupBy(key).agg(F.sum("lines").alias("total_transactions")))

    days = dashboard.weekday_dimension(summary.sparkSession).join(counts("location_weekday", "day_of_week_num"), "day_of_week_num", "left")
    wide = of("month").select("month", F.col("total_amount").alias("total_revenue"), F.col("transactions").alias("total_transactions"))
    return {
        "top_locations_by_amount": top("location", "cust_location"),
        "top_customers_by_amount": top("customer", "customer_id"),
        "monthly_counts_top_locations": counts("location_month", "month"),
        "weekday_counts_top_locations": days.select(
            "day_of_week_num", "day_of_week", F.coalesce("total_transactions", F.lit(0).cast("bigint")).alias("total_transactions")),
        "hourly_counts_top_locations": counts("location_hour", "hour"),
        "hourly_counts_all": of("hour").select("hour", F.col("lines").alias("total_transactions")),
        "monthly_revenue_wide": wide,
        "monthly_revenue_long": dashboard.monthly_revenue_long(wide),
    }


# --- distinct customers of any date range ---------------------------------------------------

# 2^14 registers: a standard error of 0.8 %, at most 16 KB a day
SKETCH_LOG_SIZE = 14
SKETCH_SCHEMA = "day date, sketch binary"


def add_customer_sketches(lines: DataFrame, store_dir: str) -> None:
    """Append one sketch of customers for each day that ``lines`` hold; stored days are not computed again.

    Lines that arrive later for a stored day add a second sketch for it.  A customer counts once however
    often the same lines are added, so a load may be repeated after a stop."""
    # the prefix keeps an empty customer id, which a sketch would skip
    customer = F.concat(F.lit("c"), F.col("customer_id"))
    (lines.select(real_date("transaction_date").alias("day"), customer.alias("customer")).where(F.col("day").isNotNull())
          .groupBy("day").agg(F.hll_sketch_agg("customer", F.lit(SKETCH_LOG_SIZE)).alias("sketch"))
          .write.mode("append").parquet(store_dir))


def default_ranges(days: DataFrame) -> DataFrame:
    """Every stored day alone, the 30 days ending on it, every calendar month, and the whole time."""
    day = F.col("day")
    each = days.select(F.explode(F.array(
        F.struct(day.alias("first_date"), day.alias("last_date")),
        F.struct(F.date_sub(day, 29).alias("first_date"), day.alias("last_date")),
        F.struct(F.trunc(day, "month").alias("first_date"), F.last_day(day).alias("last_date")))).alias("r")).select("r.*")
    whole = days.agg(F.min("day").alias("first_date"), F.max("day").alias("last_date")).where("first_date IS NOT NULL")
    return each.union(whole).distinct()


def customers_in_ranges(spark: SparkSession, store_dir: str,
                        ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated number of distinct customers in each date range (both ends included), from the stored
    sketches; 0 for a range without lines.  ``default_ranges`` unless ``ranges`` are given."""
    stored = spark.read.schema(SKETCH_SCHEMA).parquet(store_dir)
    days = stored.select("day").distinct()
    wanted = (default_ranges(days) if ranges is None else
              spark.createDataFrame(list(ranges), "first_date date, last_date date").distinct())
    # each range meets its days by equality; days outside the stored time are not listed
    ends = days.agg(F.min("day").alias("_min"), F.max("day").alias("_max")).first()
    if ends["_min"] is None:
        return wanted.withColumn("customers", F.lit(0).cast("bigint"))
    first, last = F.greatest("first_date", F.lit(ends["_min"])), F.least("last_date", F.lit(ends["_max"]))
    listed = wanted.where(first <= last).withColumn("day", F.explode(F.sequence(first, last)))
    found = (listed.join(stored, "day").groupBy("first_date", "last_date")
                   .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")))
    return (wanted.join(found, ["first_date", "last_date"], "left")
                  .select("first_date", "last_date", F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers")))
