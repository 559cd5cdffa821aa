"""The raw transaction feed: validation and cleaning, data-quality counts, repeated and late
lines, row count, exact uniform sample, and the filter and grain views of the dashboard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.functions.parsing import (
    date_text_prefilter, month_text, real_date, real_month, time_hour, valid_time, weekday_num,
)
from banklens.operators.sample import exact_uniform_sample
from banklens.plans.feed_sql import FEED_CTE, REAL_DATE_SQL, VALID_TIME_SQL
from banklens.sources.tables import TXN_COLUMNS

CLEAN_COLUMNS = ["transaction_id", "customer_id", "cust_location", "account_balance",
                 "transaction_amount", "transaction_date", "transaction_time", "transaction_month",
                 "day_of_week", "transaction_hour", "cust_age", "loaded_at"]


# --- validation and cleaning ----------------------------------------------------------------

def invalid_reason(date_col: str = "transaction_date", time_col: str = "transaction_time") -> Column:
    """Null for a valid line, else the reasons it is set aside ('bad_date', 'bad_time')."""
    reasons = F.array_compact(F.array(
        F.when(real_date(date_col).isNull(), F.lit("bad_date")),
        F.when(~valid_time(time_col), F.lit("bad_time"))))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ","))


def clean_lines(lines: DataFrame, *more: str) -> DataFrame:
    """Cleaned columns of valid lines (repeats not removed): parsed date, month, weekday, hour; and
    the columns named in ``more`` as they are."""
    d = real_date("transaction_date")
    return (lines.where(invalid_reason().isNull())
                 .select("transaction_id", "customer_id", "cust_location",
                         F.col("cust_account_balance").alias("account_balance"), "transaction_amount",
                         d.alias("transaction_date"), "transaction_time",
                         month_text(d).alias("transaction_month"),
                         weekday_num(d).cast("int").alias("day_of_week"),
                         time_hour("transaction_time").alias("transaction_hour"),
                         "cust_age", "loaded_at", *more))


def cleaned_feed(txn: DataFrame) -> DataFrame:
    """One row per distinct valid line.  Exact repeats are removed by a hash aggregation on all
    nine columns, which collapses copies map-side before the shuffle."""
    return clean_lines(txn.dropDuplicates(TXN_COLUMNS))


TXN_FEED_INGEST_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM bank_txn),
v AS (SELECT *, {REAL_DATE_SQL} AS d FROM u WHERE {VALID_TIME_SQL})
SELECT transaction_id, customer_id, cust_location, cust_account_balance AS account_balance,
       transaction_amount, d AS transaction_date, transaction_time, strftime(d, '%Y-%m') AS transaction_month,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       CAST(split_part(transaction_time, ':', 1) AS INTEGER) AS transaction_hour, cust_age, loaded_at
FROM v WHERE d IS NOT NULL
"""


def quarantined_lines(txn: DataFrame) -> DataFrame:
    """Invalid lines exactly as read, with the reason they were set aside."""
    return txn.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


# --- data quality ---------------------------------------------------------------------------

QUALITY_REASONS = ["null_transaction_id", "null_customer_id", "null_location", "null_balance",
                   "null_amount", "bad_date", "bad_time", "age_out_of_range", "repeated_line"]


def txn_quality_report(txn: DataFrame) -> DataFrame:
    """Lines per data problem, all nine reasons always present.

    One shuffle: lines are grouped by all nine columns (copies collapse map-side), each group's
    problems are flagged once and weighted by its number of copies."""
    groups = txn.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    conds = {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_customer_id": F.col("customer_id").isNull(),
        "null_location": F.col("cust_location").isNull(),
        "null_balance": F.col("cust_account_balance").isNull(),
        "null_amount": F.col("transaction_amount").isNull(),
        "bad_date": real_date("transaction_date").isNull(),
        "bad_time": ~valid_time("transaction_time"),
        "age_out_of_range": F.col("cust_age").isNotNull() & ~F.col("cust_age").between(1, 100),
    }
    sums = [F.coalesce(F.sum(F.when(cond, c).otherwise(0)), F.lit(0)).cast("bigint").alias(name)
            for name, cond in conds.items()]
    sums.append(F.coalesce(F.sum(c - 1), F.lit(0)).cast("bigint").alias("repeated_line"))
    wide = groups.agg(*sums)
    return wide.unpivot([], QUALITY_REASONS, "reason", "lines")


TXN_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT transaction_id, customer_id, cust_location, cust_account_balance, transaction_date,
  transaction_time, transaction_amount, cust_age, loaded_at, count(*) AS c FROM bank_txn GROUP BY ALL),
f AS (SELECT *, {REAL_DATE_SQL} AS d, {VALID_TIME_SQL} AS tv FROM g)
SELECT 'null_transaction_id' AS reason, coalesce(sum(c) FILTER (WHERE transaction_id IS NULL), 0) AS lines FROM f
UNION ALL SELECT 'null_customer_id', coalesce(sum(c) FILTER (WHERE customer_id IS NULL), 0) FROM f
UNION ALL SELECT 'null_location', coalesce(sum(c) FILTER (WHERE cust_location IS NULL), 0) FROM f
UNION ALL SELECT 'null_balance', coalesce(sum(c) FILTER (WHERE cust_account_balance IS NULL), 0) FROM f
UNION ALL SELECT 'null_amount', coalesce(sum(c) FILTER (WHERE transaction_amount IS NULL), 0) FROM f
UNION ALL SELECT 'bad_date', coalesce(sum(c) FILTER (WHERE d IS NULL), 0) FROM f
UNION ALL SELECT 'bad_time', coalesce(sum(c) FILTER (WHERE NOT tv), 0) FROM f
UNION ALL SELECT 'age_out_of_range', coalesce(sum(c) FILTER (WHERE cust_age IS NOT NULL
  AND (cust_age < 1 OR cust_age > 100)), 0) FROM f
UNION ALL SELECT 'repeated_line', coalesce(sum(c - 1), 0) FROM f
"""


def txn_duplicate_lines(txn: DataFrame) -> DataFrame:
    return (txn.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") >= 2))


TXN_DUPLICATE_LINES_SQL = """
SELECT transaction_id, customer_id, cust_location, cust_account_balance, transaction_date,
       transaction_time, transaction_amount, cust_age, loaded_at, count(*) AS copies
FROM bank_txn GROUP BY ALL HAVING count(*) >= 2
"""


def late_txn_lines(txn: DataFrame, min_days: int = 1) -> DataFrame:
    """Lines that arrived ``min_days`` or more whole days after their transaction instant."""
    d = real_date("transaction_date")
    # parsed only when both parts are valid, as a wall-clock time (no time-zone step)
    at = F.when(d.isNotNull() & valid_time("transaction_time"),
                F.to_timestamp_ntz(F.concat(F.col("transaction_date"), F.lit(" "), F.col("transaction_time")),
                                   F.lit("yyyy-MM-dd HH:mm:ss")))
    micros = F.expr("timestampdiff(MICROSECOND, transaction_at, loaded_at)")
    return (txn.select("transaction_id", "customer_id", at.alias("transaction_at"), "loaded_at")
               .where(F.col("transaction_at").isNotNull())
               .withColumn("late_days", F.floor(micros / F.lit(86_400_000_000)).cast("bigint"))
               .where(F.col("late_days") >= min_days))


LATE_TXN_LINES_SQL = f"""
WITH f AS (SELECT transaction_id, customer_id, loaded_at,
  CASE WHEN ({REAL_DATE_SQL}) IS NOT NULL AND {VALID_TIME_SQL}
       THEN CAST(strptime(transaction_date || ' ' || transaction_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS transaction_at
  FROM bank_txn)
SELECT transaction_id, customer_id, transaction_at, loaded_at,
       CAST(floor(date_diff('microsecond', transaction_at, loaded_at) / 86400000000) AS BIGINT) AS late_days
FROM f WHERE transaction_at IS NOT NULL
  AND floor(date_diff('microsecond', transaction_at, loaded_at) / 86400000000) >= 1
"""


def txn_row_count(txn: DataFrame) -> DataFrame:
    return txn.agg(F.count(F.lit(1)).alias("rows"))


TXN_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM bank_txn"


def txn_uniform_sample(txn: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    return exact_uniform_sample(txn.select(*TXN_COLUMNS), fraction=fraction, seed=seed)


# --- filters and grains ---------------------------------------------------------------------

DATE_PRESETS = ["today", "yesterday", "last_7_days", "last_30_days", "this_month", "last_month"]


def preset_range(preset: str, a: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day (both included) of a preset range relative to the day ``a``."""
    if preset == "today":
        return a, a
    if preset == "yesterday":
        return a - dt.timedelta(days=1), a - dt.timedelta(days=1)
    if preset == "last_7_days":
        return a - dt.timedelta(days=6), a
    if preset == "last_30_days":
        return a - dt.timedelta(days=29), a
    first = a.replace(day=1)
    if preset == "this_month":
        return first, a
    if preset == "last_month":
        last_prev = first - dt.timedelta(days=1)
        return last_prev.replace(day=1), last_prev
    raise ValueError(f"unknown preset {preset!r}; one of {DATE_PRESETS}")


def txn_in_date_range(txn: DataFrame, preset: str, as_of: dt.date | None = None) -> DataFrame:
    """Lines whose real date lies in the preset range relative to ``as_of`` (default: the latest real
    date in the feed, looked up first).  The range is a literal, so that a text-range predicate
    reaches the Parquet scan.  A feed without a real date gives no lines."""
    d = real_date("transaction_date")
    lo, hi = preset_range(preset, as_of or txn.agg(F.max(d)).first()[0] or dt.date.today())
    return (txn.where(date_text_prefilter("transaction_date", lo, hi))
               .where(d.between(F.lit(lo), F.lit(hi))).select(*TXN_COLUMNS))


TXN_IN_DATE_RANGE_SQL = FEED_CTE + """
SELECT transaction_id, customer_id, cust_location, cust_account_balance, transaction_date,
       transaction_time, transaction_amount, cust_age, loaded_at FROM t
WHERE d BETWEEN (SELECT max(d) FROM t) - INTERVAL 29 DAY AND (SELECT max(d) FROM t)
"""


def txn_for_locations(txn: DataFrame, locations: Sequence[str]) -> DataFrame:
    return txn.where(F.col("cust_location").isin(list(locations))).select(*TXN_COLUMNS)


TXN_FOR_LOCATIONS_SQL = """
SELECT * FROM bank_txn WHERE cust_location IN ('MUMBAI', 'NEW DELHI', 'DELHI', 'BANGALORE', 'GURGAON')
"""

GRAINS = {"day": None, "week": "week", "month": "month"}


def txn_counts_by_grain(txn: DataFrame, grain: str = "month") -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    d = real_date("transaction_date")
    start = d if GRAINS[grain] is None else F.trunc(d, GRAINS[grain])
    return (txn.select(start.alias("period_start")).where(F.col("period_start").isNotNull())
               .groupBy("period_start").agg(F.count(F.lit(1)).alias("total_transactions")))


TXN_COUNTS_BY_GRAIN_SQL = FEED_CTE + """
SELECT CAST(date_trunc('month', d) AS DATE) AS period_start, count(*) AS total_transactions
FROM t WHERE d IS NOT NULL GROUP BY 1
"""


def location_month_summary(txn: DataFrame) -> DataFrame:
    month = real_month("transaction_date")
    return (txn.select("cust_location", month.alias("month"), "transaction_amount", "transaction_id",
                       "customer_id")
               .where(F.col("cust_location").isNotNull() & F.col("month").isNotNull())
               .groupBy("cust_location", "month")
               .agg(F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
                    F.count("transaction_id").alias("total_transactions"),
                    F.countDistinct("customer_id").alias("customers")))


LOCATION_MONTH_SUMMARY_SQL = FEED_CTE + """
SELECT cust_location, m AS month, coalesce(sum(transaction_amount), 0.0) AS total_amount,
       count(transaction_id) AS total_transactions, count(DISTINCT customer_id) AS customers
FROM t WHERE cust_location IS NOT NULL AND m IS NOT NULL GROUP BY cust_location, m
"""
