"""Feed jobs: the validated ingest, the dashboard refresh and the per-customer statistics merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banklens import fs
from banklens.functions.parsing import real_date
from banklens.jobs.summary import charts_from_summary, summarise_feed
from banklens.plans import customers, dashboard, feed
from banklens.sources.delimited import read_feed_csv

# --- ingest ---------------------------------------------------------------------------------

def ingest_feed(txn: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned feed (one row per distinct valid line, partitioned by month for
    pruning) to ``<out_dir>/clean`` and the invalid lines with their reason to
    ``<out_dir>/quarantine``; return the cleaned table as written.

    Lines are range-partitioned on date, time and customer once; copies of a line then meet in one
    task, and every task writes a similar share into one or two month folders, however many lines a
    month or a customer has."""
    spark = txn.sparkSession
    clean = feed.cleaned_feed(txn.repartitionByRange("transaction_date", "transaction_time", "customer_id"))
    (clean.sortWithinPartitions("transaction_month", "customer_id")
          .write.mode("overwrite").partitionBy("transaction_month").parquet(f"{out_dir}/clean"))
    feed.quarantined_lines(txn).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/clean").select(*feed.CLEAN_COLUMNS)


def import_feed_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write the lines of the bank's transaction CSV files to a new feed table in ``out_dir`` and return it.

    Files with and without an age column may lie side by side.  Texts are kept as they are; empty fields and
    the "no value" spellings become null.  The files hold no arrival time, so neither does the table."""
    read_feed_csv(spark, path).drop("loaded_at").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# --- dashboard refresh ----------------------------------------------------------------------

def dashboard_datasets(txn: DataFrame, cells: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """Every chart-ready dataset of the transaction dashboard, by name; ``cells`` from
    ``dashboard.balance_change_cells``, ``summary`` from ``summarise_feed``."""
    stats = customers.customer_value_stats(txn)
    out = charts_from_summary(summary) | {
        "peak_hour_balance_change": dashboard.peak_hour_balance_change(cells),
        "weekday_balance_change": dashboard.weekday_balance_change(cells),
        "hour_weekday_balance_change": dashboard.hour_weekday_balance_change(cells),
        "top_customers_by_clv": customers.top_customers_by_clv(stats),
        "high_value_txn_monthly": customers.high_value_txn_monthly(txn),
        "high_value_segment_share": customers.high_value_segment_share(stats),
        "amount_by_tenure": dashboard.amount_by_tenure(txn),
        "customer_segmentation_points": customers.customer_segmentation_points(stats),
        "headline_numbers": customers.headline_numbers(txn, stats),
    }
    if "cust_age" in txn.columns:
        out["age_band_summary"] = dashboard.age_band_summary(txn)
    return out


# datasets with one row per customer: written with the partitioning of their aggregation
PER_CUSTOMER_DATASETS = {"customer_segmentation_points"}


def refresh_dashboard(txn: DataFrame, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Recompute all dashboard datasets from the whole feed and write each to
    ``<out_dir>/<name>``.  Returns (dataset, rows, path), counted from the written tables.

    Two stored results serve most datasets: the balance changes summed per hour and weekday, and the
    feed's summary (``<out_dir>/feed_summary``), from which eight charts are drawn.  The writes are independent Spark jobs submitted from ``parallel_jobs`` threads, so small datasets do
    not leave the cluster idle while a large one runs."""
    from concurrent.futures import ThreadPoolExecutor

    spark = txn.sparkSession
    cells = dashboard.balance_change_cells(txn).checkpoint(eager=True)
    summary = summarise_feed(txn, f"{out_dir}/feed_summary")

    def write(item):
        name, df = item
        path = f"{out_dir}/{name}"
        if name not in PER_CUSTOMER_DATASETS:
            # calendar-, label- or top-k-sized: one file each
            df = df.coalesce(1)
        df.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(write, dashboard_datasets(txn, cells, summary).items()))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("dataset"), "rows", F.lit(path).alias("path"))
              for name, path in written]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- per-customer statistics merge ----------------------------------------------------------

STATS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("total_transactions", T.LongType()),
    T.StructField("amount_count", T.LongType()), T.StructField("total_amount", T.DoubleType()),
    T.StructField("last_transaction_date", T.DateType())])
_COMMITTED = "_COMMITTED"


def _batch_stats(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.count("transaction_id").alias("total_transactions"),
                      F.count("transaction_amount").alias("amount_count"),
                      F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
                      F.max(real_date("transaction_date")).alias("last_transaction_date")))


def _merge_stats(stored: DataFrame, batch: DataFrame) -> DataFrame:
    s, b = stored.alias("s"), batch.alias("b")
    j = s.join(b, "customer_id", "full_outer")

    def add(c):
        return (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)
    return j.select("customer_id", add("total_transactions").cast("bigint").alias("total_transactions"),
                    add("amount_count").cast("bigint").alias("amount_count"),
                    (F.coalesce(F.col("s.total_amount"), F.lit(0.0)) +
                     F.coalesce(F.col("b.total_amount"), F.lit(0.0))).alias("total_amount"),
                    F.greatest("s.last_transaction_date", "b.last_transaction_date").alias("last_transaction_date"))


def _latest_snapshot(spark: SparkSession, store_dir: str) -> int | None:
    done = [int(n) for n in fs.list_children(spark, f"{store_dir}/snapshots")
            if n.isdigit() and fs.exists(spark, f"{store_dir}/snapshots/{n}/{_COMMITTED}")]
    return max(done) if done else None


def stored_customer_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current committed statistics table (empty before the first merge)."""
    seq = _latest_snapshot(spark, store_dir)
    if seq is None:
        return spark.createDataFrame([], STATS_SCHEMA)
    return spark.read.schema(STATS_SCHEMA).parquet(f"{store_dir}/snapshots/{seq}/stats")


def merge_customer_batches(txn: DataFrame, store_dir: str, batches_per_commit: int | None = None,
                           until=None) -> DataFrame:
    """Merge the feed's daily batches (lines grouped by the calendar date of ``loaded_at``) into
    the stored per-customer statistics, in date order.

    Each commit writes a new snapshot (statistics plus the list of merged batch dates) and then
    a commit marker; readers and restarts only trust marked snapshots.  Batches already listed
    are skipped, so re-running a merged batch changes nothing and a restart resumes at the first
    unmerged batch.  ``until`` (a date) stops after that batch; ``batches_per_commit`` bounds the
    work per commit (all pending batches by default).  Snapshots superseded within the same run
    are removed; earlier runs' snapshots are left to the table's retention policy."""
    spark = txn.sparkSession
    batch_day = F.to_date("loaded_at")
    seq = _latest_snapshot(spark, store_dir)
    merged: set = set()
    if seq is not None:
        merged = {r[0] for r in spark.read.parquet(f"{store_dir}/snapshots/{seq}/merged").collect()}
    pending_q = txn.select(batch_day.alias("d")).distinct()
    if until is not None:
        pending_q = pending_q.where(F.col("d") <= F.lit(until))
    # batch dates are calendar days: a bounded, small list
    pending = sorted(r[0] for r in pending_q.collect() if r[0] not in merged)
    step = batches_per_commit or max(len(pending), 1)
    created: list[int] = []
    for i in range(0, len(pending), step):
        group = pending[i:i + step]
        # the range on the raw column reaches the Parquet scan; the day list is the exact test
        first, after = group[0], group[-1] + dt.timedelta(days=1)
        in_range = (F.col("loaded_at") >= F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")) & \
                   (F.col("loaded_at") < F.lit(f"{after.isoformat()} 00:00:00").cast("timestamp_ntz"))
        batch = _batch_stats(txn.where(in_range & batch_day.isin(group)))
        new = _merge_stats(stored_customer_stats(spark, store_dir), batch)
        nxt = (seq or 0) + 1
        target = f"{store_dir}/snapshots/{nxt}"
        new.write.mode("overwrite").parquet(f"{target}/stats")
        merged |= set(group)
        spark.createDataFrame([(d,) for d in sorted(merged)], "d date").coalesce(1) \
             .write.mode("overwrite").parquet(f"{target}/merged")
        fs.touch(spark, f"{target}/{_COMMITTED}")
        for old in created:
            fs.delete_own(spark, f"{store_dir}/snapshots/{old}")
        created = [nxt]
        seq = nxt
    return stored_customer_stats(spark, store_dir)


CUSTOMER_STATS_UPSERT_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS d FROM bank_txn)
SELECT customer_id, count(transaction_id) AS total_transactions, count(transaction_amount) AS amount_count,
       coalesce(sum(transaction_amount), 0.0) AS total_amount, max(d) AS last_transaction_date
FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
