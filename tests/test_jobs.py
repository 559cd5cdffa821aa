"""Jobs that write: outputs, quarantine, idempotent re-runs and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from banklens import fs, runs
from banklens.jobs import core_banking, feed as feed_jobs, staff
from banklens.jobs.summary import feed_summary
from banklens.plans import dashboard, feed
from banklens.sources.tables import read_table, read_tables
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_ingest_splits_valid_and_quarantined(spark, odd_dir, scratch):
    txn = read_table(spark, odd_dir, "bank_txn")
    clean = feed_jobs.ingest_feed(txn, scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    distinct_valid = feed.clean_lines(txn.dropDuplicates()).count()
    assert clean.count() == distinct_valid
    assert bad.count() == txn.count() - feed.clean_lines(txn).count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "bad_date", "bad_time", "bad_date,bad_time"}


def test_customer_merge_is_idempotent_and_resumes(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    txn = read_table(spark, d, "bank_txn")
    days = sorted(r[0] for r in txn.select(F.to_date("loaded_at")).distinct().collect())
    store = f"{scratch}/store"
    feed_jobs.merge_customer_batches(txn, store, until=days[len(days) // 3])
    # a stop after the first commit: the next run resumes with the first unmerged batch
    feed_jobs.merge_customer_batches(txn, store, batches_per_commit=200)
    once = rows_of_spark(feed_jobs.stored_customer_stats(spark, store))
    # re-running merged batches changes nothing
    again = rows_of_spark(feed_jobs.merge_customer_batches(txn, store))
    assert_same_rows(again, once)
    assert_same_rows(once, rows_of_duck(duck(d), feed_jobs.CUSTOMER_STATS_UPSERT_SQL))
    # a snapshot without its commit marker is ignored
    snaps = fs.list_children(spark, f"{store}/snapshots")
    os.makedirs(f"{store}/snapshots/{max(int(s) for s in snaps) + 1}/stats")
    assert_same_rows(rows_of_spark(feed_jobs.stored_customer_stats(spark, store)), once)


def test_day_extract_replaces_only_its_day(spark, data_root, scratch):
    tables = read_tables(spark, f"{data_root}/sf0.01", *runs.STATEMENT_TABLES)
    d1, d2 = dt.date(2024, 11, 5), dt.date(2024, 11, 6)
    n1 = core_banking.extract_day(tables, d1, scratch).count()
    core_banking.extract_day(tables, d2, scratch)
    again = core_banking.extract_day(tables, d1, scratch).count()
    assert n1 == again > 0
    days = sorted(n for n in fs.list_children(spark, f"{scratch}/ledger_entry") if n.startswith("trx_date="))
    assert days == ["trx_date=2024-11-05", "trx_date=2024-11-06"]


def test_statement_file_is_one_ordered_file_named_by_file_date(spark, data_root, scratch):
    tables = read_tables(spark, f"{data_root}/sf0.01", *runs.STATEMENT_TABLES)
    day = dt.date(2024, 11, 28)          # a day with reconciliation exceptions
    lines = core_banking.write_statement_file(tables, runs.STATEMENT_ACCOUNT, day, scratch)
    folder = f"{scratch}/statement_date=2024-11-28"
    files = [n for n in os.listdir(folder) if n.endswith(".csv")]
    assert files == ["COLLECTION_CRDB28112024.csv"]
    text = open(f"{folder}/{files[0]}").read().splitlines()
    expected = {r.line for r in lines.collect()}
    assert set(text) == expected and len(text) == lines.count()
    heads = [t[0] for t in text]
    assert heads == sorted(heads, key=lambda h: {"H": 0, "D": 1, "T": 2}[h])
    assert text[-1].startswith("T,")


def test_backfill_resumes_and_reruns(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    tables = read_tables(spark, d, *runs.STATEMENT_TABLES)
    first, last = dt.date(2024, 11, 1), dt.date(2024, 11, 6)
    core_banking.backfill_statements(tables, runs.STATEMENT_ACCOUNT, first, dt.date(2024, 11, 3), scratch)
    stamp = os.path.getmtime(f"{scratch}/statement_date=2024-11-02")
    lines = core_banking.backfill_statements(tables, runs.STATEMENT_ACCOUNT, first, last, scratch)
    assert os.path.getmtime(f"{scratch}/statement_date=2024-11-02") == stamp   # skipped, not rebuilt
    folders = sorted(n for n in os.listdir(scratch) if n.startswith("statement_date="))
    assert len(folders) == 6
    for day in (first, last):
        alone = core_banking.write_statement_file(tables, runs.STATEMENT_ACCOUNT, day, f"{scratch}/alone")
        assert sorted(lines.where(F.col("statement_date") == day).select("section", "line").collect()) == sorted(alone.collect())
    # a stop before the final name: the day is written again
    folder = f"{scratch}/statement_date=2024-11-05"
    named = next(n for n in os.listdir(folder) if n.endswith(".csv"))
    os.rename(f"{folder}/{named}", f"{folder}/part-0")
    core_banking.backfill_statements(tables, runs.STATEMENT_ACCOUNT, dt.date(2024, 11, 5), dt.date(2024, 11, 5), scratch)
    assert [n for n in os.listdir(folder) if not n.startswith((".", "_"))] == [named]
    core_banking.backfill_statements(tables, runs.STATEMENT_ACCOUNT, first, first, scratch, rerun=True)
    assert len([n for n in os.listdir(f"{scratch}/statement_date=2024-11-01") if n.endswith(".csv")]) == 1


def test_roster_ingest_quarantines_null_and_repeated_numbers(spark, scratch):
    # made-up roster rows for the test
    rows = [("E1", "Officer", "F"), ("E2", "Clerk", "M"), ("E2", "Clerk", "F"), (None, "Clerk", "M"),
            ("E3", None, None)]
    cols = ["emp_number", "rank", "gender", "location", "designation", "loc_name", "age", "date_joined",
            "date_joined_group", "employment_type", "sections"]
    df = spark.createDataFrame([r + (None,) * 8 for r in rows],
                               "emp_number string, rank string, gender string, location string, "
                               "designation string, loc_name string, age double, date_joined date, "
                               "date_joined_group date, employment_type string, sections string")
    got = staff.ingest_roster(df, scratch)
    assert sorted(r.emp_number for r in got.collect()) == ["E1", "E3"]
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted((r.emp_number or "", r.reason) for r in q.collect()) == [
        ("", "null_emp_number"), ("E2", "repeated_emp_number"), ("E2", "repeated_emp_number")]
    assert got.columns == cols


def test_headcount_refresh_writes_one_dataset_per_dimension(spark, odd_dir, scratch):
    roster = read_table(spark, odd_dir, "staff_roster")
    long = staff.refresh_headcounts(roster, scratch)
    dims = sorted(n for n in os.listdir(f"{scratch}/headcount") if n.startswith("dimension="))
    assert dims == ["dimension=designation", "dimension=location", "dimension=rank", "dimension=region"]
    per_dim = {r.dimension: r.n for r in long.groupBy("dimension").agg(F.sum("headcount").alias("n")).collect()}
    for dim, col in [("rank", "rank"), ("location", "location"), ("designation", "designation"),
                     ("region", "loc_name")]:
        assert per_dim[dim] == roster.where(F.col(col).isNotNull() & F.col("gender").isNotNull()).count()


def test_dashboard_refresh_writes_every_dataset(spark, data_root, scratch):
    txn = read_table(spark, f"{data_root}/sf0.001", "bank_txn")
    summary = {r.dataset: r.rows for r in feed_jobs.refresh_dashboard(txn, scratch).collect()}
    assert len(summary) == 18 and summary["weekday_counts_top_locations"] == 7
    assert summary["age_band_summary"] == 4 and summary["headline_numbers"] == 1


def test_refreshed_tables_equal_the_jobs(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    txn = read_table(spark, d, "bank_txn")
    written = {r.dataset: r.path for r in feed_jobs.refresh_dashboard(txn, scratch).collect()}
    for name in ["top_locations_by_amount", "top_customers_by_amount", "monthly_counts_top_locations", "weekday_counts_top_locations",
                 "hourly_counts_top_locations", "hourly_counts_all", "monthly_revenue_wide", "hour_weekday_balance_change",
                 "high_value_segment_share", "monthly_revenue_long", "amount_by_tenure", "headline_numbers"]:
        want = rows_of_spark(getattr(runs, name)(spark, d))
        got = rows_of_spark(spark.read.parquet(written[name]))
        assert_same_rows(got, want)


def test_feed_without_ages_has_every_other_dataset(spark, odd_dir):
    txn = read_table(spark, odd_dir, "bank_txn")
    cells = dashboard.balance_change_cells(txn)
    summary = feed_summary(txn)
    without = feed_jobs.dashboard_datasets(txn.drop("cust_age"), cells, summary)
    assert set(feed_jobs.dashboard_datasets(txn, cells, summary)) - set(without) == {"age_band_summary"}
    assert without["headline_numbers"].count() == 1
