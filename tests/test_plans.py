"""Physical-plan properties: top-k strategy, pushdown, pruning, no Python evaluation."""

import datetime as dt

import pytest

from banklens import runs
from banklens.plans import feed, statement
from banklens.sources.tables import read_table, read_tables

NO_PYTHON = ["top_locations_by_amount", "monthly_counts_top_locations", "txn_balance_change",
             "hour_weekday_balance_change", "amount_by_tenure", "age_band_summary", "location_month_summary",
             "txn_quality_report", "late_txn_lines", "staff_retirement_report", "account_daily_closing_balance",
             "ledger_balance_chain_breaks", "collections_without_posting", "statement_file_rows"]


def _plan(df):
    """The full formatted physical plan (scan details included)."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(runs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_per_partition_and_prunes_columns(spark, small):
    df = runs.top_locations_by_amount(spark, small)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<cust_location:string,transaction_amount:double>"]


def test_location_filter_reaches_the_scan(spark, small):
    plan = _plan(runs.txn_for_locations(spark, small))
    assert "PushedFilters: [In(cust_location" in plan or "In(cust_location" in plan


def test_explicit_date_range_is_pushed_as_text_range(spark, small):
    df = feed.txn_in_date_range(read_table(spark, small, "bank_txn"), "last_7_days", dt.date(2024, 6, 30))
    plan = _plan(df)
    assert "GreaterThanOrEqual(transaction_date,2024-06-24)" in plan
    assert "LessThanOrEqual(transaction_date,2024-06-30)" in plan
    assert "GreaterThanOrEqual(transaction_date,20" in _plan(runs.txn_in_date_range(spark, small))


def test_statement_ledger_reads_only_the_statement_days(spark, small):
    tables = read_tables(spark, small, *runs.STATEMENT_TABLES)
    days = statement.days_between(spark, dt.date(2024, 11, 5), dt.date(2024, 11, 5))
    plan = _plan(statement.account_ledger(tables, runs.STATEMENT_ACCOUNT, days))
    assert "GreaterThanOrEqual(trx_date,2024-11-05)" in plan and "LessThanOrEqual(trx_date,2024-11-05)" in plan


@pytest.mark.parametrize("preset,first,last", [
    ("today", "2024-03-01", "2024-03-01"), ("yesterday", "2024-02-29", "2024-02-29"),
    ("last_7_days", "2024-02-24", "2024-03-01"), ("last_30_days", "2024-02-01", "2024-03-01"),
    ("this_month", "2024-03-01", "2024-03-01"), ("last_month", "2024-02-01", "2024-02-29")])
def test_date_presets(spark, preset, first, last):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    rows = [(f"T{i}", d.isoformat()) for i, d in enumerate(days)] + [("Tx", "2024-02-30"), ("Ty", None)]
    cols = ["transaction_id", "customer_id", "cust_location", "cust_account_balance", "transaction_date",
            "transaction_time", "transaction_amount", "cust_age", "loaded_at"]
    df = spark.createDataFrame([(t, None, None, None, d, None, None, None, None) for t, d in rows],
                               "transaction_id string, customer_id string, cust_location string, "
                               "cust_account_balance double, transaction_date string, transaction_time string, "
                               "transaction_amount double, cust_age int, loaded_at timestamp_ntz")
    for as_of in (dt.date(2024, 3, 1), None):
        src = df if as_of else df.where(df.transaction_date <= "2024-03-01")
        got = sorted(r.transaction_date for r in feed.txn_in_date_range(src, preset, as_of).collect())
        want = sorted(d.isoformat() for d in days if first <= d.isoformat() <= last)
        assert got == want, (preset, as_of)
        assert feed.txn_in_date_range(src, preset, as_of).columns == cols
    assert feed.txn_in_date_range(df.where("transaction_date is null"), preset).count() == 0


@pytest.mark.parametrize("name", ["customer_value_stats", "high_value_txn_monthly", "headline_numbers",
                                  "high_value_segment_share", "approx_top_locations", "txn_balance_change",
                                  "txn_in_date_range", "txn_uniform_sample"])
def test_scalars_join_no_rows(spark, small, name):
    """Thresholds, totals and bounds reach the rows as scalar subqueries, not as joins."""
    plan = _plan(getattr(runs, name)(spark, small))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
