"""Every job with reference SQL against DuckDB over the same tables: the sf0.01 tables and the
small odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from banklens import runs
from banklens.jobs import feed as feed_jobs
from banklens.jobs import summary
from banklens.plans import approx, customers, dashboard, feed, ledger, matching, monitoring, statement_sql, workforce
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "top_locations_by_amount": dashboard.TOP_LOCATIONS_BY_AMOUNT_SQL,
    "top_customers_by_amount": dashboard.TOP_CUSTOMERS_BY_AMOUNT_SQL,
    "monthly_counts_top_locations": dashboard.MONTHLY_COUNTS_TOP_LOCATIONS_SQL,
    "weekday_counts_top_locations": dashboard.WEEKDAY_COUNTS_TOP_LOCATIONS_SQL,
    "hourly_counts_top_locations": dashboard.HOURLY_COUNTS_TOP_LOCATIONS_SQL,
    "hourly_counts_all": dashboard.HOURLY_COUNTS_ALL_SQL,
    "txn_balance_change": dashboard.TXN_BALANCE_CHANGE_SQL,
    "peak_hour_balance_change": dashboard.PEAK_HOUR_BALANCE_CHANGE_SQL,
    "weekday_balance_change": dashboard.WEEKDAY_BALANCE_CHANGE_SQL,
    "hour_weekday_balance_change": dashboard.HOUR_WEEKDAY_BALANCE_CHANGE_SQL,
    "monthly_revenue_wide": dashboard.MONTHLY_REVENUE_WIDE_SQL,
    "monthly_revenue_long": dashboard.MONTHLY_REVENUE_LONG_SQL,
    "amount_by_tenure": dashboard.AMOUNT_BY_TENURE_SQL,
    "age_band_summary": dashboard.AGE_BAND_SUMMARY_SQL,
    "customer_value_stats": customers.CUSTOMER_VALUE_STATS_SQL,
    "top_customers_by_clv": customers.TOP_CUSTOMERS_BY_CLV_SQL,
    "high_value_txn_monthly": customers.HIGH_VALUE_TXN_MONTHLY_SQL,
    "high_value_segment_share": customers.HIGH_VALUE_SEGMENT_SHARE_SQL,
    "customer_segmentation_points": customers.CUSTOMER_SEGMENTATION_POINTS_SQL,
    "headline_numbers": customers.HEADLINE_NUMBERS_SQL,
    "customer_monthly_activity": customers.CUSTOMER_MONTHLY_ACTIVITY_SQL,
    "customer_acquisition_cohorts": customers.CUSTOMER_ACQUISITION_COHORTS_SQL,
    "approx_top_locations": approx.APPROX_TOP_LOCATIONS_SQL,
    "txn_quality_report": feed.TXN_QUALITY_REPORT_SQL,
    "txn_duplicate_lines": feed.TXN_DUPLICATE_LINES_SQL,
    "late_txn_lines": feed.LATE_TXN_LINES_SQL,
    "txn_row_count": feed.TXN_ROW_COUNT_SQL,
    "txn_counts_by_grain": feed.TXN_COUNTS_BY_GRAIN_SQL,
    "txn_in_date_range": feed.TXN_IN_DATE_RANGE_SQL,
    "txn_for_locations": feed.TXN_FOR_LOCATIONS_SQL,
    "location_month_summary": feed.LOCATION_MONTH_SUMMARY_SQL,
    "txn_feed_ingest": feed.TXN_FEED_INGEST_SQL,
    "txn_dashboard_summary": summary.FEED_SUMMARY_SQL,
    "customer_stats_upsert": feed_jobs.CUSTOMER_STATS_UPSERT_SQL,
    "staff_roster_ingest": workforce.STAFF_ROSTER_INGEST_SQL,
    "staff_headcount_refresh": workforce.STAFF_HEADCOUNT_REFRESH_SQL,
    "staff_count_rank_gender": workforce.STAFF_COUNT_RANK_GENDER_SQL,
    "staff_count_location_gender": workforce.STAFF_COUNT_LOCATION_GENDER_SQL,
    "staff_count_designation_gender": workforce.STAFF_COUNT_DESIGNATION_GENDER_SQL,
    "staff_count_region_gender": workforce.STAFF_COUNT_REGION_GENDER_SQL,
    "staff_retirement_report": workforce.STAFF_RETIREMENT_REPORT_SQL,
    "staff_roster_filled": workforce.STAFF_ROSTER_FILLED_SQL,
    "statement_account_ledger": statement_sql.STATEMENT_ACCOUNT_LEDGER_SQL,
    "statement_closing_balance": statement_sql.STATEMENT_CLOSING_BALANCE_SQL,
    "core_banking_day_extract": statement_sql.CORE_BANKING_DAY_EXTRACT_SQL,
    "ledger_balance_chain_breaks": ledger.LEDGER_BALANCE_CHAIN_BREAKS_SQL,
    "txn_unusual_amounts": monitoring.TXN_UNUSUAL_AMOUNTS_SQL,
    "account_monthly_statements": ledger.ACCOUNT_MONTHLY_STATEMENTS_SQL,
    "account_daily_closing_balance": ledger.ACCOUNT_DAILY_CLOSING_BALANCE_SQL,
    "collection_channel_daily_summary": ledger.COLLECTION_CHANNEL_DAILY_SUMMARY_SQL,
    "collections_without_posting": ledger.COLLECTIONS_WITHOUT_POSTING_SQL,
    "collection_payment_trace": matching.COLLECTION_PAYMENT_TRACE_SQL,
}

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons(data_root):
    return {d: duck(f"{data_root}/{d}") for d in DATASETS if os.path.isdir(f"{data_root}/{d}")}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, cons, name, dataset):
    if dataset not in cons:
        pytest.skip(f"no {dataset} tables")
    df = getattr(runs, name)(spark, f"{data_root}/{dataset}")
    assert_same_rows(rows_of_spark(df), rows_of_duck(cons[dataset], CASES[name]), df.columns)


@pytest.mark.parametrize("grain,trunc", [("day", "day"), ("week", "week"), ("month", "month")])
def test_counts_by_grain(spark, data_root, cons, grain, trunc):
    from banklens.plans.feed_sql import FEED_CTE
    from banklens.sources.tables import read_table
    df = feed.txn_counts_by_grain(read_table(spark, f"{data_root}/sf0.01", "bank_txn"), grain)
    sql = FEED_CTE + f" SELECT CAST(date_trunc('{trunc}', d) AS DATE), count(*) FROM t WHERE d IS NOT NULL GROUP BY 1"
    assert_same_rows(rows_of_spark(df), rows_of_duck(cons["sf0.01"], sql))


@pytest.mark.parametrize("dataset", DATASETS)
def test_split_hot_keys_match_reference_sql(spark, data_root, cons, dataset):
    """Every customer and account with at least one row counts as hot here, so every sequence is
    cut into chunks and stitched back."""
    from banklens.plans import dashboard as dash
    from banklens.sources.tables import read_table
    if dataset not in cons:
        pytest.skip(f"no {dataset} tables")
    d = f"{data_root}/{dataset}"
    opts = {"min_hot_rows": 1, "hot_fraction": 1e-9}
    got = dash.txn_balance_change(read_table(spark, d, "bank_txn"), **opts)
    assert_same_rows(rows_of_spark(got), rows_of_duck(cons[dataset], dashboard.TXN_BALANCE_CHANGE_SQL), got.columns)
    got = ledger.ledger_balance_chain_breaks(read_table(spark, d, "ledger_entry"), **opts)
    assert_same_rows(rows_of_spark(got), rows_of_duck(cons[dataset], ledger.LEDGER_BALANCE_CHAIN_BREAKS_SQL), got.columns)
