"""Ready-to-run jobs over a folder of Parquet tables: one function per job, each taking
``(spark, tables_dir)`` and returning the job's DataFrame with its default parameters.

Jobs that write (ingest, refresh, statement files, merges, streams) place their output in a
fresh folder under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.functions.parsing import real_date
from banklens.plans import (approx, customers, dashboard, feed, ledger, locations, matching, monitoring, networks, scores,
                            statement, workforce)
from banklens.session import work_dir
from banklens.sources.tables import read_table, read_tables

# default parameters of the statement jobs: the display account of the settlement account of
# collection agreement 10084, one business day, and one month for the multi-day jobs
STATEMENT_ACCOUNT = statement.DEFAULT_ACCOUNT
STATEMENT_DAY = statement.DEFAULT_DAY
STATEMENT_FIRST_DAY = statement.DEFAULT_FIRST_DAY
STATEMENT_LAST_DAY = statement.DEFAULT_LAST_DAY
STATEMENT_TABLES = ("cp_agreement", "deposit_account", "profits_account", "currency_code",
                    "bank_customer", "ledger_entry", "trx_recording", "ol_collection", "bank_parameters")
SAMPLE_SEED = 42


def _txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_txn")


# --- transaction dashboard ------------------------------------------------------------------

def top_locations_by_amount(spark, tables_dir):
    return dashboard.top_locations_by_amount(_txn(spark, tables_dir))


def top_customers_by_amount(spark, tables_dir):
    return dashboard.top_customers_by_amount(_txn(spark, tables_dir))


def monthly_counts_top_locations(spark, tables_dir):
    return dashboard.monthly_counts_top_locations(_txn(spark, tables_dir))


def weekday_counts_top_locations(spark, tables_dir):
    return dashboard.weekday_counts_top_locations(_txn(spark, tables_dir))


def hourly_counts_top_locations(spark, tables_dir):
    return dashboard.hourly_counts_top_locations(_txn(spark, tables_dir))


def hourly_counts_all(spark, tables_dir):
    return dashboard.hourly_counts_all(_txn(spark, tables_dir))


def txn_balance_change(spark, tables_dir):
    return dashboard.txn_balance_change(_txn(spark, tables_dir))


def peak_hour_balance_change(spark, tables_dir):
    return dashboard.peak_hour_balance_change(dashboard.balance_change_cells(_txn(spark, tables_dir)))


def weekday_balance_change(spark, tables_dir):
    return dashboard.weekday_balance_change(dashboard.balance_change_cells(_txn(spark, tables_dir)))


def hour_weekday_balance_change(spark, tables_dir):
    return dashboard.hour_weekday_balance_change(dashboard.balance_change_cells(_txn(spark, tables_dir)))


def monthly_revenue_wide(spark, tables_dir):
    return dashboard.monthly_revenue_wide(_txn(spark, tables_dir))


def monthly_revenue_long(spark, tables_dir):
    return dashboard.monthly_revenue_long(dashboard.monthly_revenue_wide(_txn(spark, tables_dir)))


def amount_by_tenure(spark, tables_dir):
    return dashboard.amount_by_tenure(_txn(spark, tables_dir))


def age_band_summary(spark, tables_dir):
    return dashboard.age_band_summary(_txn(spark, tables_dir))


# --- customer value -------------------------------------------------------------------------

def customer_value_stats(spark, tables_dir):
    return customers.customer_value_stats(_txn(spark, tables_dir))


def top_customers_by_clv(spark, tables_dir):
    return customers.top_customers_by_clv(customers.customer_value_stats(_txn(spark, tables_dir)))


def high_value_txn_monthly(spark, tables_dir):
    return customers.high_value_txn_monthly(_txn(spark, tables_dir))


def high_value_segment_share(spark, tables_dir):
    return customers.high_value_segment_share(customers.customer_value_stats(_txn(spark, tables_dir)))


def customer_segmentation_points(spark, tables_dir):
    return customers.customer_segmentation_points(customers.customer_value_stats(_txn(spark, tables_dir)))


def headline_numbers(spark, tables_dir):
    txn = _txn(spark, tables_dir)
    return customers.headline_numbers(txn, customers.customer_value_stats(txn))


def customer_rfm_scores(spark, tables_dir):
    return scores.customer_rfm_scores(_txn(spark, tables_dir))


def customer_value_forecast(spark, tables_dir):
    return scores.customer_value_forecast(_txn(spark, tables_dir))


def txn_unusual_amounts(spark, tables_dir):
    return monitoring.txn_unusual_amounts(_txn(spark, tables_dir))


def location_spelling_map(spark, tables_dir):
    return locations.location_spelling_map(_txn(spark, tables_dir))


def account_monthly_statements(spark, tables_dir):
    return ledger.account_monthly_statements(read_table(spark, tables_dir, "ledger_entry"))


def customer_monthly_activity(spark, tables_dir):
    return customers.customer_monthly_activity(_txn(spark, tables_dir))


def customer_acquisition_cohorts(spark, tables_dir):
    return customers.customer_acquisition_cohorts(_txn(spark, tables_dir))


def customer_segment_clusters(spark, tables_dir):
    return customers.customer_segment_clusters(customers.customer_value_stats(_txn(spark, tables_dir)))


# --- approximate figures --------------------------------------------------------------------

def approx_high_value_threshold(spark, tables_dir):
    return approx.approx_high_value_threshold(_txn(spark, tables_dir))


def approx_distinct_customers_by_month(spark, tables_dir):
    return approx.approx_distinct_customers_by_month(_txn(spark, tables_dir))


def approx_top_locations(spark, tables_dir):
    return approx.approx_top_locations(_txn(spark, tables_dir))


# --- feed -----------------------------------------------------------------------------------

def txn_quality_report(spark, tables_dir):
    return feed.txn_quality_report(_txn(spark, tables_dir))


def txn_duplicate_lines(spark, tables_dir):
    return feed.txn_duplicate_lines(_txn(spark, tables_dir))


def late_txn_lines(spark, tables_dir):
    return feed.late_txn_lines(_txn(spark, tables_dir))


def txn_row_count(spark, tables_dir):
    return feed.txn_row_count(_txn(spark, tables_dir))


def txn_uniform_sample(spark, tables_dir):
    return feed.txn_uniform_sample(_txn(spark, tables_dir), seed=SAMPLE_SEED)


def txn_counts_by_grain(spark, tables_dir):
    return feed.txn_counts_by_grain(_txn(spark, tables_dir), "month")


def txn_in_date_range(spark, tables_dir):
    return feed.txn_in_date_range(_txn(spark, tables_dir), "last_30_days")


def txn_for_locations(spark, tables_dir):
    return feed.txn_for_locations(_txn(spark, tables_dir), dashboard.MAIN_LOCATIONS)


def location_month_summary(spark, tables_dir):
    return feed.location_month_summary(_txn(spark, tables_dir))


# --- workforce ------------------------------------------------------------------------------

def _roster(spark, tables_dir):
    return read_table(spark, tables_dir, "staff_roster")


def staff_count_rank_gender(spark, tables_dir):
    return workforce.headcount_by_gender(_roster(spark, tables_dir), "rank")


def staff_count_location_gender(spark, tables_dir):
    return workforce.headcount_by_gender(_roster(spark, tables_dir), "location")


def staff_count_designation_gender(spark, tables_dir):
    return workforce.headcount_by_gender(_roster(spark, tables_dir), "designation")


def staff_count_region_gender(spark, tables_dir):
    return workforce.headcount_by_gender(_roster(spark, tables_dir), "loc_name")


def staff_retirement_report(spark, tables_dir):
    return workforce.staff_retirement_report(_roster(spark, tables_dir))


def staff_roster_filled(spark, tables_dir):
    return workforce.staff_roster_filled(_roster(spark, tables_dir))


# --- statement and reconciliation -----------------------------------------------------------

def statement_run(spark, tables_dir, account=STATEMENT_ACCOUNT, first=STATEMENT_DAY, last=None):
    tables = read_tables(spark, tables_dir, *STATEMENT_TABLES)
    days = statement.days_between(spark, first, last or first)
    return statement.StatementRun(tables, account, days)


def statement_account_context(spark, tables_dir):
    run = statement_run(spark, tables_dir)
    return run.context.select("account_number", "dep_acc_number", "surname", "currency_code",
                              F.col("day").alias("statement_date"))


def statement_collection_entries(spark, tables_dir):
    return statement_run(spark, tables_dir).entries.drop("day")


def statement_file_rows(spark, tables_dir):
    return statement_run(spark, tables_dir).file_rows.drop("day")


def statement_account_ledger(spark, tables_dir):
    listing = statement_run(spark, tables_dir).listing
    return listing.orderBy("trx_timestamp").drop("day")


def unmatched_ledger_entries(spark, tables_dir):
    return statement_run(spark, tables_dir).unmatched.drop("day")


def exception_rows_layout(spark, tables_dir):
    return statement_run(spark, tables_dir).exceptions.drop("day")


def statement_trailer_count(spark, tables_dir):
    return statement_run(spark, tables_dir).trailer_count.drop("day")


def statement_closing_balance(spark, tables_dir):
    return statement_run(spark, tables_dir).closing.drop("day")


def statement_file_date(spark, tables_dir):
    return statement_run(spark, tables_dir).file_date.drop("day")


def ledger_multi_day_exceptions(spark, tables_dir):
    run = statement_run(spark, tables_dir, first=STATEMENT_FIRST_DAY, last=STATEMENT_LAST_DAY)
    return run.unmatched.withColumnRenamed("day", "statement_date")


def statement_reconciliation_summary(spark, tables_dir):
    run = statement_run(spark, tables_dir, first=STATEMENT_FIRST_DAY, last=STATEMENT_LAST_DAY)
    return run.summary


def statement_ledger_matching(spark, tables_dir):
    run = statement_run(spark, tables_dir, first=STATEMENT_FIRST_DAY, last=STATEMENT_LAST_DAY)
    entries = matching.ledger_side(run.tables["ledger_entry"], run.context, STATEMENT_FIRST_DAY, STATEMENT_LAST_DAY)
    return matching.match_one_to_one(matching.statement_side(run.file_rows), entries)


# --- ledger ---------------------------------------------------------------------------------

def ledger_balance_chain_breaks(spark, tables_dir):
    return ledger.ledger_balance_chain_breaks(read_table(spark, tables_dir, "ledger_entry"))


def account_daily_closing_balance(spark, tables_dir):
    return ledger.account_daily_closing_balance(read_table(spark, tables_dir, "ledger_entry"))


def collection_channel_daily_summary(spark, tables_dir):
    t = read_tables(spark, tables_dir, "ol_collection", "trx_recording", "ledger_entry", "cp_agreement")
    return ledger.collection_channel_daily_summary(t["ol_collection"], t["trx_recording"], t["ledger_entry"],
                                                   t["cp_agreement"])


def collections_without_posting(spark, tables_dir):
    t = read_tables(spark, tables_dir, "ol_collection", "trx_recording", "ledger_entry")
    return ledger.collections_without_posting(t["ol_collection"], t["trx_recording"], t["ledger_entry"])


def collection_payment_trace(spark, tables_dir):
    t = read_tables(spark, tables_dir, "ol_collection", "trx_recording", "ledger_entry", "cp_agreement")
    return matching.collection_payment_trace(*t.values())


def related_account_groups(spark, tables_dir):
    t = read_tables(spark, tables_dir, "deposit_account", "profits_account", "ledger_entry", "cp_agreement")
    return networks.related_account_groups(*t.values())


# --- jobs that write (output under the session's shared checkpoint folder) -----------------

def txn_feed_ingest(spark, tables_dir):
    from banklens.jobs.feed import ingest_feed
    return ingest_feed(_txn(spark, tables_dir), work_dir(spark, "txn_feed_ingest"))


def txn_dashboard_refresh(spark, tables_dir):
    from banklens.jobs.feed import refresh_dashboard
    return refresh_dashboard(_txn(spark, tables_dir), work_dir(spark, "txn_dashboard_refresh"))


def txn_dashboard_summary(spark, tables_dir):
    from banklens.jobs.summary import summarise_feed
    return summarise_feed(_txn(spark, tables_dir), work_dir(spark, "txn_dashboard_summary"))


def distinct_customers_by_range(spark, tables_dir):
    """Store the days before the latest date first and then that day alone, as a daily schedule does."""
    from banklens.jobs.summary import add_customer_sketches, customers_in_ranges
    txn = _txn(spark, tables_dir)
    store = work_dir(spark, "distinct_customers_by_range")
    latest = txn.agg(F.max(real_date("transaction_date"))).first()[0]
    add_customer_sketches(txn.where(real_date("transaction_date") < F.lit(latest)), store)
    add_customer_sketches(txn.where(real_date("transaction_date") == F.lit(latest)), store)
    return customers_in_ranges(spark, store)


def customer_stats_upsert(spark, tables_dir):
    """Merge the feed's daily batches into a fresh store in two runs (the batches up to the
    middle of the load period, then the rest), the way a daily schedule catches up."""
    from banklens.jobs.feed import merge_customer_batches
    txn = _txn(spark, tables_dir)
    store = work_dir(spark, "customer_stats_upsert")
    bounds = txn.agg(F.min(F.to_date("loaded_at")).alias("a"), F.max(F.to_date("loaded_at")).alias("b")).first()
    if bounds["a"] is not None:
        middle = bounds["a"] + (bounds["b"] - bounds["a"]) / 2
        merge_customer_batches(txn, store, until=middle)
    return merge_customer_batches(txn, store)


def staff_roster_ingest(spark, tables_dir):
    from banklens.jobs.staff import ingest_roster
    return ingest_roster(_roster(spark, tables_dir), work_dir(spark, "staff_roster_ingest"))


def staff_headcount_refresh(spark, tables_dir):
    from banklens.jobs.staff import refresh_headcounts
    return refresh_headcounts(_roster(spark, tables_dir), work_dir(spark, "staff_headcount_refresh"))


def core_banking_day_extract(spark, tables_dir):
    from banklens.jobs.core_banking import extract_day
    tables = read_tables(spark, tables_dir, *STATEMENT_TABLES)
    return extract_day(tables, STATEMENT_DAY, work_dir(spark, "core_banking_day_extract"))


def eod_statement_file(spark, tables_dir):
    from banklens.jobs.core_banking import write_statement_file
    tables = read_tables(spark, tables_dir, *STATEMENT_TABLES)
    return write_statement_file(tables, STATEMENT_ACCOUNT, STATEMENT_DAY, work_dir(spark, "eod_statement_file"))


def eod_statement_backfill(spark, tables_dir):
    from banklens.jobs.core_banking import backfill_statements
    tables = read_tables(spark, tables_dir, *STATEMENT_TABLES)
    return backfill_statements(tables, STATEMENT_ACCOUNT, STATEMENT_FIRST_DAY, STATEMENT_LAST_DAY,
                               work_dir(spark, "eod_statement_backfill"))
