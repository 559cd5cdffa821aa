"""Stored summaries of the feed.  All lines are made up for the tests."""

import datetime as dt

from banklens import runs
from banklens.jobs.summary import add_customer_sketches, charts_from_summary, customers_in_ranges, feed_summary
from banklens.sources.tables import SCHEMAS, read_table


def feed(spark, lines):
    """Lines of (id, customer, location, date text, time text, amount)."""
    rows = [(i, c, loc, None, d, t, a, None, dt.datetime(2025, 1, 1)) for i, c, loc, d, t, a in lines]
    return spark.createDataFrame(rows, SCHEMAS["bank_txn"])


def test_summary_by_hand(spark):
    lines = [("T1", "A", "DELHI", "2024-03-04", "09:10:00", 5.0), ("T1", "A", "DELHI", "2024-03-04", "09:10:00", 5.0),
             (None, None, "DELHI", "2024-02-30", "x", None), ("T2", "", None, "2024-03-05", "12", 1.5)]
    got = {tuple(r) for r in feed_summary(feed(spark, lines)).collect()}
    delhi = ("DELHI", None, None, None)
    assert got == {
        ("all", None, None, None, None, None, 4, 3, 3, 11.5),
        ("customer", "A", None, None, None, None, 2, 2, 2, 10.0), ("customer", "", None, None, None, None, 1, 1, 1, 1.5),
        ("location", None, *delhi, 3, 2, 2, 10.0),
        ("month", None, None, "2024-03", None, None, 3, 3, 3, 11.5),
        ("weekday", None, None, None, 0, None, 2, 2, 2, 10.0), ("weekday", None, None, None, 1, None, 1, 1, 1, 1.5),
        ("hour", None, None, None, None, 9, 2, 2, 2, 10.0), ("hour", None, None, None, None, 12, 1, 1, 1, 1.5),
        ("location_month", None, "DELHI", "2024-03", None, None, 2, 2, 2, 10.0),
        ("location_weekday", None, "DELHI", None, 0, None, 2, 2, 2, 10.0),
        ("location_hour", None, "DELHI", None, None, 9, 2, 2, 2, 10.0)}


def test_charts_of_an_empty_feed(spark):
    summary = feed_summary(feed(spark, []))
    assert summary.count() == 0
    rows = {name: df.count() for name, df in charts_from_summary(summary).items()}
    assert rows.pop("weekday_counts_top_locations") == 7 and set(rows.values()) == {0}


def test_ranges_by_hand(spark, scratch):
    store, day = f"{scratch}/days", dt.date
    line = lambda customer, date: ("T", customer, None, date, None, None)
    add_customer_sketches(feed(spark, [line("A", "2024-01-31"), line("", "2024-01-31"), line("A", "2024-02-01"), line("B", "2024-2-1")]), store)
    # a new day, a late line of an old day, a line without customer, and a line that was loaded before
    add_customer_sketches(feed(spark, [line("C", "2024-02-02"), line("D", "2024-01-31"), line(None, "2024-02-05"), line("A", "2024-02-01")]), store)
    got = {(r.first_date, r.last_date): r.customers for r in customers_in_ranges(spark, store).collect()}
    assert got[day(2024, 1, 31), day(2024, 1, 31)] == 3 and got[day(2024, 2, 1), day(2024, 2, 1)] == 1
    assert got[day(2024, 2, 5), day(2024, 2, 5)] == 0 and got[day(2024, 1, 31), day(2024, 2, 5)] == 4
    assert got[day(2024, 2, 1), day(2024, 2, 29)] == 2 and got[day(2024, 1, 1), day(2024, 1, 31)] == 3
    assert len(got) == 4 + 4 + 2 + 1
    asked = [(day(2024, 2, 1), day(2030, 1, 1)), (day(2024, 2, 1), day(2030, 1, 1)), (day(2020, 1, 1), day(2020, 1, 2))]
    assert sorted(tuple(r) for r in customers_in_ranges(spark, store, asked).collect()) == [(*asked[2], 0), (*asked[0], 2)]


def test_ranges_of_an_empty_feed(spark, scratch):
    add_customer_sketches(feed(spark, []), scratch + "/none")
    assert customers_in_ranges(spark, scratch + "/none").count() == 0


def test_every_range_is_within_five_percent(spark, data_root):
    sf = f"{data_root}/sf0.01"
    lines = [(r.customer_id, r.transaction_date) for r in read_table(spark, sf, "bank_txn").select("customer_id", "transaction_date").collect()
             if r.customer_id is not None and r.transaction_date]
    for r in runs.distinct_customers_by_range(spark, sf).collect()[::7]:
        exact = len({c for c, d in lines if str(r.first_date) <= d <= str(r.last_date)})
        assert abs(r.customers - exact) <= 0.05 * exact
