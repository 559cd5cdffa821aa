"""Laws and error bounds of the jobs whose output is not a single fixed table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from banklens import runs
from banklens.plans import approx, customers, dashboard
from banklens.sources.tables import read_table
from tests.compare import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_approx_thresholds_within_rank_error(spark, sf):
    r = runs.approx_high_value_threshold(spark, sf).first()
    con = duck(sf)
    totals = sorted(x[0] for x in con.execute(
        "SELECT coalesce(sum(transaction_amount), 0) FROM bank_txn WHERE customer_id IS NOT NULL "
        "GROUP BY customer_id").fetchall())
    amounts = sorted(x[0] for x in con.execute(
        "SELECT transaction_amount FROM bank_txn WHERE transaction_amount IS NOT NULL").fetchall())
    for value, vals, q in [(r.customer_threshold, totals, 0.8), (r.transaction_threshold, amounts, 0.9)]:
        m = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == value]
        assert ranks, "threshold must be a value of the set"
        assert min(abs(rk - q * m) for rk in ranks) <= 0.001 * m + 1


def test_approx_distinct_within_five_percent(spark, sf):
    got = {r.month: r.customers for r in runs.approx_distinct_customers_by_month(spark, sf).collect()}
    exact = dict(duck(sf).execute(approx.APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL).fetchall())
    assert set(got) == set(exact)
    for m, c in exact.items():
        assert abs(got[m] - c) <= 0.05 * c


def test_segments_and_shares_add_up(spark, sf):
    share = runs.high_value_segment_share(spark, sf).collect()
    assert sum(r.share for r in share) == pytest.approx(1.0)
    stats = runs.customer_value_stats(spark, sf)
    assert sum(r.customers for r in share) == stats.count()


def test_tenure_sums_to_total_of_used_lines(spark, sf):
    total = sum(r.transaction_amount for r in runs.amount_by_tenure(spark, sf).collect())
    (want,) = duck(sf).execute(
        "SELECT sum(transaction_amount) FROM bank_txn WHERE customer_id IS NOT NULL AND "
        "regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND "
        "try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL").fetchone()
    assert total == pytest.approx(want, rel=1e-9)


def test_balance_changes_telescope_per_customer(spark, sf):
    """Per customer without null balances, the changes add up to last minus first balance."""
    ch = runs.txn_balance_change(spark, sf).where(F.col("customer_id").isNotNull())
    per = ch.groupBy("customer_id").agg(F.sum("account_balance_change").alias("s"),
                                        F.count(F.when(F.col("cust_account_balance").isNull(), 1)).alias("nulls"))
    bad = per.where("nulls = 0").collect()
    from tests.compare import rows_of_duck
    from banklens.plans.feed_sql import FEED_CTE
    ends = dict((k, (a, b)) for k, a, b in rows_of_duck(duck(sf), FEED_CTE + """
        , o AS (SELECT customer_id, cust_account_balance AS bal, row_number() OVER w AS rn,
                count(*) OVER (PARTITION BY customer_id) AS n FROM t WHERE customer_id IS NOT NULL
                WINDOW w AS (PARTITION BY customer_id ORDER BY d NULLS FIRST, transaction_time NULLS FIRST,
                             transaction_id NULLS FIRST, cust_account_balance NULLS FIRST))
        SELECT customer_id, max(bal) FILTER (WHERE rn = 1), max(bal) FILTER (WHERE rn = n)
        FROM o GROUP BY customer_id"""))
    checked = 0
    for r in bad:
        first, last = ends[r.customer_id]
        if first is not None and last is not None:
            checked += 1
            assert r.s == pytest.approx(last - first, abs=1e-6)
    assert checked > 100


def test_hot_customer_split_gives_same_changes(spark, sf):
    txn = read_table(spark, sf, "bank_txn")
    a = dashboard.txn_balance_change(txn, min_hot_rows=1)
    b = dashboard.txn_balance_change(txn, min_hot_rows=10 ** 12)
    key = ["transaction_id", "customer_id", "transaction_date", "transaction_time", "cust_account_balance",
           "account_balance_change"]
    assert Counter(tuple(r) for r in a.select(*key).collect()) == Counter(tuple(r) for r in b.select(*key).collect())


def test_clusters_cover_every_customer(spark, sf):
    got = runs.customer_segment_clusters(spark, sf)
    stats = runs.customer_value_stats(spark, sf)
    assert got.count() == stats.count()
    segs = {r.segment for r in got.select("segment").distinct().collect()}
    assert segs <= set(range(4)) and len(segs) >= 2


def test_sample_is_exact_size_subset(spark, sf):
    s = runs.txn_uniform_sample(spark, sf)
    n = read_table(spark, sf, "bank_txn").count()
    assert s.count() == n - int(0.99 * n)
    assert s.exceptAll(read_table(spark, sf, "bank_txn")).count() == 0


def test_headline_matches_customer_flags(spark, sf):
    h = runs.headline_numbers(spark, sf).first()
    stats = customers.customer_value_stats(read_table(spark, sf, "bank_txn"))
    assert h.high_value_customers == stats.where("high_value_customer = 1").count()


def test_clusters_recover_separated_groups(spark):
    """Made-up customers in three clearly separated behaviour groups: k-means with k = 3 must
    put every group in its own segment."""
    rows = []
    groups = {"small": (1, 10.0), "regular": (40, 1_000.0), "large": (5, 200_000.0)}
    for g, (lines, amount) in groups.items():
        for c in range(30):
            for i in range(lines):
                rows.append((f"T{g}{c}-{i}", f"{g}{c:03d}", amount * (1 + 0.01 * ((c + i) % 5))))
    txn = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_amount double")
    txn = txn.selectExpr("*", "CAST(NULL AS string) AS transaction_date")
    got = customers.customer_segment_clusters(customers.customer_value_stats(txn), k=3).collect()
    seg_of_group = {}
    for r in got:
        seg_of_group.setdefault(r.customer_id.rstrip("0123456789"), set()).add(r.segment)
    assert all(len(s) == 1 for s in seg_of_group.values())
    assert len(set().union(*seg_of_group.values())) == 3
