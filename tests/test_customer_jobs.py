"""Customer scores, forecast, unusual amounts, monthly statements and town spellings, by hand-made rows
and plain computations; one customer or account holds most rows.  All lines are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from banklens import runs
from banklens.plans.ledger import account_monthly_statements
from banklens.plans.locations import location_spelling_map
from banklens.plans.monitoring import txn_unusual_amounts
from banklens.plans.scores import customer_rfm_scores, customer_value_forecast
from banklens.sources.tables import SCHEMAS, read_table


def feed(spark, lines):
    """Lines of (customer, date text, amount, location)."""
    rows = [(f"T{i}" if c != "no id" else None, c, loc, None, d, "10:00:00", a, None, dt.datetime(2025, 1, 1)) for i, (c, d, a, loc) in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["bank_txn"])


def test_rfm_scores_equal_plain_counts(spark):
    pick = random.Random(1)
    day = lambda n: str(dt.date(2024, 1, 1) + dt.timedelta(days=n))
    lines = [("hot", day(pick.randrange(300)), 1.0, None) for _ in range(3000)]
    lines += [(f"C{pick.randrange(120)}", day(pick.randrange(300)), pick.choice([None, 5.25, 10.0, 99.9]), None) for _ in range(500)]
    lines += [("undated", "2024-02-30", 3.0, None), ("no id", day(3), 4.0, None), (None, day(330), 1.0, None)]
    stats = {}
    for c, d, a, _ in lines:
        if c is not None:
            s = stats.setdefault(c, [None, 0, Decimal(0)])
            if d != "2024-02-30":
                s[0] = max(s[0] or "", d)
            s[1] += c != "no id"
            s[2] += Decimal(str(a or 0))
    age = lambda d: None if d is None else (dt.date(2024, 1, 1) + dt.timedelta(days=330) - dt.date.fromisoformat(d)).days
    rows = {c: (age(d), f, float(m)) for c, (d, f, m) in stats.items()}
    worth = [lambda r: -r[0] if r[0] is not None else -1e9, lambda r: r[1], lambda r: r[2]]
    score = lambda r, w: 1 + 5 * sum(w(x) < w(r) for x in rows.values()) // len(rows)
    expected = {c: (*r, *(score(r, w) for w in worth)) for c, r in rows.items()}
    assert {r.customer_id: tuple(r)[1:] for r in customer_rfm_scores(feed(spark, lines)).collect()} == expected
    assert customer_rfm_scores(feed(spark, [])).collect() == []


def test_unusual_amounts_by_hand(spark):
    usual = [("A", f"2024-03-0{i}", 10.0, None) for i in range(1, 6)]
    lines = usual + [
        ("A", "2024-03-06", 100.0, None),   # exactly ten times the mean: not above
        ("A", "2024-05-30", 100.01, None),  # 2024-03-01 is 90 days back and counts; the mean is 25
        ("A", "2024-06-02", 450.0, None),   # three usual days, 100 and 100.01 are left in 90 days
        ("B", "2024-03-06", 9999.0, None), ("C", "2024-3-6", 9999.0, None), (None, "2024-03-06", 9999.0, None)]
    assert txn_unusual_amounts(feed(spark, lines)).collect() == []
    more = lines + [("A", "2024-03-06", 100.01, None), ("A", "2024-03-07", 10_000.0, None)]
    got = txn_unusual_amounts(feed(spark, more)).collect()
    assert sorted((str(r.transaction_date), r.transaction_amount, r.history_lines, round(r.usual_amount, 6)) for r in got) == [
        ("2024-03-06", 100.01, 5, 10.0), ("2024-03-07", 10000.0, 7, round(250.01 / 7, 6))]


def test_monthly_statement_carries_balances_over_quiet_months(spark):
    entry = lambda acc, day, n, before, amount, flag: {
        "fk_deposit_accoacc": acc, "trx_date": dt.date.fromisoformat(day), "trans_ser_num": n, "entry_ser_num": 1,
        "trx_timestamp": dt.datetime.fromisoformat(day), "prev_acc_balance": Decimal(before), "entry_amount": Decimal(amount), "debit_credit_flag": flag}
    names = list(entry(1, "2024-01-01", 1, 0, 0, "1"))
    rows = [entry(1, "2024-01-30", 1, 100, 50, "2"), entry(1, "2024-01-30", 2, 150, 20, "1"), entry(1, "2024-04-01", 3, 130, 30, None),
            entry(2, "2024-04-02", 4, 7, 1, "1")]
    kinds = ", ".join(f"`{n}` {SCHEMAS['ledger_entry'][n].dataType.simpleString()}" for n in names)
    got = account_monthly_statements(spark.createDataFrame([tuple(r[n] for n in names) for r in rows], kinds)).collect()
    assert sorted((r.fk_deposit_accoacc, r.month, *(float(x) for x in tuple(r)[2:])) for r in got) == [
        (1, "2024-01", 100, 2, 20, 50, 130, 130), (1, "2024-02", 130, 0, 0, 0, 130, 130), (1, "2024-03", 130, 0, 0, 0, 130, 130),
        (1, "2024-04", 130, 1, 0, 30, 160, 160), (2, "2024-04", 7, 1, 1, 0, 6, 6)]


def test_towns_share_one_spelling(spark):
    typed = ["PUNE"] * 3 + ["pune", " Pune\u00a0", "PUNÉ", "New  Delhi", "NEW DELHI", "BENGALURU", "BANGALORE", "", None]
    got = {r.cust_location: (r.town, r.lines) for r in location_spelling_map(feed(spark, [("C", "x", 1.0, t) for t in typed])).collect()}
    assert got == {"PUNE": ("PUNE", 3), "pune": ("PUNE", 1), " Pune\u00a0": ("PUNE", 1), "PUNÉ": ("PUNE", 1), "New  Delhi": ("NEW DELHI", 1),
                   "NEW DELHI": ("NEW DELHI", 1), "BENGALURU": ("BENGALURU", 1), "BANGALORE": ("BANGALORE", 1), "": ("", 1)}


def test_forecast_beats_the_mean_and_ignores_the_future(spark, data_root):
    txn = read_table(spark, f"{data_root}/sf0.1", "bank_txn")
    rows = customer_value_forecast(txn).collect()
    mean = sum(r.actual_amount for r in rows) / len(rows)
    error = sum((r.predicted_amount - r.actual_amount) ** 2 for r in rows)
    assert len(rows) > 1000 and all(r.predicted_amount >= 0 for r in rows)
    assert error <= 0.9 * sum((mean - r.actual_amount) ** 2 for r in rows)


def test_forecast_reads_no_amount_after_the_cutoff(spark):
    day = lambda n: str(dt.date(2024, 1, 1) + dt.timedelta(days=n))
    lines = [(f"C{i % 7}", day(i), 10.0 + i % 5, None) for i in range(300)]
    changed = [(c, d, a if d <= day(299 - 90) else 5000.0, x) for c, d, a, x in lines]
    first, second = ({r.customer_id: r.predicted_amount for r in customer_value_forecast(feed(spark, x)).collect()} for x in (lines, changed))
    assert first == second and len(first) == 7
    assert customer_value_forecast(feed(spark, [])).collect() == []
    assert len(customer_value_forecast(feed(spark, [("A", day(0), 9.0, None), ("A", day(100), None, None)])).collect()) == 1
