"""One-to-one matching and account networks against plain computations.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from banklens import runs
from banklens.plans.matching import ledger_side, match_one_to_one, statement_side
from banklens.plans.networks import related_account_groups
from banklens.sources.tables import read_tables

FILE = "reference string, value_date date, amount decimal(18,0), drcr string"
ENTRY = "trans_ser_num bigint, entry_ser_num int, trx_date date, amount decimal(18,0), drcr string"


def plain_matching(files, entries, days=5):
    """Each statement row takes the first fitting entry still free."""
    free, out = sorted(entries, key=lambda e: (e[2], e[0], e[1])), []
    for ref, value, amount, drcr in sorted(files, key=lambda f: (f[1], f[0] or "")):
        hit = next((e for e in free if e[3] == amount and e[4] == drcr and abs((e[2] - value).days) <= days), None)
        if hit:
            free.remove(hit)
        out.append(("matched" if hit else "file_only", ref, value, *(hit[:3] if hit else (None,) * 3), drcr, amount))
    return Counter(out + [("ledger_only", None, None, *e[:3], e[4], e[3]) for e in free])


def test_matching_equals_the_plain_choice(spark):
    pick = random.Random(5)
    day = lambda: dt.date(2024, 11, 1) + dt.timedelta(days=pick.randrange(40))
    amount = lambda: Decimal(pick.choice([100] * 6 + [7, 8, 9]))  # one amount holds most rows
    files = [(pick.choice([f"R{pick.randrange(900)}", None, ""]), day(), amount(), pick.choice("CCD")) for _ in range(400)]
    entries = [(n, pick.randrange(3), day(), amount(), pick.choice("CCD")) for n in range(420)]
    got = match_one_to_one(spark.createDataFrame(files, FILE), spark.createDataFrame(entries, ENTRY))
    # a missing and an empty reference have the same place in the order, so they are compared as one
    plain = plain_matching([(r or "", *x) for r, *x in files], entries)
    assert Counter((r[0], None if r[0] == "ledger_only" else r[1] or "", *r[2:]) for r in map(tuple, got.collect())) == plain


def test_matching_keeps_rows_without_partner(spark):
    day = dt.date(2024, 11, 20)
    files = [("A", day, Decimal(5), "C"), ("A", day, Decimal(5), "C"), ("B", None, Decimal(5), "C"), ("C", day, None, "C")]
    entries = [(1, 1, day - dt.timedelta(days=5), Decimal(5), "C"), (2, 1, day + dt.timedelta(days=6), Decimal(5), "C"), (3, 1, day, Decimal(5), "D")]
    f, e = spark.createDataFrame(files, FILE), spark.createDataFrame(entries, ENTRY)
    assert sorted((r.status, r.reference or "", r.trans_ser_num or 0) for r in match_one_to_one(f, e).collect()) == [
        ("file_only", "A", 0), ("file_only", "B", 0), ("file_only", "C", 0), ("ledger_only", "", 2), ("ledger_only", "", 3), ("matched", "A", 1)]
    assert match_one_to_one(f.limit(0), e).count() == 3 and match_one_to_one(f, e.limit(0)).count() == 4


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_statement_matching_of_a_month(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    run = runs.statement_run(spark, path, first=runs.STATEMENT_FIRST_DAY, last=runs.STATEMENT_LAST_DAY)
    files = [tuple(r) for r in statement_side(run.file_rows).collect()]
    entries = [tuple(r) for r in ledger_side(run.tables["ledger_entry"], run.context, runs.STATEMENT_FIRST_DAY, runs.STATEMENT_LAST_DAY).collect()]
    got = Counter(tuple(r) for r in runs.statement_ledger_matching(spark, path).collect())
    assert got == plain_matching(files, entries)
    assert tables == "odd" or any(r[0] == "matched" for r in got)


def plain_groups(accounts, shown, ledger, agreements, least=2):
    usual = {a for a, _ in accounts} - {a for _, a in agreements}
    group = {a: {a} for a in usual}

    def join(a, b):
        if a in usual and b in usual and group[a] is not group[b]:
            merged = group[a] | group[b]
            group.update(dict.fromkeys(merged, merged))
    owners, legs, pairs = {}, {}, {}
    for _, account, _, owner in shown:
        owners.setdefault(owner, []).append(account)
    for account, number, flag in ledger:
        legs.setdefault(number, []).append((account, flag == "1"))
    for own in owners.values():
        own = [a for a in own if a in usual]
        for a in own:
            join(own[0], a)
    for number, both in legs.items():
        for a, debit in both:
            for b, other in both:
                if debit and not other and a != b:
                    pairs.setdefault(frozenset((a, b)), set()).add(number)
    for pair, numbers in pairs.items():
        if len(numbers) >= least:
            join(*pair)
    return {a: (min(g), len(g)) for a, g in group.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_account_groups_equal_plain_merging(spark, data_root, tables):
    t = read_tables(spark, f"{data_root}/{tables}", "deposit_account", "profits_account", "ledger_entry", "cp_agreement")
    t["ledger_entry"] = t["ledger_entry"].select("fk_deposit_accoacc", "trans_ser_num", "debit_credit_flag")
    got = related_account_groups(*t.values()).collect()
    assert {r.account_number: (r.group_id, r.group_accounts) for r in got} == plain_groups(*[[tuple(r) for r in x.collect()] for x in t.values()])
    assert len({r.account_number for r in got}) == len(got)


def test_account_groups_by_hand(spark):
    accounts = spark.createDataFrame([(n, 1) for n in range(1, 10)], "account_number bigint, fk_currencyid_curr int")
    shown = spark.createDataFrame([("a", 9, None, 70), ("b", 2, None, 70), ("c", 5, None, 70), ("d", 77, None, 70), ("e", 1, None, 80), ("f", 8, None, 80)],
                                  "account_number string, dep_acc_number bigint, secondary_acc string, cust_id bigint")
    moves = [(10, 5, 4), (11, 4, 5), (12, 4, 3), (13, 6, 1), (14, 6, 1), (15, 1, 7), (16, 1, 7)]  # 4 to 3 once only; 1 is a settlement account
    legs = [leg for n, a, b in moves for leg in ((a, n, "1"), (b, n, None))]
    ledger = spark.createDataFrame(legs, "fk_deposit_accoacc bigint, trans_ser_num bigint, debit_credit_flag string")
    agreements = spark.createDataFrame([(61, 1), (62, None)], "cp_agreement_no bigint, tp_dep_account_no bigint")
    got = {r.account_number: (r.group_id, r.group_accounts) for r in related_account_groups(accounts, shown, ledger, agreements).collect()}
    assert got == {2: (2, 4), 4: (2, 4), 5: (2, 4), 9: (2, 4), 3: (3, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1)}
    assert related_account_groups(accounts.limit(0), shown, ledger, agreements).count() == 0
