"""The statement and its reconciliation on a small hand-made core-banking fixture whose
expected file was written by hand.  All accounts, names and references are made up for the
test."""

import datetime as dt
from decimal import Decimal

import pytest

from banklens.plans import statement
from banklens.sources.tables import SCHEMAS

D = dt.date(2024, 3, 5)
PREV = dt.date(2024, 3, 4)
LABEL = "ACME SAVINGS C"       # 14 characters


def _ts(h, m):
    return dt.datetime(2024, 3, 5, h, m, 0)


def _ledger(fk, ser, sn, unit, usr, prev, amt, flag, cheque, comment, c1=None, c2=None, ts=None, day=D):
    return (fk, ser, 1, day, unit, usr, sn, day, ts, Decimal(prev), Decimal(amt), flag, "0", cheque, 4101, 7,
            comment, c1, c2, None, None)


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "cp_agreement": [(61, 100), (10084, 200)],
        "deposit_account": [(100, 1), (200, 1), (300, 1)],
        "currency_code": [(1, "KES")],
        "profits_account": [("P100", 100, "0", 1), ("P200", 200, "0", 2), ("P200S", 200, "1", 2),
                            ("P300", 300, None, 3)],
        "bank_customer": [(1, "ALPHA")],
        "bank_parameters": [(LABEL,)],
        "ledger_entry": [
            _ledger(200, 1, 501, 10, "U1", "1000.00", "100.50", "2", 0, "PRN00000000001", ts=_ts(9, 0)),
            _ledger(200, 2, 502, 10, "U1", "1100.50", "49.50", "2", None, "PRN00000000002", c1="X", ts=_ts(9, 5)),
            _ledger(200, 3, 503, 11, "U2", "1150.00", "200.00", "1", 123456, "ACME SAVINGS CHARGES", ts=_ts(9, 10)),
            _ledger(200, 4, 504, 11, "U2", "950.00", "10.25", "2", 0, "SALARY  ", ts=_ts(9, 20)),
            _ledger(200, 5, 505, 11, "U2", "960.25", "1.00", "1", 0, "OLD", ts=dt.datetime(2024, 3, 4, 9), day=PREV),
            _ledger(300, 6, 506, 11, "U2", "1.00", "1.00", "2", 0, "OTHER", ts=_ts(9, 30)),
        ],
        "trx_recording": [(D, 10, "U1", 501, 9001), (D, 10, "U1", 502, 9002)],
        "ol_collection": [("DR1", 10084, "REF  PAYMENT ONE", D, 10, "U1", 9001),
                          ("DR1", 10084, "REF  PAYMENT ONE", D, 10, "U1", 9001),   # sent twice
                          ("DR2", 10084, "ABC", D, 10, "U1", 9002)],
    }
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


@pytest.fixture(scope="module")
def run(spark, tables):
    return statement.StatementRun(tables, "P200", statement.days_between(spark, D, D))


def test_context_skips_secondary_numbers_and_keeps_missing_owner(run):
    got = sorted((r.account_number, r.dep_acc_number, r.surname, r.currency_code) for r in run.context.collect())
    assert got == [("P100", 100, "ALPHA", "KES"), ("P200", 200, None, "KES")]


def test_entries_repeat_per_repeated_record_and_are_numbered(run):
    got = sorted((r.seq_no, r.cnt, r.bank_transaction_number, r.trans_ser_num, r.narration, r.transaction_narration)
                 for r in run.entries.collect())
    assert got == [(1, 3, "DR1", 1, "I", "PAYMENT ONE"), (2, 3, "DR1", 1, "I", "PAYMENT ONE"),
                   (3, 3, "DR2", 2, "I", None)]


def test_unmatched_entries(run):
    got = [(r.trans_ser_num, r.bank, r.comments) for r in run.unmatched.collect()]
    # PRN comments match detail rows, the comment starting with the bank label matches the header
    assert got == [(4, "SALARY      ", "SALARY      ")]


def test_trailer_closing_and_file_date(run):
    assert run.trailer_count.first().trailer_count == 3
    assert run.closing.first().closing_balance == Decimal("960.25")
    assert run.file_date.first().file_date == "05032024"


def test_statement_file_lines(run):
    got = sorted((r.section, r.line) for r in run.lines.collect())
    assert got == sorted([
        (1, "H,CRDB,ACME SAVINGS C,P100,ALPHA,20240305,1000.00,KES"),
        (1, "H,CRDB,ACME SAVINGS C,P200,,20240305,1000.00,KES"),
        (2, "D,DR1,PRN00000000001,,101,C,20240305,20240305,I"),
        (2, "D,DR2,PRN00000000002,,50,C,20240305,20240305,I"),
        (3, "D,202403054,SALARY,,10,C,20240305,20240305"),
        (4, "T,3,960.25,20240305"),
    ])


def test_day_without_postings_still_has_header_and_trailer(spark, tables):
    day = dt.date(2024, 3, 6)
    lines = statement.StatementRun(tables, "P200", statement.days_between(spark, day, day)).lines
    got = sorted((r.section, r.line) for r in lines.collect())
    assert got == [(1, "H,CRDB,ACME SAVINGS C,P100,ALPHA,20240306,,KES"),
                   (1, "H,CRDB,ACME SAVINGS C,P200,,20240306,,KES"),
                   (4, "T,0,,20240306")]


@pytest.mark.parametrize("parameters, entries", [(0, 3), (1, 3), (2, 6)])
def test_each_detail_parameter_repeats_the_entries(spark, tables, run, parameters, entries):
    table = spark.createDataFrame([("DETAIL", str(i)) for i in range(parameters)], "parameter_type string, short_description string")
    got = statement.collection_entries(tables, run.context, statement.days_between(spark, D, D), detail_parameters=table).collect()
    assert sorted(r.seq_no for r in got) == list(range(1, entries + 1))
    assert {r.cnt for r in got} == {entries}


def test_statement_day_is_the_day_before():
    assert statement.previous_day(dt.date(2024, 3, 1)) == dt.date(2024, 2, 29)
    assert statement.previous_day(dt.date(2025, 1, 1)) == dt.date(2024, 12, 31)
    assert statement.previous_day() < dt.date.today()
