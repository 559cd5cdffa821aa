"""Strict parsing of the feed's text fields and the statement text formats."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from banklens.functions.parsing import day_name, real_date, time_hour, valid_time, weekday_num
from banklens.functions.text import (
    balance_after, cheque_text, csv_line, join_with_blanks, truncated_number_text, two_decimals_text,
    whole_number_text,
)


def test_real_date_accepts_only_calendar_dates(spark):
    rows = [("2024-02-29",), ("2023-02-29",), ("2024-02-30",), ("2024-13-01",), ("31/02/2024",),
            ("unknown",), ("",), (None,), ("2024-2-05",), (" 2024-02-05",), ("2024-12-31",)]
    df = spark.createDataFrame(rows, "s string").select("s", real_date("s").alias("d"))
    got = {r.s: r.d for r in df.collect()}
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert got["2024-12-31"] == dt.date(2024, 12, 31)
    for bad in ["2023-02-29", "2024-02-30", "2024-13-01", "31/02/2024", "unknown", "", None,
                "2024-2-05", " 2024-02-05"]:
        assert got[bad] is None, bad


def test_hour_and_valid_time(spark):
    rows = [("08:59:59",), ("09:00:00",), ("20:59:59",), ("21:00:00",), ("9h30",), ("x",), ("",),
            (None,), ("--:--:--",), ("24:00:00",), ("7:05:00",), ("23:60:00",)]
    df = spark.createDataFrame(rows, "t string").select("t", time_hour("t").alias("h"), valid_time("t").alias("v"))
    got = {r.t: (r.h, r.v) for r in df.collect()}
    assert got["08:59:59"] == (8, True)
    assert got["09:00:00"] == (9, True)
    assert got["21:00:00"] == (21, True)
    assert got["7:05:00"] == (7, False)       # one-digit hour counts for the hour, not as HH:mm:ss
    assert got["24:00:00"] == (None, False)
    assert got["23:60:00"] == (23, False)
    for bad in ["9h30", "x", "", None, "--:--:--"]:
        assert got[bad] == (None, False), bad


def test_weekday_numbers_and_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 11, 4),), (dt.date(2024, 11, 10),)], "d date")
    got = df.select(weekday_num("d").alias("n")).select("n", day_name("n").alias("name")).collect()
    assert [(r.n, r.name) for r in got] == [(0, "Monday"), (6, "Sunday")]


def test_statement_number_formats(spark):
    df = spark.createDataFrame([(Decimal("123.50"), Decimal("-123.50"), Decimal("2439298.39"))],
                               "a decimal(18,2), b decimal(18,2), c decimal(18,2)")
    r = df.select(whole_number_text("a").alias("wa"), whole_number_text("b").alias("wb"),
                  truncated_number_text("a").alias("ta"), truncated_number_text("b").alias("tb"),
                  two_decimals_text("c").alias("c2")).first()
    assert (r.wa, r.wb) == ("124", "-124")       # half away from zero
    assert (r.ta, r.tb) == ("123", "-123")       # toward zero
    assert r.c2 == "2439298.39"


def test_cheque_flag_balance_and_comments(spark):
    df = spark.createDataFrame(
        [(0, "1", Decimal("10.00"), Decimal("3.00"), "A", None, "", None, "E"),
         (123456, "2", Decimal("10.00"), Decimal("3.00"), None, None, None, None, None),
         (None, None, Decimal("10.00"), Decimal("3.00"), "x", "y", "z", "w", "v")],
        "chq bigint, flag string, prev decimal(18,2), amt decimal(18,2), c0 string, c1 string, c2 string, "
        "c3 string, c4 string")
    got = df.select(cheque_text("chq").alias("chq"), balance_after("prev", "amt", "flag").alias("bal"),
                    join_with_blanks("c0", "c1", "c2", "c3", "c4").alias("cm")).collect()
    assert [r.chq for r in got] == [None, "123456", None]
    assert [r.bal for r in got] == [Decimal("7.00"), Decimal("13.00"), Decimal("13.00")]
    assert [r.cm for r in got] == ["A    E", "    ", "x y z w v"]


def test_csv_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("a", "b,c", 'say "hi"', None, None), ("T", "1", None, None, None),
                                ("x", "line\nbreak", "", "y", None)],
                               "a string, b string, c string, d string, e string")
    got = [r.line for r in df.select(csv_line("a", "b", "c", "d", "e").alias("line")).collect()]
    assert got == ['a,"b,c","say ""hi"""', "T,1", 'x,"line\nbreak",,y']


def test_parsing_stays_in_the_jvm(spark):
    df = spark.range(3).select(F.lit("2024-01-05").alias("s")).select(real_date("s"), time_hour("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_quarantine_reasons(spark):
    from banklens.plans.feed import clean_lines, quarantined_lines
    from banklens.sources.tables import SCHEMAS
    # made-up feed lines for the test
    rows = [("A", None, None, None, "2024-01-05", "09:00:00", None, None, dt.datetime(2024, 1, 5, 10)),
            ("B", "C1", "X", 1.0, "2024-02-30", "09:00:00", 1.0, 20, dt.datetime(2024, 1, 5, 10)),
            ("C", "C1", "X", 1.0, "2024-01-05", "9h30", 1.0, 20, dt.datetime(2024, 1, 5, 10)),
            ("D", "C1", "X", 1.0, None, None, 1.0, 20, dt.datetime(2024, 1, 5, 10))]
    df = spark.createDataFrame(rows, SCHEMAS["bank_txn"])
    got = {r.transaction_id: r.reason for r in quarantined_lines(df).collect()}
    assert got == {"B": "bad_date", "C": "bad_time", "D": "bad_date,bad_time"}
    clean = clean_lines(df).collect()
    assert [(r.transaction_id, r.transaction_hour, r.day_of_week) for r in clean] == [("A", 9, 4)]


def test_text_with_a_final_line_break_is_no_date_or_time(spark):
    df = spark.createDataFrame([("2024-05-01\n", "09:00:00\n"), ("2024-05-01", "09:00:00")], "d string, t string")
    assert [tuple(r) for r in df.select(real_date("d").isNotNull(), valid_time("t")).collect()] == [(False, False), (True, True)]
