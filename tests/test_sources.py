"""Delimited-text readers and exports."""

import datetime as dt
import os

import pytest

from banklens.jobs.export import RETIREMENT_HEADINGS, export_csv
from banklens.jobs.feed import import_feed_files
from banklens.plans import workforce
from banklens.sources.delimited import read_feed_csv, read_roster_csv, strip_column_names
from banklens.sources.jdbc import jdbc_options
from banklens.sources.tables import SCHEMAS


def test_feed_csv_maps_headings_tokens_and_types(spark, scratch):
    # made-up export lines for the test, with "no value" spellings and a bad number
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w") as f:
        f.write("TransactionID,CustomerID,CustLocation,CustAccountBalance,TransactionDate,TransactionTime,"
                "TransactionAmount (INR),CustAge\n")
        f.write("T1,C1,MUMBAI,100.5,2024-01-05,09:00:00,25.00,31\n")
        f.write("T2,NA,  ,nan,unknown,x,abc,NULL\n")
        f.write(",C3,delhi ,N/A,,,-3.7,\n")
    df = read_feed_csv(spark, path)
    assert df.schema == SCHEMAS["bank_txn"]
    rows = sorted(df.collect(), key=lambda r: r.transaction_id or "")
    assert rows[0].transaction_id is None and rows[0].cust_location == "delhi " and rows[0].transaction_amount == -3.7
    assert rows[1].customer_id == "C1" and rows[1].cust_account_balance == 100.5 and rows[1].cust_age == 31
    assert rows[2].customer_id is None and rows[2].cust_location == "  " and rows[2].transaction_amount is None
    assert rows[2].transaction_date == "unknown" and rows[2].loaded_at is None


def test_feed_files_with_different_headers_and_quoted_texts(spark, scratch):
    # made-up export lines for the test
    files = {"a.csv": 'TransactionID,CustomerID,CustLocation,TransactionAmount (INR),CustAge\n'
                      'T1,C1,"NEAR ""OLD"" MILL,\n2ND FLOOR",1.5,44\nT2,C2, ,2,none\nT2,C2, ,2,none\n',
             "b.csv": '\ufeffCustomerID,TransactionID, TransactionAmount (INR) ,Branch,CustLocation\r\nC3,T3,7,x,NA\r\nC4,T4,8,x, NA\r\n',
             "c.csv": "TransactionID,CustomerID\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    table = import_feed_files(spark, scratch + "/*.csv", scratch + "/table")
    assert table.columns == [c for c in SCHEMAS["bank_txn"].names if c != "loaded_at"]
    got = table.select("transaction_id", "customer_id", "cust_location", "transaction_amount", "cust_age", "transaction_date").collect()
    assert sorted(map(tuple, got)) == [
        ("T1", "C1", 'NEAR "OLD" MILL,\n2ND FLOOR', 1.5, 44, None), ("T2", "C2", " ", 2.0, None, None), ("T2", "C2", " ", 2.0, None, None),
        ("T3", "C3", None, 7.0, None, None), ("T4", "C4", " NA", 8.0, None, None)]


def test_headers_anywhere_and_wide_files(spark, scratch):
    # made-up export lines for the test: a line before the header, headers that come again, files wider than the limit
    far = ",".join(f"x{i}" for i in range(50))
    files = {"again.csv": "T0,C0\nTransactionID,CustomerID\nT1,C1\n\nT2\n,C3\nBranch,CustomerID,TransactionID\nCustomerID,C4\n",
             "wide.csv": f'CustomerID,TransactionID,{far}\nC5,T5,{far},"a ""b"" \nCustomerID,TransactionID"\nC6,T6,{far},"","c\nd"\n'}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    got = [tuple(r) for r in read_feed_csv(spark, scratch).select("transaction_id", "customer_id").collect()]
    assert sorted(got, key=str) == sorted([("T0", "C0"), ("T1", "C1"), ("T2", None), (None, "C3"), ("CustomerID", "C4"),
                                           ("T5", "C5"), ("T6", "C6")], key=str)


def test_lines_are_parsed_up_to_the_last_known_heading_and_not_shuffled(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("Branch,TransactionID,CustomerID,Remark\nx,T1,C1,y\n")
    plan = read_feed_csv(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_0:string,_1:string,_2:string>" in plan
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_file_without_header_is_an_error(spark, scratch):
    with open(os.path.join(scratch, "bare.csv"), "w") as f:
        f.write("T1,C1,PUNE\n")
    with pytest.raises(Exception, match="no header row"):
        read_feed_csv(spark, scratch).collect()


def test_roster_csv_and_report_export(spark, scratch):
    # made-up staff sheet for the test
    path = os.path.join(scratch, "staff.csv")
    with open(path, "w") as f:
        f.write("EMP_NUMBER,RANK,Gender,Location,Designation,LOC_NAME,Age,Date_Joined,DATE_JOINED_GROUP,"
                "EmploymentType,Sections\n")
        f.write("E1,Supervisor,F,PUNE,Lead,WEST,40.5,2010-03-01,,PERMANENT,\n")
        f.write("E2,Team Lead,M,PUNE,Lead,WEST,NA,2012-07-15,2012-01-01,,Retail\n")
    roster = read_roster_csv(spark, path)
    assert roster.schema == SCHEMAS["staff_roster"]
    r = {x.emp_number: x for x in roster.collect()}
    assert r["E1"].age == 40.5 and r["E1"].date_joined == dt.date(2010, 3, 1) and r["E1"].sections is None
    assert r["E2"].age is None and r["E2"].date_joined_group == dt.date(2012, 1, 1)
    out = os.path.join(scratch, "report")
    export_csv(workforce.staff_retirement_report(roster), out, RETIREMENT_HEADINGS)
    (name,) = [n for n in os.listdir(out) if n.endswith(".csv")]
    lines = open(os.path.join(out, name)).read().splitlines()
    assert lines[0] == "Rank,No_of_Employees,Avg_Age,Avg_Years_to_Retirement" and len(lines) == 4


def test_strip_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`ACCOUNT_NUMBER ` int, ` HEAD` int")
    assert strip_column_names(df).columns == ["ACCOUNT_NUMBER", "HEAD"]


def test_jdbc_options_partitioned_read():
    o = jdbc_options("jdbc:example://db", "LEDGER", partition_column="TRX_SN", lower_bound=1,
                     upper_bound=1000, num_partitions=8)
    assert o["dbtable"] == "LEDGER" and o["numPartitions"] == "8" and o["partitionColumn"] == "TRX_SN"


def test_jdbc_options_of_one_day():
    o = jdbc_options("jdbc:example://db", "LEDGER", day_column="TRX_DATE", day=dt.date(2024, 11, 30),
                     partition_column="TRX_SN", lower_bound=1, upper_bound=1000, num_partitions=8)
    assert o["dbtable"] == ("(SELECT * FROM LEDGER WHERE TRX_DATE >= DATE '2024-11-30' "
                            "AND TRX_DATE < DATE '2024-12-01') day_rows")
    assert o["numPartitions"] == "8"
