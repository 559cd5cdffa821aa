"""Streaming jobs on two small arrival files built by the test (all values made up): the second
file repeats a line of the first, holds an invalid line and a late ledger entry.  Each job runs
once per file from the same checkpoint, as after a stop and restart."""

import datetime as dt
import os
from decimal import Decimal

from banklens.sources.tables import SCHEMAS
from banklens.streaming import feed as feed_stream
from banklens.streaming import ledger as ledger_stream


def _ts(d, h):
    return dt.datetime(2024, 5, d, h, 0, 0)


FEED_1 = [("T1", "C1", "PUNE", 100.0, "2024-05-01", "09:10:00", 5.0, 30, _ts(1, 10)),
          ("T2", "C2", "PUNE", 50.0, "2024-05-01", "09:40:00", 7.0, 41, _ts(1, 11)),
          ("T3", "C1", None, 95.0, "2024-05-01", "10:05:00", None, 30, _ts(1, 12))]
FEED_2 = [("T3", "C1", None, 95.0, "2024-05-01", "10:05:00", None, 30, _ts(1, 12)),     # copy of a line
          ("T4", None, "DELHI", None, "2024-02-30", "10:00:00", 1.0, None, _ts(2, 9)),   # impossible date
          ("T5", "C2", "PUNE", 60.0, "2024-05-02", "23:59:59", 2.0, 41, _ts(2, 10))]


def _stream(spark, table, folder):
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)


def _add_file(spark, rows, table, folder, name):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(folder, "_tmp", name))
    tmp = os.path.join(folder, "_tmp", name)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_feed_stream_ingest_and_hourly_counts(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    counts, ck2 = str(tmp_path / "counts"), str(tmp_path / "ck2")
    os.makedirs(src)
    for i, rows in enumerate([FEED_1, FEED_2]):
        _add_file(spark, rows, "bank_txn", src, f"f{i}")
        for q in feed_stream.start_feed_ingest(_stream(spark, "bank_txn", src), out, ck, available_now=True):
            q.awaitTermination()
        feed_stream.start_hourly_counts(_stream(spark, "bank_txn", src), counts, ck2,
                                        available_now=True).awaitTermination()
    clean = spark.read.parquet(f"{out}/clean")
    assert sorted(r.transaction_id for r in clean.collect()) == ["T1", "T2", "T3", "T5"]
    t5 = clean.where("transaction_id = 'T5'").first()
    assert (t5.transaction_month, t5.day_of_week, t5.transaction_hour) == ("2024-05", 3, 23)
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.transaction_id, r.reason) for r in bad] == [("T4", "bad_date")]
    got = sorted((r.transaction_date.isoformat(), r.hour, r.total_transactions)
                 for r in spark.read.parquet(counts).collect())
    # every line counts, the copy included; the impossible date does not
    assert got == [("2024-05-01", 9, 2), ("2024-05-01", 10, 2), ("2024-05-02", 23, 1)]
    # a line loaded nine days before the newest one is kept, another copy of an old line is not
    late = ("T9", *FEED_1[0][1:-1], FEED_1[0][-1] - dt.timedelta(days=9))
    _add_file(spark, [late, FEED_1[0]], "bank_txn", src, "f9")
    for q in feed_stream.start_feed_ingest(_stream(spark, "bank_txn", src), out, ck, available_now=True):
        q.awaitTermination()
    assert sorted(r.transaction_id for r in spark.read.parquet(f"{out}/clean").collect()) == ["T1", "T2", "T3", "T5", "T9"]


def test_hourly_counts_read_each_part_of_the_state_in_its_own_task(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    _add_file(spark, FEED_1, "bank_txn", src, "f0")
    q = feed_stream.start_hourly_counts(_stream(spark, "bank_txn", src), str(tmp_path / "counts"), str(tmp_path / "ck"),
                                        available_now=True)
    q.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(q.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [s.numTasks for s in stages if s]


def test_feed_stream_ingest_writes_few_files_for_each_loading_day(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    # made-up lines of 25 loading days; the second file repeats the last 15 days and adds 10 lines to each, and 5 days
    lines = [(f"T{i}-{d}", f"C{i}", "PUNE", 1.0, "2024-05-01", "09:10:00", 5.0, 30, _ts(d, 10)) for d in range(1, 31) for i in range(40)]
    day, number = lambda r: r[-1].day, lambda r: int(r[1][1:])
    first = [r for r in lines if day(r) <= 25 and number(r) < 30]
    second = [r for r in lines if day(r) > 10]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for i, rows in enumerate([first, second]):
        _add_file(spark, rows, "bank_txn", src, f"f{i}")
        for q in feed_stream.start_feed_ingest(_stream(spark, "bank_txn", src), out, ck, available_now=True):
            q.awaitTermination()
        written = [f for _, _, names in os.walk(f"{out}/clean/batch={i}") for f in names if f.endswith(".parquet")]
        assert len(written) <= len({day(r) for r in rows}) + 2 * tasks
    got = sorted(r.transaction_id for r in spark.read.parquet(f"{out}/clean").select("transaction_id").collect())
    assert got == sorted({r[0] for r in first + second})


def _entry(acc, ser, day, hour, prev, amt, flag):
    return (acc, ser, 1, dt.date(2024, 5, day), 1, "U", ser, dt.date(2024, 5, day), _ts(day, hour),
            Decimal(prev), Decimal(amt), flag, "0", 0, 1, 1, "x", None, None, None, None)


def test_daily_balances_revise_a_day_when_a_late_entry_arrives(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "bal"), str(tmp_path / "ck")
    os.makedirs(src)
    first = [_entry(7, 1, 1, 9, "100.00", "10.00", "2"), _entry(7, 2, 2, 9, "110.00", "5.00", "1")]
    late = [_entry(7, 3, 1, 17, "110.00", "1.00", "1"), _entry(8, 4, 2, 8, "0.00", "3.00", "2")]
    for i, rows in enumerate([first, late]):
        _add_file(spark, rows, "ledger_entry", src, f"f{i}")
        ledger_stream.start_daily_balances(_stream(spark, "ledger_entry", src), out, ck,
                                           available_now=True).awaitTermination()

    def stored():
        return sorted((r.fk_deposit_accoacc, r.trx_date.isoformat(), r.entries, r.closing_balance)
                      for r in ledger_stream.daily_balances(spark, out).collect())
    want = [(7, "2024-05-01", 2, Decimal("109.00")), (7, "2024-05-02", 1, Decimal("105.00")),
            (8, "2024-05-02", 1, Decimal("3.00"))]
    assert stored() == want
    # a stop while the last batch was written: its folder is incomplete and it was not committed
    last = max(int(n.split("=")[1]) for n in os.listdir(out) if n.startswith("batch="))
    os.rename(os.path.join(out, f"batch={last}"), str(tmp_path / "lost"))
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(ck, "commits", name)):
            os.rename(os.path.join(ck, "commits", name), str(tmp_path / name))
    assert (7, "2024-05-02", 1, Decimal("105.00")) in stored()
    ledger_stream.start_daily_balances(_stream(spark, "ledger_entry", src), out, ck,
                                       available_now=True).awaitTermination()
    assert stored() == want
