"""Core-banking jobs: the daily extract of postings, recordings and collection records, and the
end-of-day statement files (one day, or a resumable range of days)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens import fs
from banklens.plans import statement
from banklens.sources.tables import SCHEMAS

DAY_TABLES = ("ledger_entry", "trx_recording", "ol_collection")
REFERENCE_TABLES = ("deposit_account", "profits_account", "bank_customer", "currency_code",
                    "cp_agreement", "bank_parameters")
FILE_PREFIX = "COLLECTION_CRDB"


def extract_day(tables: dict[str, DataFrame], day: dt.date, out_dir: str) -> DataFrame:
    """Write the postings, recordings and collection records of ``day`` to
    ``<out_dir>/<table>/trx_date=<day>`` (re-running replaces only that day's folders) and a
    current copy of the account and reference tables; return the day's ledger rows."""
    spark = next(iter(tables.values())).sparkSession
    for name in DAY_TABLES:
        rows = tables[name].where(F.col("trx_date") == F.lit(day))
        # the day's own folder, so that a day without rows replaces an earlier extract too
        rows.drop("trx_date").write.mode("overwrite").parquet(f"{out_dir}/{name}/trx_date={day.isoformat()}")
    for name in REFERENCE_TABLES:
        tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
    cols = [f.name for f in SCHEMAS["ledger_entry"].fields]
    back = spark.read.schema(SCHEMAS["ledger_entry"]).parquet(f"{out_dir}/ledger_entry")
    return back.where(F.col("trx_date") == F.lit(day)).select(*cols)


def _day_folder(out_dir: str, day) -> str:
    return f"{out_dir}/statement_date={day.isoformat()}"


def _write_day_files(spark: SparkSession, lines: DataFrame, file_dates: DataFrame, out_dir: str) -> None:
    """Write one text file per day (lines in section order) and name it after the day's file
    date (the earliest exception date text, or the statement day when there is none).
    ``lines``: (day, section, line); ``file_dates``: (day, file_date) for the same days."""
    (lines.select(F.col("day").alias("statement_date"), "section", "line")
          .repartition("statement_date").sortWithinPartitions("statement_date", "section")
          .select("statement_date", "line")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("statement_date").text(out_dir))
    names = file_dates.select("day", F.coalesce("file_date", F.date_format("day", "ddMMyyyy")).alias("fd"))
    for row in names.collect():  # one row per written day: bounded by the day range
        folder = _day_folder(out_dir, row["day"])
        for part in fs.list_children(spark, folder):
            if part.startswith("part-"):
                fs.rename(spark, f"{folder}/{part}", f"{folder}/{FILE_PREFIX}{row['fd']}.csv")


def write_statement_file(tables: dict[str, DataFrame], account: str, day: dt.date | None, out_dir: str) -> DataFrame:
    """Build, reconcile and write the statement file of ``account`` for ``day`` (None: yesterday)
    into ``<out_dir>/statement_date=<day>/``.  Returns (section, line)."""
    day = day or statement.previous_day()
    spark = next(iter(tables.values())).sparkSession
    days = statement.days_between(spark, day, day)
    run = statement.StatementRun(tables, account, days)
    lines = run.lines.checkpoint(eager=True)
    _write_day_files(spark, lines, run.file_date, out_dir)
    return lines.select("section", "line")


def backfill_statements(tables: dict[str, DataFrame], account: str, first: dt.date, last: dt.date,
                        out_dir: str, days_per_job: int = 7, rerun: bool = False) -> DataFrame:
    """Statement files for every day from ``first`` to ``last``.

    The lines of all days come from one distributed job (each day from its own rows) and are
    checkpointed; the files are then written ``days_per_job`` days per job.  A day is complete once
    its file has its final name, so a restart skips these days and writes the others again
    (``rerun=True`` rewrites all, replacing their files).  Returns (statement_date, section,
    line) for the whole range."""
    spark = next(iter(tables.values())).sparkSession
    done = set()
    if not rerun:
        done = {n.split("=", 1)[1] for n in fs.list_children(spark, out_dir) if n.startswith("statement_date=")
                and any(f.startswith(FILE_PREFIX) for f in fs.list_children(spark, f"{out_dir}/{n}"))}
    all_days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [d for d in all_days if d.isoformat() not in done]
    run = statement.StatementRun(tables, account, statement.days_between(spark, first, last))
    lines = run.lines.checkpoint(eager=True)
    if todo:
        file_dates = run.file_date.checkpoint(eager=True)
        for i in range(0, len(todo), days_per_job):
            chunk = todo[i:i + days_per_job]
            _write_day_files(spark, lines.where(F.col("day").isin(chunk)),
                             file_dates.where(F.col("day").isin(chunk)), out_dir)
    return lines.select(F.col("day").alias("statement_date"), "section", "line")
