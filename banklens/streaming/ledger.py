"""Per-account daily closing balances maintained while ledger entries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from banklens import fs
from banklens.functions.text import balance_after

KEY = ["fk_deposit_accoacc", "trx_date"]


REVISIONS = "fk_deposit_accoacc bigint, entries bigint, closing_balance decimal(18,2), batch bigint, trx_date date"


def write_revisions(revised: DataFrame, table_dir: str, batch: int) -> None:
    """Write the revised rows of one micro-batch to a folder of its own.

    No other batch's files are touched, so a stop at any point loses nothing: the restarted query
    replays the batch and replaces just this folder."""
    # range partitions on (day, account): a day with many accounts is written by several tasks
    (revised.repartitionByRange("trx_date", "fk_deposit_accoacc")
            .write.mode("overwrite").partitionBy("trx_date").parquet(f"{table_dir}/batch={batch}"))


def daily_balances(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row of every account and day: the revision that has seen most entries.  Filters on
    ``trx_date`` prune folders.  A table that no batch has reached yet is empty."""
    if not any(n.startswith("batch=") for n in fs.list_children(spark, table_dir)):
        return spark.createDataFrame([], REVISIONS).select(*KEY, "entries", "closing_balance")
    return (spark.read.schema(REVISIONS).parquet(table_dir).groupBy(*KEY)
                 .agg(F.max_by("closing_balance", "entries").alias("closing_balance"), F.max("entries").alias("entries"))
                 .select(*KEY, "entries", "closing_balance"))


def start_daily_balances(entries: DataFrame, out_dir: str, checkpoint_dir: str, *,
                         available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Stream of ledger entries -> (account, day, entries, closing balance), where the closing
    balance is the balance after posting of the day's last entry by (trx_timestamp,
    trans_ser_num, entry_ser_num).  Entries may arrive in any order: the aggregation state keeps
    the running last entry per account and day, and every micro-batch adds the revised rows with
    their absolute values.  Read the table with ``daily_balances``."""
    after = balance_after("prev_acc_balance", "entry_amount", "debit_credit_flag")
    agg = (entries.groupBy(*KEY)
                  .agg(F.count(F.lit(1)).alias("entries"),
                       F.max(F.struct("trx_timestamp", "trans_ser_num", "entry_ser_num",
                                      after.alias("b"))).alias("_last"))
                  .select(*KEY, "entries", F.col("_last.b").alias("closing_balance")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_revisions(batch, out_dir, batch_id)

    return (agg.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", checkpoint_dir)
               .trigger(**({"availableNow": True} if available_now else {"processingTime": interval or "1 minute"}))
               .start())
