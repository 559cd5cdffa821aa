"""Streaming ingest of the transaction feed and live per-date-hour counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from banklens import fs
from banklens.functions.parsing import real_date, time_hour
from banklens.plans import feed
from banklens.sources.tables import TXN_COLUMNS

def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _append_new_lines(out_dir: str):
    """Write a micro-batch's valid lines that no earlier batch wrote.  Copies of a line carry the same
    loaded_at, so only lines of loading days that earlier batches wrote to are compared.  Each batch
    owns a folder, which a replay after a stop overwrites.

    Lines are range-partitioned on their loading time first: copies meet in one task, and a task writes
    to the few day folders of its range, so the number of files does not grow with tasks times days."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ranged = batch.repartitionByRange("loaded_at", "transaction_date", "transaction_time", "customer_id")
        lines = ranged.dropDuplicates(TXN_COLUMNS).withColumn("line_hash", F.xxhash64(*TXN_COLUMNS))
        fresh = rows = feed.clean_lines(lines, "line_hash").withColumn("loaded_day", F.to_date("loaded_at"))
        if fs.exists(spark, out_dir) and batch_id > 0:
            fresh = fresh.persist()
            days = [r[0] for r in fresh.select("loaded_day").distinct().collect()]  # bounded by the calendar
            schema = fresh.withColumn("batch", F.lit(0).cast("long")).schema
            before = spark.read.schema(schema).parquet(out_dir).where((F.col("batch") < batch_id) & F.col("loaded_day").isin(days))
            met = F.coalesce(F.col("loaded_day").isin([r[0] for r in before.select("loaded_day").distinct().collect()]), F.lit(False))
            new = fresh.where(met).join(before.select("loaded_at", "line_hash"), ["loaded_at", "line_hash"], "left_anti")
            rows = fresh.where(~met).unionByName(new.repartitionByRange("loaded_at", "line_hash"))
        rows.write.mode("overwrite").partitionBy("loaded_day").parquet(f"{out_dir}/batch={batch_id}")
        fresh.unpersist()
    return write


def start_feed_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = False,
                      interval: str | None = None) -> list[StreamingQuery]:
    """Start two streaming queries over the arriving feed ``lines`` (a streaming DataFrame with
    the nine feed columns):

    * clean: exact repeats dropped, however late they or other lines arrive; valid lines cleaned as in
      the batch ingest, in ``<out_dir>/clean``, with the columns batch, loaded_day and line_hash;
    * quarantine: invalid lines with their reason, appended to ``<out_dir>/quarantine``.

    Each query has its own checkpoint under ``checkpoint_dir``."""
    q1 = _trigger(lines.writeStream.foreachBatch(_append_new_lines(f"{out_dir}/clean"))
                       .option("checkpointLocation", f"{checkpoint_dir}/clean"), available_now, interval).start()
    bad = feed.quarantined_lines(lines)
    q2 = _trigger(bad.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
                     .option("path", f"{out_dir}/quarantine"), available_now, interval).start()
    return [q1, q2]


def start_hourly_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str, *, available_now: bool = False,
                        interval: str | None = None) -> StreamingQuery:
    """Live counts per transaction date and hour.  No line is dropped for lateness: the state is
    keyed by (date, hour), whose number is bounded by the calendar (days x 24), not by the
    number of lines, so it needs no watermark.  Each micro-batch rewrites the whole (small)
    count table from the state, so replaying a batch after a restart writes the same table."""
    counts = (lines.select(real_date("transaction_date").alias("transaction_date"),
                           time_hour("transaction_time").alias("hour"))
                   .where(F.col("transaction_date").isNotNull() & F.col("hour").isNotNull())
                   .groupBy("transaction_date", "hour").agg(F.count(F.lit(1)).alias("total_transactions")))

    def write(batch: DataFrame, _batch_id: int) -> None:
        # one file, but a task for each part of the state: coalesce would open all parts in one task
        batch.repartition(1).write.mode("overwrite").parquet(out_dir)

    return _trigger(counts.writeStream.outputMode("complete").foreachBatch(write)
                          .option("checkpointLocation", checkpoint_dir), available_now, interval).start()
