"""Helpers shared by the corpus operators: row keys, bounded broadcasts and written tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from banklens.session import work_dir

#: Largest number of rows that is broadcast; beyond it both join sides are shuffled.
BROADCAST_ROWS = 200_000
#: Bytes after which a batch of rows goes to a Python worker.
BATCH_BYTES = 1 << 21


def row_key() -> Column:
    """Identifies a document row by id and text, so repeated ids with other texts stay apart.
    Rows that agree in both have the same results and may share a key."""
    return F.xxhash64("doc_id", "text")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, materialised table for broadcast when it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the folder that all executors share and read it back."""
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(rows: DataFrame, function, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` in batches of about BATCH_BYTES, so that neither Spark nor its Python workers hold
    thousands of long texts at once.  The session keeps this bound; one that it already has stays."""
    conf, bound = rows.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(bound, None) is None:
        conf.set(bound, str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def map_texts(docs: DataFrame, function, keep: Sequence[str], result: str) -> DataFrame:
    """Run an Arrow function over ``text`` and the ``keep`` columns; it passes these on and adds the
    columns of the schema text ``result``."""
    schema = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(result).fields])
    return map_batches(docs.select(*dict.fromkeys([*keep, "text"])), function, schema)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(modulus: int) -> Column:
    """Remainder of the CRC-32 of the id's text; null for a null id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(modulus))


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value (all, if fewer), chosen by a hash of the id, so
    that the same rows give the same sample."""
    sizes = broadcast_if_small(materialize(rows.groupBy(label).agg(F.count("*").alias("label_size")), "sample"))
    share = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1e6
    return rows.join(sizes, label).where(
        share * F.col("label_size") < per_label).drop("label_size")
