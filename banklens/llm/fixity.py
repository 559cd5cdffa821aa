"""Merkle fixity audit of web archives.

Captured pages are laid out as archive records in files of a fixed number of records.  Each record's
leaf hashes its bytes; every ten neighbouring nodes are hashed into one above them, up to a root for
each file.  Two replicas are compared by their roots, and only the branches that differ are followed
down to the records, which are matched by page there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banklens.llm.tables import materialize
from banklens.operators.rownum import row_numbers

FANOUT, LEVELS = 10, 3
#: Records of one archive file: a full tree.
FILE_RECORDS = FANOUT ** LEVELS


def record_bytes() -> Column:
    """The archive record of a page: header lines, an empty line, the content and two line ends."""
    body = F.coalesce("html", F.lit(""))
    header = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                      F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                      F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(header, body, F.lit("\r\n\r\n"))


def _in_files(bounds: np.ndarray):
    """Adds the file of each record: the number of bounds up to its page_id; 0 for a null."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("page_id"), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            yield batch.append_column("file", pa.array(np.searchsorted(bounds, ids, "right").astype(np.int64)))
    return emit


def manifest(pages: DataFrame, original: DataFrame | None = None) -> DataFrame:
    """Place and leaf hash of every record: file, at (from 0), page_id, offset, length, hash.

    ``pages`` needs page_id, url and html; records follow the order of page_id and url, nulls first.
    A file takes FILE_RECORDS records, and all of a page_id.  For a replica, give the manifest of the
    ``original``: its files then hold the same ranges of page_id, whatever was lost or added.  A null
    counts as an empty text.  Only hashes are shuffled, never the pages."""
    digests = materialize(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", record_bytes().alias("record")).select(
        "page_id", "url", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest")), "fixity")
    if original is None:
        numbered = row_numbers(digests.select("page_id"), ["page_id"], name="number")
        starts = numbered.where((F.col("number") > 1) & (F.col("number") % FILE_RECORDS == 1)).select("page_id")
    else:
        starts = original.where("file > 0").groupBy("file").agg(F.min("page_id").alias("page_id")).select("page_id")
    bounds = np.unique(starts.where("page_id is not null").toArrow()["page_id"].to_numpy())
    placed = digests.mapInArrow(_in_files(bounds), "page_id long, url string, length long, digest string, file long")
    order = Window.partitionBy("file").orderBy("page_id", "url", "digest")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return materialize(placed.select(
        "file", (F.row_number().over(order) - 1).cast("long").alias("at"), "page_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
        "length", F.col("digest").alias("hash")), "fixity")


def _above(nodes: DataFrame) -> DataFrame:
    """The next level: each node hashes its children in order."""
    groups = nodes.groupBy("file", F.floor(F.col("at") / FANOUT).alias("at")).agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("children"))
    return groups.select("file", "at", F.sha2(F.array_join("children.hash", ":"), 256).alias("hash"))


def merkle_tree(leaves: DataFrame) -> list[DataFrame]:
    """Levels of the trees of all files, from the leaves to the roots."""
    levels = [leaves]
    for _ in range(LEVELS):
        levels.append(materialize(_above(levels[-1]), "fixity"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Places of nodes whose hashes differ or that one side lacks."""
    other = theirs.select("file", "at", F.col("hash").alias("replica_hash"))
    return ours.join(other, ["file", "at"], "full").where(~F.col("hash").eqNullSafe(F.col("replica_hash"))).select("file", "at")


def _unmatched(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Our records without an equal one on the other side; each of theirs matches one of ours."""
    copy = F.row_number().over(Window.partitionBy("file", "hash").orderBy("at")).alias("copy")
    left = ours.select("*", copy).join(theirs.select("file", "hash", copy), ["file", "hash", "copy"], "left_anti")
    return left.withColumn("copy", F.row_number().over(Window.partitionBy("file", "page_id").orderBy("at")))


def damaged_records(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Compare the manifest of an archive with that of a replica, made with the first as its original.

    Returns one row per record that differs: file, record (its place in the file), page_id, offset,
    length, status: `damaged`, or `missing` or `added` for records that only one side has.  Records
    are matched by page_id, so those that only moved don't count.  Equal manifests, also two empty
    ones, give no rows."""
    left, right = merkle_tree(ours), merkle_tree(theirs)
    open_nodes = _differing(left[-1], right[-1])
    for level in range(LEVELS - 1, -1, -1):
        parent = F.floor(F.col("at") / FANOUT).alias("above")
        followed = [side[level].withColumn("above", parent).join(
            open_nodes.withColumnRenamed("at", "above"), ["file", "above"], "left_semi").drop("above") for side in (left, right)]
        if level:
            open_nodes = _differing(*followed)
    followed = [materialize(side, "fixity") for side in followed]
    a, b = _unmatched(*followed).alias("a"), _unmatched(*reversed(followed)).alias("b")
    found = a.join(b, (F.col("a.file") == F.col("b.file")) & F.col("a.page_id").eqNullSafe(F.col("b.page_id")) & (F.col("a.copy") == F.col("b.copy")), "full")
    status = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added").otherwise("damaged")
    return found.select(*(F.coalesce(f"a.{c}", f"b.{c}").alias(name) for c, name in (
        ("file", "file"), ("at", "record"), ("page_id", "page_id"), ("offset", "offset"), ("length", "length"))), status.alias("status"))
