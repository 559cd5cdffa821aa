"""Groups of near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct five-word shingles; two documents are linked when they share
at least three quarters of the union.  Candidates come from table keys that pair one entry of a
first small collection of MinHash bands with one entry of a second: 16 + 16 bands (of two MinHashes
each) give 256 tables of four MinHashes, at the hashing cost of 64 instead of 1024.  Only bands that
another document has too are paired.  A pair at the threshold shares no key in about 4 of a million
cases, a closer pair far less often; every candidate is confirmed on the full sets.

Documents with equal sets are one node.  Within a table bucket each node is compared with one
centre first: the node that meets most others, as the original of many edited copies does.  A
large group of copies then costs one comparison per member.  What is left in separate components
may still hold links, so it is compared pair by pair, but for nodes and pairs that provably have
none: a link across components needs enough shingles that occur in another component, and
sketches that are near enough."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.operators.components import connected_components
from banklens.llm.set_links import confirmed, distinct_shingles, enough, place, repeated, shingle_sets, sketches_fit, unsettled
from banklens.llm.tables import broadcast_if_small, documents, free_name, map_batches, materialize, row_key
from banklens.llm.words import WHITE, blocks, find_words, mix

SHINGLE = 5
BANDS = 16
JOB = "near-duplicates"
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, BANDS, 2), dtype=np.uint64) | np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size and hash of its set, and the bands of both collections."""
    for block in blocks(batches):
        words = find_words(block.column("text"), WHITE, lower=True)
        hashes, doc = distinct_shingles(words, SHINGLE)
        size = np.bincount(doc, minlength=block.num_rows)
        full = np.flatnonzero(size)
        node = np.zeros(block.num_rows, dtype=np.uint64)
        bands = np.zeros((2, BANDS, block.num_rows), dtype=np.uint64)
        if len(full):
            at = np.searchsorted(doc, full)
            node[full] = mix(np.add.reduceat(mix(hashes), at) + size[full].astype(np.uint64))
            for side in range(2):
                for band in range(BANDS):
                    a, b = (np.minimum.reduceat(mix_light(hashes, s), at) for s in _SEEDS[side, band])
                    bands[side, band, full] = mix(a + mix(b + np.uint64(band)))
        left, right = (pa.FixedSizeListArray.from_arrays(pa.array(b.T.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
                       for b in bands)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("row"), pa.array(size.astype(np.int64)), pa.array(node.view(np.int64)), left, right],
            ["doc_id", "row", "n_shingles", "node", "left", "right"])


def mix_light(hashes: np.ndarray, seed: np.uint64) -> np.ndarray:
    """One of many orders of the hashes: each odd seed gives another."""
    x = hashes * seed
    return (x ^ (x >> np.uint64(32))) * seed


def _bands(nodes: DataFrame, side: str) -> DataFrame:
    """The bands of one collection that two nodes or more have: node, n and the band's hash."""
    bands = nodes.select("node", "n", F.posexplode(side).alias("i", "value")).select("node", "n", F.xxhash64("i", "value").alias(side))
    return repeated(bands, side).drop("size")


def _star(buckets: DataFrame, rank: Column, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's highest ranked node with the others of fitting size."""
    centres = buckets.groupBy("bucket").agg(F.max(F.struct(rank.alias("rank"), "node", "n")).alias("centre"))
    close = F.least("n", "centre.n") * 100 >= F.greatest("n", "centre.n") * percent
    return materialize(buckets.join(centres, "bucket").where((F.col("node") != F.col("centre.node")) & close).select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct(), JOB)


def _across(able: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) across the components of each bucket that ``common`` and the sketches allow to be links."""
    able = able.join(sets.select("node", "sketch"), "node")
    other = able.select("bucket", F.col("node").alias("b"), F.col("n").alias("m"), F.col("component").alias("with"),
                        F.col("common").alias("held"), F.col("sketch").alias("drawn"))
    return able.join(other, "bucket").where(
        (F.col("component") < F.col("with")) & enough(F.least("common", "held", "n", "m"), F.col("n"), F.col("m"), percent)
        & sketches_fit("sketch", "drawn", F.col("n") + F.col("m"), percent)).select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: doc_id, n_shingles, component_id (smallest doc_id reachable over links), row and group
    (hashes that identify the row and its group; null for an empty text) and kept (the document
    stands for its group).  Texts without words are empty sets and linked with nothing.
    Rows with equal sets are linked, also rows that repeat an id.  A null doc_id never stands for
    a group that holds an id; in a group without any id, component_id is null and kept is true."""
    docs = docs.select("doc_id", "text", row_key().alias("row"))
    signed = materialize(map_batches(
        docs, _signatures, "doc_id long, row long, n_shingles long, node long, left array<long>, right array<long>"), JOB)
    nodes = materialize(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n_shingles").alias("n"),
        F.first("left").alias("left"), F.first("right").alias("right")), JOB)

    # a shared table key takes a shared band of either collection; most nodes have none
    left = materialize(_bands(nodes, "left"), JOB)
    tables = left.join(_bands(nodes, "right").drop("n"), "node").select(
        "node", "n", F.xxhash64("left", "right").alias("bucket"))
    buckets = materialize(repeated(tables, "bucket"), JOB)
    sets = shingle_sets(buckets.select("node").distinct().join(nodes, "node"), docs, SHINGLE, JOB)
    met = buckets.groupBy("node").agg(F.sum("size").alias("met"))
    first = _star(buckets.join(met, "node"), F.col("met"), percent)
    links = confirmed(first, sets, percent, JOB)
    # what is still apart is looked for in the lists of the left bands: fewer than the tables, and every pair of a table is in one
    lists = left.join(sets.select("node"), "node").select(F.col("left").alias("bucket"), "node", "n")
    able = unsettled(place(lists, connected_components(links)), sets, percent, JOB)
    # once more around the least edited node of each list, then all that is left
    second = _star(able, F.col("common") / F.col("n"), percent).join(first, ["a", "b"], "left_anti")
    links = links.union(confirmed(second, sets, percent, JOB))
    able = unsettled(place(able.drop("common"), connected_components(links)), sets, percent, JOB)
    rest = materialize(_across(able, sets, percent).join(first.union(second), ["a", "b"], "left_anti"), JOB)
    groups = connected_components(links.union(confirmed(rest, sets, percent, JOB)))

    members = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("group"))
    ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = members.join(ids, "group").select("node", "group", "component_id")
    empty = F.col("n_shingles") == 0
    return signed.select("doc_id", "row", "n_shingles", F.when(~empty, F.col("node")).alias("node")).join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "row", "group").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, but one row only of each near-duplicate group:
    the one with the smallest doc_id (a null id counts as largest).  Texts without words all stay."""
    found = materialize(near_duplicate_groups(docs, percent).groupBy("row").agg(
        F.first("group").alias("group"), F.first("doc_id").alias("doc_id"), F.count("*").alias("copies")), JOB)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    best = found.where(F.col("group").isNotNull()).groupBy("group").agg(F.min_by("row", order).alias("best"))
    marked = found.join(best, "group").withColumn("stays", F.col("row") == F.col("best"))
    # rows that go, and rows that are there several times
    key = free_name(docs, "row")
    special = broadcast_if_small(materialize(marked.where("not stays or copies > 1").select(F.col("row").alias(key), "stays"), JOB))
    keyed = docs.withColumn(key, row_key())
    single = keyed.join(special.where("stays"), key, "left_semi").dropDuplicates([key])
    return keyed.join(special, key, "left_anti").unionByName(single).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, folder)).drop("row", "group")
