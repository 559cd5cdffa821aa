"""Joins documents whose sets of three-word shingles are nearly equal, by adaptive multi-match prefixes.

All shingles are put in one order, the rarest first.  Two sets that share at least ``percent`` of their
union then share a shingle among the first (100 - percent) % + 1 of each, and ``needed`` of them
when both prefixes are longer by ``needed`` - 1.  A longer prefix meets more documents, but asks for
more common shingles before two sets are compared; each document takes the length at which reading
the lists of its prefix and comparing what they yield is estimated to cost least.

Two steps keep the work in proportion to the input.  Before any shingle is counted over all sets,
documents are screened by the same rule with shingles in the order of their hashes, where a short part of
each set is enough: most documents have no relative and leave here.  And within the list of a
shingle all documents are compared with one of them first, so that a large group of copies costs one
comparison per member; pairs are formed only between groups that are still apart and may have a link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.operators.components import connected_components
from banklens.llm.set_links import confirmed, distinct_shingles, enough, place, repeated, shingle_sets, sketches_fit, unsettled
from banklens.llm.tables import documents, materialize, row_key
from banklens.llm.words import WHITE, blocks, find_words, mix

SHINGLE = 3
JOB = "set-join"
#: Shingles compared in the time that one entry of a list takes.
COMPARED_PER_ENTRY = 16


def prefix_length(sizes, needed, percent: int):
    """Shingles to look at so that linked sets share ``needed`` of them."""
    return sizes + needed - -(-sizes * percent // 100)


def _screen_needed(sizes, percent: int):
    """Shared shingles asked for by the screen: as many as a linked set may lack."""
    return np.maximum(1, sizes * (100 - percent) // 100)


def _screen(percent: int):
    """Per document: size and hash of its set, and its first shingles by hash."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, doc = distinct_shingles(find_words(block.column("text"), WHITE, lower=True), SHINGLE)
            size = np.bincount(doc, minlength=block.num_rows)
            first = np.concatenate([[0], np.cumsum(size)])
            full = np.flatnonzero(size)
            node = np.zeros(block.num_rows, dtype=np.uint64)
            if len(full):
                node[full] = mix(np.add.reduceat(mix(hashes), first[full]) + size[full].astype(np.uint64))
            take = np.where(size > 0, prefix_length(size, _screen_needed(size, percent), percent), 0)
            lead = hashes[np.arange(len(hashes)) - first[doc] < take[doc]]
            cuts = np.concatenate([[0], np.cumsum(take)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row"), pa.array(size.astype(np.int64)), pa.array(node.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(lead.view(np.int64)))], ["doc_id", "row", "n_shingles", "node", "lead"])
    return emit


def cheapest_prefix(size: int, counts: np.ndarray, percent: int) -> tuple[int, int]:
    """How many common shingles to ask of a set, and how many of its repeated shingles the prefix then
    holds.  ``counts``: in how many sets each repeated shingle occurs, rising; the other shingles of the set
    occur nowhere else and come first."""
    most = -(-size * percent // 100)
    needed = np.arange(1, most + 1)
    held = np.clip(prefix_length(size, needed, percent) - (size - len(counts)), 0, None)
    entries = np.concatenate([[0], np.cumsum(counts - 1)])[held]
    # each candidate takes up ``needed`` entries, so this many are compared at most
    cost = entries + entries / needed * 2 * size / COMPARED_PER_ENTRY
    best = int(np.argmin(cost))
    return best + 1, int(held[best])


def _prefixes(percent: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column("ranked").offsets.to_numpy()
            values = batch.column("ranked").values
            counts, shingles = (values.field(i).to_numpy() for i in range(2))
            node, size = batch.column("node").to_numpy(), batch.column("n").to_numpy()
            needed, taken = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                needed[i], taken[i] = cheapest_prefix(int(size[i]), counts[a:b], percent)
            own = np.repeat(np.arange(len(node)), taken)
            at = np.arange(len(own)) - np.repeat(np.cumsum(taken) - taken, taken) + cuts[:-1][own]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shingles[at], node[own], size[own], needed[own])], ["bucket", "node", "n", "needed"])
    return emit


def _related(nodes: DataFrame, percent: int) -> DataFrame:
    """The nodes that share enough of their first shingles by hash with others to have a link."""
    leads = repeated(nodes.select("node", F.explode("lead").alias("shingle")), "shingle")
    # a partner may be smaller, and then asks for less
    fewest = F.floor((F.col("n") * percent + 99) / 100)
    least = F.greatest(F.lit(1), F.floor(fewest * (100 - percent) / 100))
    return leads.groupBy("node").agg(F.count("*").alias("met")).join(nodes.select("node", "row", "n"), "node").where(
        F.col("met") >= least).select("node", "row")


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """The entries (bucket, node, n, needed) of each set's prefix, where the bucket is the shingle."""
    held = repeated(sets.select("node", F.explode("shingles").alias("shingle")), "shingle")
    ranked = held.groupBy("node").agg(F.array_sort(F.collect_list(F.struct(F.col("size").alias("count"), "shingle"))).alias("ranked"))
    sized = ranked.join(sets.select("node", F.size("shingles").cast("long").alias("n")), "node")
    return materialize(sized.mapInArrow(_prefixes(percent), "bucket long, node long, n long, needed long"), JOB)


def _matched(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b, needed) that occur as often as needed, once each."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("needed").alias("needed")).where(
        "shared >= needed").select("a", "b")


def _with_centres(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of each list's document that meets most others with the rest of the list."""
    met = repeated(lists, "bucket")
    met = met.join(met.groupBy("node").agg(F.sum("size").alias("met")), "node")
    centres = met.groupBy("bucket").agg(F.max(F.struct("met", "node", "n", "needed")).alias("centre"))
    close = F.least("n", "centre.n") * 100 >= F.greatest("n", "centre.n") * percent
    return materialize(_matched(met.join(centres, "bucket").where((F.col("node") != F.col("centre.node")) & close).select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"),
        F.least("needed", "centre.needed").alias("needed"))), JOB)


def _across(able: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share enough of their prefixes and may be links."""
    able = able.join(sets.select("node", "sketch"), "node")
    other = able.select("bucket", F.col("node").alias("b"), F.col("n").alias("m"), F.col("needed").alias("asked"),
                        F.col("component").alias("with"), F.col("common").alias("held"), F.col("sketch").alias("drawn"))
    pairs = able.join(other, "bucket").where(
        (F.col("component") < F.col("with")) & enough(F.least("common", "held", "n", "m"), F.col("n"), F.col("m"), percent)
        & sketches_fit("sketch", "drawn", F.col("n") + F.col("m"), percent))
    return materialize(_matched(pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"),
                                             F.least("needed", "asked").alias("needed"))), JOB)


def similar_document_groups(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Group the documents that are linked, directly or through others, by sharing at least ``percent``
    of the union of their three-word shingles.  No link is lost.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row:
    doc_id, n_shingles and component_id (smallest doc_id reachable over links).  A text of one or two
    words is one shingle; a text without words, or a null one, is an empty set and linked with nothing.
    Rows with equal sets are linked, also rows that repeat an id.  A null doc_id never stands for a group
    that holds an id.  An empty table gives no rows."""
    docs = docs.select("doc_id", "text", row_key().alias("row"))
    signed = materialize(docs.mapInArrow(_screen(percent), "doc_id long, row long, n_shingles long, node long, lead array<long>"), JOB)
    nodes = materialize(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("lead").alias("lead")), JOB)
    sets = shingle_sets(_related(nodes, percent), docs, SHINGLE, JOB)
    lists = _lists(sets, percent)
    first = _with_centres(lists, percent)
    links = confirmed(first, sets, percent, JOB)
    able = unsettled(place(lists, connected_components(links)), sets, percent, JOB)
    rest = _across(able, sets, percent).join(first, ["a", "b"], "left_anti")
    groups = connected_components(links.union(confirmed(rest, sets, percent, JOB)))

    members = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("group"))
    ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = members.join(ids, "group").select("node", "component_id")
    empty = F.col("n_shingles") == 0
    return signed.select("doc_id", "n_shingles", F.when(~empty, F.col("node")).alias("node")).join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group of nearly equal documents of every document."""
    return similar_document_groups(documents(spark, folder))
