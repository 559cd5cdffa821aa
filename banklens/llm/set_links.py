"""Links between documents seen as sets of word shingles.

Holds what the set-based operators share: the sets, the exact comparison of candidate pairs, and
bounds that rule a pair out before its sets are read.  One bound is a sketch of parity bits: every
shingle flips one bit, so two sets differ in at least as many shingles as their sketches differ in
bits, and a pair whose sketches differ too much can't be linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.llm.tables import broadcast_if_small, map_batches, materialize
from banklens.llm.words import WHITE, Words, blocks, find_words

#: 64-bit numbers in a sketch.
SKETCH = 8


def distinct_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``length`` consecutive words, sorted within each document, and the document
    of each.  A document of fewer words has one: its whole sequence."""
    at, hashes = words.runs(length)
    doc = words.doc()[at]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < length))
    hashes = np.concatenate([hashes, words.sequences(words.first[short], words.first[short + 1])])
    doc = np.concatenate([doc, short])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def _sketches(hashes: np.ndarray, doc: np.ndarray, rows: int) -> pa.Array:
    bits = SKETCH * 64
    flips = np.bincount(doc * bits + (hashes >> np.uint64(20)).astype(np.int64) % bits, minlength=rows * bits) & 1
    return pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(flips.astype(np.uint8)).view(np.int64)), SKETCH).cast(pa.list_(pa.int64()))


def _sets(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, doc = distinct_shingles(find_words(block.column("text"), WHITE, lower=True), length)
            cuts = np.searchsorted(doc, np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("node"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes.view(np.int64))),
                 _sketches(hashes, doc, block.num_rows)], ["node", "shingles", "sketch"])
    return emit


def shingle_sets(wanted: DataFrame, docs: DataFrame, length: int, job: str) -> DataFrame:
    """The set and the sketch of each node in ``wanted`` (node, row), from the text of its row in ``docs``."""
    rows = broadcast_if_small(materialize(wanted.select("node", "row"), job))
    texts = docs.join(rows, "row").dropDuplicates(["node"]).select("node", "text")
    return materialize(map_batches(texts, _sets(length), "node long, shingles array<long>, sketch array<long>"), job)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int, job: str) -> DataFrame:
    """Those of the candidate pairs (a, b) whose full sets are similar enough."""
    a_set, b_set = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"{end}_set")) for end in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    return materialize(pairs.join(a_set, "a").join(b_set, "b").where(
        enough(shared, F.size("a_set"), F.size("b_set").cast("long"), percent)).select("a", "b"), job)


def enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of a and b shingles that share so many are linked."""
    return shared * (100 + percent) >= (a + b) * percent


def sketches_fit(a: str, b: str, sizes: Column, percent: int) -> Column:
    """Whether two sketches leave room for a link; ``sizes`` is the sum of both set sizes."""
    flipped = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH)), F.lit(0))
    return flipped * (100 + percent) <= sizes * (100 - percent)


def place(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each row (node, ...) the component that its node has in ``groups``, else the node itself."""
    return rows.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one component."""
    ends = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(ends.where("low < high").select(key), key)


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once, with the number of its rows as ``size``."""
    return rows.join(rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1"), key)


def unsettled(placed: DataFrame, sets: DataFrame, percent: int, job: str) -> DataFrame:
    """The rows of ``placed`` (bucket, node, n, component) that may have a link to another component
    of their bucket, with ``common``: the number of shingles that some other component holds too.
    No pair across components shares more."""
    mixed = materialize(spread(placed, "bucket"), job)
    shingles = sets.join(mixed.select("node", "component").distinct(), "node").select(
        "node", "component", F.explode("shingles").alias("shingle"))
    common = spread(shingles, "shingle").groupBy("node").agg(F.count("*").alias("common"))
    # a partner has at least this many shingles
    fewest = mixed.groupBy("bucket").agg(F.min("n").alias("fewest"))
    least = F.greatest("fewest", F.ceil(F.col("n") * percent / 100))
    able = mixed.join(common, "node").join(fewest, "bucket").where(enough(F.col("common"), F.col("n"), least, percent))
    return materialize(spread(able.drop("fewest"), "bucket"), job)
