"""Removal of long passages that occur more than once in a corpus.

A passage window is ``length`` consecutive words; every word covered by a window whose word
sequence also starts anywhere else (same document included) is removed.

Hashing each window of the corpus would shuffle a row per word.  Instead, short anchors are
hashed at the positions of a difference cover: modulo 21, any two positions can be shifted by
the same distance (below 21) onto the cover, so two equal windows always share an aligned anchor.
Only windows that hold a repeated anchor are then extended to their full length and compared.

Exact copies of a text enter once, with their number; their windows are repeated by definition.
Sequences are compared by 64-bit hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banklens.llm.tables import documents
from banklens.llm.words import WHITE, blocks, find_words

PERIOD = 21
#: Every difference modulo 21 is a difference of two of these positions.
COVER = (3, 6, 7, 12, 14)

_PLACES = "hash long, key long, pos int, others array<int>"


def _places(hashes: np.ndarray, doc: np.ndarray, pos: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row per text and distinct hash: its first position and, if any, the others.  A line that
    a text repeats a thousand times thus stays one row."""
    order = np.lexsort((pos, hashes, doc))
    hashes, doc, pos = hashes[order], doc[order], pos[order].astype(np.int32)
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    ends = np.append(first, len(order))
    offsets = (ends - np.arange(len(ends))).astype(np.int32)
    others = pa.ListArray.from_arrays(pa.array(offsets), pa.array(pos[~new]), mask=pa.array(np.diff(offsets) == 0))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[first].view(np.int64)), pa.array(keys[doc[first]]), pa.array(pos[first]), others],
        ["hash", "key", "pos", "others"])


def _anchors(length: int):
    size = length - PERIOD + 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"), WHITE)
            at, hashes = words.runs(size)
            doc = words.doc()[at]
            pos = at - words.first[doc]
            long_enough = words.counts()[doc] >= length
            chosen = np.isin(pos % PERIOD, COVER) & long_enough
            yield _places(hashes[chosen], doc[chosen], pos[chosen], block.column("key").to_numpy())
    return emit


def _windows(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"), WHITE)
            at, hashes = words.runs(length)
            anchored = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            starts = block.column("places")
            doc = np.repeat(np.arange(block.num_rows), starts.value_lengths().to_numpy(zero_copy_only=False))
            anchored[words.first[doc] + starts.flatten().to_numpy() + 1] = 1
            anchored = np.cumsum(anchored)
            # a window starting at w holds an aligned anchor if one starts in w .. w + PERIOD - 1
            held = anchored[at + PERIOD] > anchored[at]
            at, hashes = at[held], hashes[held]
            doc = words.doc()[at]
            yield _places(hashes, doc, at - words.first[doc], block.column("key").to_numpy())
    return emit


def _cut(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            for text, copies, places in zip(*(block.column(c) for c in ("text", "copies", "places"))):
                words = text.as_buffer().to_pybytes().split() if text.as_buffer() else []
                n = len(words)
                gone = np.zeros(n + 1, dtype=np.int64)
                if copies.as_py() > 1 and n >= length:
                    gone[:n] = 1
                elif places.is_valid:
                    starts = places.values.to_numpy()
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + length, -1)
                    gone = np.cumsum(gone)
                kept = b" ".join(compress(words, gone[:n] == 0) if gone.any() else words)
                rows.append((n, int(np.count_nonzero(gone[:n])), hashlib.sha256(kept).hexdigest(), kept.decode()))
            n, removed, digest, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest),
                 pa.array(kept, pa.string())], ["key", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return emit


def _repeated(places: DataFrame) -> DataFrame:
    """The places whose hash occurs more than once, gathered by text."""
    occurrences = F.sum(F.lit(1) + F.coalesce(F.size("others"), F.lit(0))).over(Window.partitionBy("hash"))
    return places.withColumn("n", occurrences).where("n > 1").groupBy("key").agg(
        F.concat(F.collect_list("pos"), F.flatten(F.collect_list("others"))).alias("places"))


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every passage of at least ``length`` words that occurs more than once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space) and
    kept_text.  A null text has no words.  Repeated rows are copies of each other."""
    if length < PERIOD:
        raise ValueError(f"length must be {PERIOD} at least")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    texts = rows.groupBy("key").agg(F.min("text").alias("text"), F.count("*").alias("copies"))
    # all three passes read the same columns of the texts, so that Spark shuffles these once
    anchors = _repeated(texts.mapInArrow(_anchors(length), _PLACES))
    windows = texts.join(anchors, "key").mapInArrow(_windows(length), _PLACES)
    cut = texts.join(_repeated(windows), "key", "left").mapInArrow(
        _cut(length), "key long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return rows.select("doc_id", "key").join(cut, "key").drop("key")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages of 35 repeated words are gone."""
    return remove_repeated_passages(documents(spark, folder)).drop("kept_text")
