"""Ranks documents for texts by their common words, with documents grouped by the words they hold.

A text's words are its terms; a document's score adds, for each term it holds, the term's weight times a
share that rises with the term's occurrences and falls with the document's length.  For each text, the
documents of a block are grouped by the bitmap of the terms they hold.  All documents of a group have the
same highest possible score, so groups are scored from the highest down, and the search of a block
ends once no further group can reach the best documents found so far."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banklens.llm.tables import documents, materialize
from banklens.llm.words import NOT_ALNUM, blocks, find_words

JOB = "ranked-search"
#: Texts searched for in one pass over the documents; more take further passes.
TEXTS = 2_000
#: Terms of documents that a task holds at once.
HELD = 1_000_000
#: Groups into which the tasks' results are put before they meet.
PARTS = 64


@dataclass
class Texts:
    """Ids of the texts and the numbers of each one's terms in the sorted hashes of all terms."""

    ids: list
    terms: list[np.ndarray]
    hashes: np.ndarray


def read_texts(items: DataFrame) -> Texts:
    """Rows that share an id are one text with the terms of all of them."""
    ids, found = {}, []
    for batch in items.select("item_id", "text").toArrow().to_batches():
        words = find_words(batch.column("text"), NOT_ALNUM, lower=True)
        found.append((np.array([ids.setdefault(i, len(ids)) for i in batch.column("item_id").to_pylist()], np.int64)[words.doc()], words.hashes))
    owner, hashes = (np.concatenate([x[i] for x in found] or [np.zeros(0, kind)]) for i, kind in enumerate((np.int64, np.uint64)))
    known, number = np.unique(hashes, return_inverse=True)
    pairs = np.unique(np.stack([owner, number], axis=1), axis=0)
    cuts = np.searchsorted(pairs[:, 0], np.arange(len(ids) + 1))
    return Texts(list(ids), [pairs[a:b, 1] for a, b in zip(cuts, cuts[1:])], known)


def _term_counts(known: np.ndarray):
    """Per document with words: doc_id, number of words, and the known terms in it with their occurrences."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = find_words(block.column("text"), NOT_ALNUM, lower=True)
            at = np.minimum(np.searchsorted(known, words.hashes), max(0, len(known) - 1))
            held = known[at] == words.hashes if len(known) else np.zeros(len(words.hashes), bool)
            keys, times = np.unique(words.doc()[held] * len(known) + at[held], return_counts=True)
            doc, term = np.divmod(keys, max(1, len(known)))
            cuts = pa.array(np.searchsorted(doc, np.arange(block.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(words.counts().astype(np.int64)), pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))],
                ["doc_id", "n", "terms", "times"]).filter(pa.array(words.counts() > 0))
    return emit


def term_weight(documents_in_all: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents_in_all + 2) / (2 * holding + 1)))


def _shares(times: np.ndarray, lengths: np.ndarray, rows: int, words: int) -> np.ndarray:
    """What each occurrence count is worth in a document of its length, as whole numbers."""
    if 50 * int(lengths.max(initial=0)) * rows >= 2 ** 63:
        lengths = lengths.astype(object)
    norm = (50 + 50 * lengths * rows // words).astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 20 * norm)


class _Block:
    """Documents of a task: for each its terms with their shares, and for each term its documents."""

    def __init__(self, batch: pa.RecordBatch, rows: int, words: int):
        lists = batch.column("terms")
        self.ids = batch.column("doc_id")
        self.first = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        self.terms = lists.flatten().to_numpy().astype(np.int64)
        self.doc = np.repeat(np.arange(len(lists)), np.diff(self.first))
        self.share = _shares(batch.column("times").flatten().to_numpy().astype(np.int64), batch.column("n").to_numpy()[self.doc], rows, words)
        self.by_term = np.argsort(self.terms, kind="stable")
        self.sorted = self.terms[self.by_term]

    def best(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the ``count`` best of those with a score of ``least`` or more."""
        low, high = np.searchsorted(self.sorted, terms), np.searchsorted(self.sorted, terms, "right")
        bits = np.zeros((len(terms), len(self.first) - 1), dtype=bool)
        highest = np.zeros(len(terms), np.int64)
        for i, (a, b) in enumerate(zip(low, high)):
            if a < b:
                entries = self.by_term[a:b]
                bits[i, self.doc[entries]] = True
                highest[i] = weights[terms[i]] * self.share[entries].max()
        held = np.flatnonzero(bits.any(axis=0))
        masks = np.ascontiguousarray(np.packbits(bits[:, held], axis=0).T)
        masks, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel() if len(held) else np.zeros(0, "V1"), return_inverse=True)
        if not len(masks):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        reach = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(terms)).astype(np.int64) @ highest
        order = np.argsort(-reach, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        members = held[np.argsort(place[group], kind="stable")]  # documents, those of the highest groups first
        ends = np.cumsum(np.bincount(place[group], minlength=len(order)))
        own = np.zeros(len(weights), np.int64)
        own[terms] = weights[terms]
        docs, scores, at, step = [], [], 0, count
        while at < len(order) and reach[order[at]] >= max(least, 1):
            to = min(len(order), max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + step))))
            some = members[ends[at - 1] if at else 0: ends[to - 1]]
            docs.append(some)
            scores.append(self._scores(some, own))
            seen = np.concatenate(scores)
            if len(seen) >= count:
                least = max(least, int(np.partition(seen, -count)[-count]))
            at, step = to, step * 2
        return (np.concatenate(docs), np.concatenate(scores)) if docs else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _scores(self, docs: np.ndarray, own: np.ndarray) -> np.ndarray:
        sizes = self.first[docs + 1] - self.first[docs]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) - np.repeat(starts, sizes) + np.repeat(self.first[docs], sizes)
        return np.add.reduceat(own[self.terms[at]] * self.share[at], starts)


def _search(texts: Texts, weights: np.ndarray, rows: int, words: int, count: int):
    """The best documents of a task's rows for each text."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in texts.ids]  # (score, id) of the best so far, highest score and smallest id first
        rank = lambda entry: (-entry[0], entry[1] is None, entry[1] or 0)

        def add(waiting):
            block = _Block(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], rows, words)
            for i, terms in enumerate(texts.terms):
                docs, scores = block.best(terms, weights, count, best[i][-1][0] if len(best[i]) == count else 1)
                if len(docs):
                    enough = scores >= (np.partition(scores, -count)[-count] if len(scores) > count else 1)
                    found = zip(scores[enough].tolist(), block.ids.take(pa.array(docs[enough])).to_pylist())
                    best[i] = sorted([*best[i], *(x for x in found if x[0] > 0)], key=rank)[:count]

        waiting, held = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                held += len(batch.column("terms").flatten())
            if held >= HELD:
                add(waiting)
                waiting, held = [], 0
        if waiting:
            add(waiting)
        found = [(i, *entry) for i, entries in enumerate(best) for entry in entries]
        yield pa.RecordBatch.from_pydict(
            {"text": pa.array([f[0] for f in found], pa.int32()), "doc_id": pa.array([f[2] for f in found], pa.int64()),
             "score": pa.array([f[1] for f in found], pa.int64())})
    return emit


def _ranked(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """Results of one pass over the documents: item_id, rank, doc_id, score."""
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    texts = read_texts(items)
    held = materialize(docs.select("doc_id", "text").mapInArrow(
        _term_counts(texts.hashes), "doc_id long, n long, terms array<int>, times array<int>"), JOB)
    rows, words = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(texts.hashes), np.int64)
    # one row for each term of the texts
    for term, holding in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(rows, holding)
    found = held.mapInArrow(_search(texts, weights, rows, words, count), "text int, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["text", "part"], ["text"]):
        if "part" in keys:
            found = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(PARTS)))
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= count)
    ids = spark.createDataFrame(list(enumerate(texts.ids)), f"text int, item_id {kind}")
    return found.join(F.broadcast(ids), "text").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` documents with the highest scores for each text in ``items``.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  Terms are runs of letters and digits, where only A-Z are lower-cased and all non-ASCII characters
    count.  Returns item_id, rank (from 1, unique), doc_id and score (above 0); equal scores go by doc_id, a null
    one last.  Null texts have no terms.  Repeated documents are ranked as often as they occur; rows of ``items``
    that share an id are one text.  Without items or documents there are no rows."""
    passes = max(1, -(-items.count() // TEXTS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_ranked(docs, items.where(part == i), count) for i in range(passes)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
