"""Toxicity scores by weak supervision.

Lexicon voters (whole words) and pattern voters (word beginnings) are found in a bounded sample of
labelled documents.  A generative label model then treats the true label as hidden: it estimates
each voter's accuracy by expectation maximisation and discounts voters that fire together beyond
what the label explains.  A linear classifier is trained on its posterior labels and scores every
document by the voters' marks in the whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.tables import bounded_sample, documents, fold, materialize
from banklens.llm.words import NOT_ALNUM, Words, blocks, find_words, prefixes

#: Bytes of a word's beginning that a pattern voter may test.
PATTERNS = (4, 5, 6)
#: Bounds: labelled documents of each label in the sample, and voters.
SAMPLE_DOCS, VOTERS = 6_000, 400
#: A voter marks at least so many toxic documents, so many times the share of the others, and with a
#: likelihood ratio statistic that chance gives once in 10,000 marks.
SUPPORT, RATIO, EVIDENCE = 3, 20, 15
#: Voters wanted for each toxic document.
EACH = 5


def _marks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every mark: each word, and its beginnings."""
    doc = words.doc()
    found = [(words.hashes, doc)]
    for size in PATTERNS:
        long, hashes = prefixes(words, size)
        found.append((hashes + np.uint64(size), doc[long]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _distinct(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each mark, by label, summed within a block."""
    for block in blocks(batches):
        hashes, doc = _distinct(*_marks(find_words(block.column("text"), NOT_ALNUM, lower=True)))
        toxic = block.column("toxic").to_numpy()[doc]
        marks, which = np.unique(hashes, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(marks.view(np.int64)), pa.array(np.bincount(which, toxic, len(marks)).astype(np.int64)),
             pa.array(np.bincount(which, 1 - toxic, len(marks)).astype(np.int64))], ["mark", "toxic", "other"])


def _votes(voters: np.ndarray, keep: tuple[str, ...] = ()):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, doc = _marks(find_words(block.column("text"), NOT_ALNUM, lower=True))
            known = np.isin(hashes, voters)
            hashes, doc = _distinct(hashes[known], doc[known])
            cuts = np.searchsorted(doc, np.arange(block.num_rows + 1)).astype(np.int32)
            marked = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.searchsorted(voters, hashes).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), marked], [*keep, "votes"])
    return emit


def _evidence(toxic: int, other: int) -> Column:
    """Likelihood ratio statistic of a mark against the label, from the documents with the mark
    (columns toxic and other) and the sizes of the sample."""
    def part(seen: Column, of: int, marked: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * (toxic + other) / (marked * of))).otherwise(0.0)
    t, o = F.col("toxic"), F.col("other")
    return 2 * (part(t, toxic, t + o) + part(o, other, t + o)
                + part(toxic - t, toxic, toxic + other - t - o) + part(other - o, other, toxic + other - t - o))


def _choose(docs: np.ndarray, marks: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Choose voters for the toxic documents, given the marks of each (pairs of docs and marks).

    Every document gets its first voter before any gets a second, so the words of a rare language
    or source have their place beside those of a common one."""
    order = np.argsort(marks, kind="stable")
    holders = np.split(docs[order], np.searchsorted(marks[order], np.arange(1, len(evidence))))
    have, chosen = np.zeros(docs.max(initial=-1) + 1, dtype=int), {}
    for least in range(1, EACH + 1):
        for mark in np.argsort(-evidence, kind="stable").tolist():
            if mark not in chosen and len(chosen) < VOTERS and (have[holders[mark]] < least).any():
                chosen[mark] = True
                have[holders[mark]] += 1
    return np.sort(np.fromiter(chosen, int, len(chosen)))


@dataclass
class Model:
    """Linear classifier over the voters' marks (sorted hashes)."""

    voters: np.ndarray
    weights: np.ndarray
    bias: float


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the hidden label for each row of 0/1 votes.

    Starts from the label that any vote suggests; then alternates between the voters' firing rates
    under either label and the posterior.  A voter's evidence is divided by the number of voters
    it effectively repeats: the sum of its squared correlations with all of them within a label.
    A silent voter abstains, as most know the words of one language only; rows without any vote
    count as harmless."""
    posterior = np.where(votes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        rates, spread = [], np.zeros((votes.shape[1],) * 2)
        for weight in (posterior, 1 - posterior):
            total = weight.sum() + 1e-9
            rate = (weight @ votes + 0.1) / (total + 1)
            apart = (votes - rate) * np.sqrt(weight / total)[:, None]
            covariance = apart.T @ apart
            scale = np.sqrt(np.diag(covariance)) + 1e-6
            spread = np.maximum(spread, (covariance / np.outer(scale, scale)) ** 2)
            rates.append(rate)
        np.fill_diagonal(spread, 1)
        share = 1 / np.where(spread > 0.1, spread, 0).sum(axis=1)
        yes, no = rates
        odds = np.log(prior / (1 - prior)) + votes @ (share * np.log(yes / no))
        posterior = np.where(votes.any(axis=1), 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.001)
    return posterior


def _linear(votes: np.ndarray, posterior: np.ndarray, ridge: float = 0.03, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps; both labels weigh the same."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    toxic = posterior.sum()
    weight = posterior / max(toxic, 1e-9) + (1 - posterior) / max(len(x) - toxic, 1e-9)
    weight *= len(x) / 2
    beta, penalty = np.zeros(x.shape[1]), np.append(np.full(votes.shape[1], ridge), 1e-3)

    def loss(b: np.ndarray) -> float:
        return weight @ (np.logaddexp(0, x @ b) - posterior * (x @ b)) + penalty @ (b * b) / 2
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (posterior - p)) - penalty * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6)
        step = np.linalg.solve(curve, slope)
        # a full step may overshoot where the curve is flat
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-6:
            step /= 2
        beta += step
    return beta[:-1], float(beta[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic 0/1): at most about SAMPLE_DOCS of
    each label, chosen by hash before any text is read.  Voters mark significantly more of the toxic
    documents than of the others, however few these are.  Without toxic documents, every score is low."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = materialize(bounded_sample(known, "toxic", SAMPLE_DOCS), "toxicity")
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    counts = sample.mapInArrow(_count_marks, "mark long, toxic long, other long").groupBy("mark").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    best = counts.where((F.col("toxic") >= SUPPORT) & (F.col("toxic") * other > RATIO * F.col("other") * toxic)).select(
        "mark", _evidence(toxic, other).alias("evidence")).where(F.col("evidence") >= EVIDENCE).toArrow()
    voters, evidence = best["mark"].to_numpy().view(np.uint64), best["evidence"].to_numpy()
    if not len(voters):
        return Model(voters, np.zeros(0), -5.0)
    order = np.argsort(voters)
    voters, evidence = voters[order], evidence[order]
    found = sample.select("toxic", "text").mapInArrow(_votes(voters, ("toxic",)), "toxic int, votes array<int>").toArrow()
    marks = found["votes"].combine_chunks()
    owner = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy(zero_copy_only=False))
    marks, harmful = marks.flatten().to_numpy(), found["toxic"].to_numpy()[owner] == 1
    chosen = _choose(owner[harmful], marks[harmful], evidence)
    voters, known = voters[chosen], np.isin(marks, chosen)
    votes = np.zeros((found.num_rows, len(voters)))
    votes[owner[known], np.searchsorted(chosen, marks[known])] = 1
    # each document once more with few of its marks, as short texts have
    votes = np.vstack([votes, votes * (np.random.default_rng(1).random(votes.shape) < 0.3)])
    posterior = label_model(votes, toxic / (toxic + other) if other else 0.5)
    return Model(voters, *_linear(votes, posterior))


def _score(model: Model):
    votes = _votes(model.voters)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            total = np.full(block.num_rows, model.bias)
            marks = pa.concat_arrays([b.column("votes") for b in votes(iter([block]))])
            np.add.at(total, np.repeat(np.arange(block.num_rows), marks.value_lengths().to_numpy(zero_copy_only=False)), model.weights[marks.flatten().to_numpy()])
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])
    return emit


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: doc_id, score (0 to 1) and predicted (1 from 0.5 on).  Null and empty texts hold no mark
    and get the lowest common score."""
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double, predicted int")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled documents; held_out
    marks the others.  A null id is neither learned from nor held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity(docs, labels.where(fold(5) != 0))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
