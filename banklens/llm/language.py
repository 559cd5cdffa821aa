"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards, gives every byte position a probability for
each language, and a document's probabilities are the mean over all its positions.  As the state
starts anew with each word, a task runs the network once per distinct word.  The model is small
and is trained in NumPy by backpropagation through time on a bounded sample of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.tables import bounded_sample, documents, fold, map_texts
from banklens.llm.words import WHITE, blocks, find_words

UNDETERMINED = "und"
#: Width of each direction's state; longer words are read in pieces of so many bytes.
WIDTH, LONGEST = 16, 48
#: Bounds of the training sample: documents and words for each language.
SAMPLE_DOCS, SAMPLE_WORDS = 400, 8_000
#: Distinct words that a task remembers.
KNOWN_WORDS = 600_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """Gated recurrent unit of one reading direction: update gate, reset gate, candidate."""

    inputs: np.ndarray   # byte -> 3 * WIDTH
    state: np.ndarray    # WIDTH -> 3 * WIDTH
    tape: list = field(default_factory=list)

    def forward(self, text: np.ndarray, active: np.ndarray, keep: bool = False) -> np.ndarray:
        """States for ``text`` (steps x words, longest words first; active: words per step)."""
        w = self.state.shape[0]
        out = np.zeros((len(active), text.shape[1], w), np.float32)
        h = np.zeros((text.shape[1], w), np.float32)
        self.tape = []
        for t, n in enumerate(active):
            before = h[:n]
            x, u = self.inputs[text[t, :n]], before @ self.state
            gates = _sigmoid(x[:, :2 * w] + u[:, :2 * w])
            update, reset = gates[:, :w], gates[:, w:]
            new = np.tanh(x[:, 2 * w:] + reset * u[:, 2 * w:])
            after = new + update * (before - new)
            if keep:
                self.tape.append((text[t, :n], before.copy(), update, reset, new, u[:, 2 * w:]))
            h[:n] = after
            out[t, :n] = after
        return out

    def backward(self, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables, from the gradient of every state."""
        w = self.state.shape[0]
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        carry = np.zeros(grad.shape[1:], np.float32)
        for t in range(len(self.tape) - 1, -1, -1):
            text, before, update, reset, new, u_new = self.tape[t]
            n = len(text)
            d = grad[t, :n] + carry[:n]
            d_new = d * (1 - update) * (1 - new * new)
            d_x = np.concatenate([d * (before - new) * update * (1 - update), d_new * u_new * reset * (1 - reset), d_new], axis=1)
            d_u = d_x.copy()
            d_u[:, 2 * w:] *= reset
            np.add.at(d_inputs, text, d_x)
            d_state += before.T @ d_u
            carry[:n] = d * update + d_u @ self.state.T
        return d_inputs, d_state


def _pack(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as columns, longest first: order, forward text, backward text, active words per step."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-sizes, kind="stable")
    text = np.zeros((len(words), int(sizes.max())), np.uint8)
    text[np.arange(text.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    text, sizes = text[order], sizes[order]
    back = np.take_along_axis(text, np.maximum(sizes[:, None] - 1 - np.arange(text.shape[1]), 0), axis=1)
    active = np.count_nonzero(sizes[:, None] > np.arange(text.shape[1]), axis=0)
    return order, text.T, back.T, active


def _turn(states: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Reorder steps of the other direction to this one's positions (its own inverse)."""
    sizes = np.count_nonzero(np.arange(states.shape[1])[:, None] < active, axis=1)
    at = np.maximum(sizes - 1 - np.arange(states.shape[0])[:, None], 0)
    return np.take_along_axis(states, at[:, :, None], axis=0)


class Network:
    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.ahead, self.back = (Direction(make(256, 3 * WIDTH), make(WIDTH, 3 * WIDTH)) for _ in range(2))
        self.out, self.bias = make(2 * WIDTH, len(languages)), np.zeros(len(languages), np.float32)

    def _positions(self, words: list[bytes], keep: bool = False):
        order, text, back, active = _pack(words)
        states = np.concatenate([self.ahead.forward(text, active, keep), _turn(self.back.forward(back, active, keep), active)], axis=2)
        logits = states @ self.out + self.bias
        logits -= logits.max(axis=2, keepdims=True, initial=-1e9)
        odds = np.exp(logits)
        inside = np.arange(len(words)) < active[:, None]
        return order, active, inside, states, odds / odds.sum(axis=2, keepdims=True)

    def totals(self, words: list[bytes]) -> np.ndarray:
        """Probabilities of each word, summed over its positions."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        by_size = sorted(range(len(words)), key=lambda i: len(words[i]))
        for at in range(0, len(words), 1024):
            part = by_size[at:at + 1024]
            order, _, inside, _, odds = self._positions([words[i] for i in part])
            out[np.array(part)[order]] = (odds * inside[:, :, None]).sum(axis=0)
        return out

    def train(self, words: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 256, rate: float = 0.01, seed: int = 5) -> None:
        """Fit by Adam on the cross-entropy of every position's label."""
        rng = np.random.default_rng(seed)
        weights = [self.ahead.inputs, self.ahead.state, self.back.inputs, self.back.state, self.out, self.bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            shuffled = rng.permutation(len(words))
            for at in range(0, len(words), batch):
                part = shuffled[at:at + batch]
                order, active, inside, states, odds = self._positions([words[i] for i in part], keep=True)
                odds[:, np.arange(len(part)), labels[part][order]] -= 1
                odds *= inside[:, :, None] / inside.sum()
                d_states = odds @ self.out.T
                grads = [*self.ahead.backward(d_states[:, :, :WIDTH]),
                         *self.back.backward(_turn(d_states[:, :, WIDTH:], active)),
                         np.einsum("tbi,tbj->ij", states, odds), odds.sum(axis=(0, 1))]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        self.ahead.tape, self.back.tape = [], []


def train_languages(docs: DataFrame) -> Network:
    """Fit the network on documents with a language: at most about SAMPLE_DOCS documents and
    SAMPLE_WORDS words for each language, chosen by hash."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    word = bounded_sample(labelled, "lang", SAMPLE_DOCS).select("doc_id", "lang", F.posexplode(F.split("text", r"[\x20\x09-\x0D]+")).alias("pos", "word"))
    # long words in the pieces that prediction reads
    pieces = F.expr(f"transform(sequence(0, (octet_length(word) - 1) div {LONGEST}), i -> substring(encode(word, 'utf-8'), int(i * {LONGEST} + 1), {LONGEST}))")
    word = word.where("word != ''").select("doc_id", "lang", "pos", F.posexplode(pieces).alias("part", "word")).select(
        F.xxhash64("doc_id", "pos", "part").alias("doc_id"), "lang", "word")
    languages = [r.lang for r in word.select("lang").distinct().orderBy("lang").collect()]  # the network has an output for each
    rows = sorted(bounded_sample(word, "lang", SAMPLE_WORDS).select("doc_id", "word", "lang").collect())
    network = Network(languages)
    if rows:
        at = {name: i for i, name in enumerate(languages)}
        network.train([bytes(r.word) for r in rows], np.array([at[r.lang] for r in rows]))
    return network


def _predict(network: Network, keep: list[str]):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = np.zeros(0, np.uint64), np.zeros((0, len(network.languages)), np.float32)
        names = np.array([*network.languages, UNDETERMINED], dtype=object)
        for block in blocks(batches):
            words = find_words(block.column("text"), WHITE)
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            place = np.searchsorted(known, distinct)
            fresh = np.flatnonzero(np.searchsorted(known, distinct, "right") == place)
            if len(fresh):
                if len(known) + len(fresh) > KNOWN_WORDS:
                    known, totals, place, fresh = known[:0], totals[:0], np.zeros_like(place), np.arange(len(distinct))
                data, pieces, owner = words.data.tobytes(), [], []
                for i, a, b in zip(fresh.tolist(), words.start[first[fresh]].tolist(), words.end[first[fresh]].tolist()):
                    for at in range(a, b, LONGEST):
                        pieces.append(data[at:min(at + LONGEST, b)])
                        owner.append(i)
                sums = np.zeros((len(distinct), len(network.languages)), np.float32)
                np.add.at(sums, owner, network.totals(pieces))
                known, totals = np.insert(known, place[fresh], distinct[fresh]), np.insert(totals, place[fresh], sums[fresh], axis=0)
            running = np.zeros((len(words.hashes) + 1, len(network.languages)))
            np.cumsum(totals[np.searchsorted(known, distinct)][which], axis=0, dtype=np.float64, out=running[1:])
            pooled = running[words.first[1:]] - running[words.first[:-1]]
            lettered = pc.fill_null(pc.match_substring_regex(block.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            share = pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
            sure = lettered & (share.sum(axis=1) > 0)
            best = np.where(sure, share.argmax(axis=1) if share.shape[1] else 0, len(network.languages))
            score = np.where(sure, share.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))],
                [*keep, "lang_pred", "score"])
    return emit


def identify_languages(docs: DataFrame, network: Network, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of each whole text.

    ``docs`` needs ``text`` and the columns named in ``keep``, which are passed on; others are
    ignored.  Returns one row per input row: these columns, lang_pred (`und` for null texts and texts without a letter, or if the network
    knows no language) and score (mean probability over all positions; 0 for `und`)."""
    return map_texts(docs, _predict(network, list(keep)), keep, "lang_pred string, score double")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents; held_out marks
    the others.  A null id is neither learned from nor held out."""
    docs = documents(spark, folder)
    network = train_languages(docs.where(fold(4) != 2))
    return identify_languages(docs, network).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
