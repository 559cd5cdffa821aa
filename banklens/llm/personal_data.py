"""Personal data in texts: patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The field then labels every
token that holds a digit or an at sign.  Neighbouring tokens share a potential, and so do distant
tokens that repeat or resemble each other (the same name before the at sign, the same last digits),
so a number written once in full and once in another form gets one label.  Loopy belief propagation
runs over all documents of a block at once.  Weights are fitted by pseudo-likelihood on a bounded
sample of documents, with the patterns' matches as labels."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banklens.llm.tables import documents, map_texts
from banklens.llm.words import blocks

KINDS = ("email", "ip", "card", "phone")
#: Documents in the training sample, and the probability from which a token becomes a span.
SAMPLE_DOCS, SURE = 2_000, 0.95

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = frozenset("0123456789()+.-")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of all patterns by start; each kind's matches don't overlap each other."""
    found, at = [], 0
    # an address is looked for around each at sign, so long runs without one cost nothing
    while (sign := text.find("@", at)) >= 0:
        start = sign
        while start > at and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        at = domain.end() if domain else sign + 1
        if domain:
            found.append((start, 0, at))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def tokens(text: str) -> list[tuple[int, int]]:
    """Runs without white space that hold a digit or an at sign; parts of one number are joined."""
    found: list[tuple[int, int]] = []
    end = 0
    for m in re.finditer(r"[0-9@]", text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        stop = end
        while stop > m.end() and text[stop - 1] in ".,;:!?\"'":
            stop -= 1
        if found and found[-1][1] == start - 1 and text[start - 1] == " " and _NUMBER.issuperset(text[start:stop]) and _NUMBER.issuperset(
                text[slice(*found[-1])].replace(" ", "")):
            found[-1] = (found[-1][0], stop)
        else:
            found.append((start, stop))
    return found


def _key(token: str) -> str:
    """Tokens with the same key resemble each other."""
    if "@" in token:
        return token.partition("@")[0].lower()
    digits = "".join(c for c in token if c.isdigit())
    return digits[-7:] if len(digits) >= 7 and _NUMBER.issuperset(token.replace(" ", "")) else token.lower()


_STEPS = ((1, 4, 7, 10, 12, 16, 20), (1, 2, 3, 4), (1, 2, 4), (1, 5))
FEATURES = 4 + sum(len(s) + 1 for s in _STEPS)


def _features(token: str) -> np.ndarray:
    out = np.zeros(FEATURES, np.float32)
    out[:4] = 1, "@" in token, token.startswith("+"), _NUMBER.issuperset(token.replace(" ", ""))
    counts = (sum(c.isdigit() for c in token), token.count("."), token.count("-") + token.count(" "), sum(c.isalpha() for c in token))
    at = 4
    for steps, n in zip(_STEPS, counts):
        out[at + sum(n >= s for s in steps)] = 1
        at += len(steps) + 1
    return out


@dataclass
class Graph:
    """Tokens of a block of texts: owner and place, features, label by pattern (0: none), and the
    two kinds of edges."""

    places: list[tuple[int, int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def build_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    places, features, labels, chain, skip = [], [], [], [], []
    for doc, (text, known) in enumerate(zip(texts, spans)):
        last: dict[str, int] = {}
        at = 0
        for start, end in tokens(text):
            token, me = text[start:end], len(places)
            while at < len(known) and known[at][2] <= start:
                at += 1
            labels.append(next((kind + 1 for a, kind, b in known[at:at + 4] if a < end and b > start), 0))
            if places and places[-1][0] == doc and start - places[-1][2] < 40:
                chain.append((me - 1, me))
            key = _key(token)
            if key in last:  # one edge to the last similar token links them all
                skip.append((last[key], me))
            last[key] = me
            places.append((doc, start, end))
            features.append(_features(token))
    edges = lambda e: np.array(e, np.int64).reshape(-1, 2)
    return Graph(places, np.array(features, np.float32).reshape(-1, FEATURES), np.array(labels, np.int64), edges(chain), edges(skip))


@dataclass
class Field:
    """Weights of the random field: features by label, and label by label for both edges."""

    node: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: Graph, rounds: int = 8) -> np.ndarray:
        """Label probabilities by loopy belief propagation; pattern matches are fixed."""
        size = self.node.shape[1]
        own = graph.features @ self.node
        own -= own.max(axis=1, keepdims=True, initial=0)
        own = np.where(graph.labels[:, None] > 0, np.where(np.arange(size) == graph.labels[:, None], 0, -30.0), own)
        source = np.concatenate([graph.chain, graph.skip, graph.chain[:, ::-1], graph.skip[:, ::-1]])
        pair = np.exp(np.concatenate([np.broadcast_to(w, (len(e), size, size)) for w, e in (
            (self.chain, graph.chain), (self.skip, graph.skip), (self.chain.T, graph.chain), (self.skip.T, graph.skip))]))
        back = np.roll(np.arange(len(source)), -(len(source) // 2))
        messages = np.zeros((len(source), size))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, source[:, 1], messages)
            into = belief[source[:, 0]] - messages[back]
            into = np.exp(into - into.max(axis=1, keepdims=True, initial=-1e9))
            new = np.log(np.einsum("ei,eij->ej", into, pair) + 1e-30)
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True, initial=-1e9))
        belief = own.copy()
        np.add.at(belief, source[:, 1], messages)
        odds = np.exp(belief - belief.max(axis=1, keepdims=True, initial=-1e9))
        return odds / odds.sum(axis=1, keepdims=True)


def _neighbour_labels(edges: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((len(labels), size), np.float32)
    for a, b in ((0, 1), (1, 0)):
        np.add.at(out, (edges[:, a], labels[edges[:, b]]), 1)
    return out


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        texts = [t or "" for t in block.column("text").to_pylist()]
        graph = build_graph(texts, [pattern_spans(t) for t in texts])
        size = len(KINDS) + 1
        rows = np.hstack([graph.features, *(_neighbour_labels(e, graph.labels, size) for e in (graph.chain, graph.skip))])
        yield pa.RecordBatch.from_arrays([pa.array(graph.labels), pa.array(list(rows.astype(np.float32)), pa.list_(pa.float32()))], ["label", "x"])


def train_field(docs: DataFrame, rounds: int = 400, tokens_at_most: int = 50_000) -> Field:
    """Fit the weights on at most SAMPLE_DOCS documents that hold a digit or an at sign, chosen by
    hash.  Each token predicts its label from its features and its neighbours' labels; for half of
    the tokens the features are hidden, so that the neighbours' part is learned too."""
    some = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("doc_id", F.lit("field")).alias("order"))
    top = some.orderBy("order").limit(SAMPLE_DOCS).agg(F.max("order")).first()[0]
    chosen = docs.where(F.col("text").rlike("[0-9@]") & (F.xxhash64("doc_id", F.lit("field")) <= F.lit(top if top is not None else 0)))
    rows = chosen.select("text").mapInArrow(_examples, "label long, x array<float>").limit(tokens_at_most).collect()
    size = len(KINDS) + 1
    weights = np.zeros((FEATURES + 2 * size, size))
    if rows:
        x, y = np.array([r.x for r in rows], dtype=np.float64), np.array([r.label for r in rows])
        x[np.random.default_rng(8).random(len(x)) < 0.5, 1:FEATURES] = 0
        target, moment = np.eye(size)[y], np.zeros_like(weights)
        for _ in range(rounds):
            z = x @ weights
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            moment = 0.9 * moment + x.T @ (target - p) / len(x) - 1e-4 * weights
            weights += 0.5 * moment
    node, chain, skip = np.split(weights, [FEATURES, FEATURES + size])
    return Field(node, chain, skip)


def _describe(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _redact(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_RESULT = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "redacted"]


def _find(model: Field, keep: list[str]):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = pc.fill_null(block.column("text"), "")
            rows = np.flatnonzero(pc.match_substring_regex(column, "[0-9@]").to_numpy(zero_copy_only=False))
            texts = column.take(pa.array(rows)).to_pylist()
            base = [pattern_spans(t) for t in texts]
            graph = build_graph(texts, base)
            spans = [list(s) for s in base]
            odds = model.marginals(graph)
            for i in np.flatnonzero((odds[:, 1:].max(axis=1, initial=0) >= SURE) & (graph.labels == 0)):
                doc, start, end = graph.places[i]
                spans[doc].append((start, int(odds[i, 1:].argmax()), end))
            n = block.num_rows
            counts, digests, described = np.zeros((len(KINDS), n), np.int64), [hashlib.sha256(b"").hexdigest()] * n, [""] * n
            redacted: dict[int, str] = {}
            for row, text, own, all_spans in zip(rows.tolist(), texts, base, spans):
                for _, kind, _ in own:
                    counts[kind, row] += 1
                digests[row] = hashlib.sha256(_describe(own).encode()).hexdigest()
                all_spans.sort()
                described[row] = _describe(all_spans)
                if all_spans:
                    redacted[row] = _redact(text, all_spans)
            changed = [redacted.get(i) for i in range(n)]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), *map(pa.array, counts), pa.array(digests), pa.array(described), pc.coalesce(pa.array(changed, pa.string()), block.column("text"))],
                [*keep, *_RESULT])
    return emit


def find_personal_data(docs: DataFrame, model: Field, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Find personal data in each whole text.

    ``docs`` needs ``text`` and the columns named in ``keep``, which are passed on; others are
    ignored.  Returns one row per input row: these columns, n_email, n_ip, n_card, n_phone (pattern matches), base_sha256 (of the matches as
    kind:start:end, by start, comma-joined; code points, end exclusive), spans (matches and spans of
    the field, in the same form) and redacted (the text with a mark in place of each span; null for a
    null text, which holds nothing)."""
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_texts(docs, _find(model, list(keep)), keep, f"{counts}, base_sha256 string, spans string, redacted string")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    docs = documents(spark, folder)
    return find_personal_data(docs, train_field(docs)).drop("redacted")
