"""Byte-level BPE with DuckDB inside each Spark task.

A task finds the distinct pieces of its texts and encodes them together: a recursive query looks up
neighbouring tokens in the merge table and contracts each piece's leftmost pair of lowest rank,
until no pair is left.  Decoding joins ids with the vocabulary and puts the bytes back in order."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from banklens.llm.tables import documents, map_batches
from banklens.llm.words import blocks

#: Splits a text into the pieces that are encoded on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces encoded by one query, and encoded pieces that a worker process remembers.
BATCH_PIECES, KNOWN_PIECES = 20_000, 300_000

#: Bytes of text encoded together: enough new pieces to outweigh a query's fixed cost.
BLOCK_BYTES = 1 << 20

#: In a chain, tokens are ids raised by TOKEN (-1: a byte outside the vocabulary), so that every rank is
#: below every token; NONE is no rank or no token.
TOKEN, NONE = 1 << 30, (1 << 31) - 1

# state: a chain for each piece, in which tokens alternate with the rank of the pair around each gap,
# between two ends without a token.  The smallest entry is the lowest rank, at its leftmost place.  A
# round puts the merged token there and looks up only the two pairs that it forms with its neighbours.
_ENCODE = f"""
WITH RECURSIVE state(piece, chain, low) AS (
  SELECT piece, chain, list_min(chain) FROM start
  UNION ALL
  SELECT piece, chain, list_min(chain) FROM (
    SELECT s.piece, list_concat(s.chain[:i - 3],
      [coalesce(l.merged, {NONE}), s.low + {TOKEN}, coalesce(r.merged, {NONE})], s.chain[i + 3:]) AS chain
    FROM (SELECT *, list_position(chain, low) AS i FROM state WHERE low < {TOKEN - 1}) s
    LEFT JOIN merges l ON l.pair = s.chain[i - 3] * 4294967296 + s.low + {TOKEN}
    LEFT JOIN merges r ON r.pair = (s.low + {TOKEN}) * 4294967296 + s.chain[i + 3])
)
SELECT chain[3:-3:2] AS tokens FROM state WHERE low >= {TOKEN - 1} ORDER BY piece"""

_DECODE = "SELECT bytes FROM tokens LEFT JOIN vocabulary USING (id) ORDER BY pos"


class Codec:
    """Encoder and decoder of one vocabulary, given as the text of its rank file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.single = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.double = np.full((256, 256), NONE, dtype=np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 2 and token[:1] in self.ranks and token[1:] in self.ranks:
                self.double[token[0], token[1]] = rank
        merges = np.array([(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items()
                           for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks], np.int64).reshape(-1, 3)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", {"pair": pa.array((merges[:, 0] + TOKEN << 32) + merges[:, 1] + TOKEN),
                               "merged": pa.array(merges[:, 2].astype(np.int32))})
        self._table("vocabulary", {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": pa.array(self.ranks, pa.binary())})
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)  # pieces in the order they were met
        self.known = pa.array([], pa.list_(pa.int32()))  # ids of each numbered piece

    def _table(self, name: str, columns: dict) -> None:
        given = pa.table(columns)  # DuckDB reads it by this name
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        del given

    def _encode(self, pieces: list[str]) -> pa.ListArray:
        """Ids of each piece; a piece in the vocabulary is one token."""
        raw = [piece.encode() for piece in pieces]
        whole = np.array([self.ranks.get(r, -1) for r in raw], dtype=np.int32)
        raw = [r if w < 0 else b"." for r, w in zip(raw, whole)]
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(2 * sizes + 3)])
        at = 2 * np.arange(len(data)) + np.repeat(3 * np.arange(len(raw)) + 2, sizes)
        chains = np.full(offsets[-1], NONE, dtype=np.int32)
        chains[at] = self.single[data] + TOKEN
        near = np.flatnonzero(np.diff(at) == 2)
        chains[at[near] + 1] = self.double[data[near], data[near + 1]]
        chains[offsets[:-1][whole >= 0] + 2] = whole[whole >= 0] + TOKEN
        self._table("start", {"piece": pa.array(np.arange(len(raw), dtype=np.int32)),
                              "chain": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(chains))})
        tokens = self.db.sql(_ENCODE).to_arrow_table()["tokens"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(tokens).to_numpy())]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array((tokens.flatten().to_numpy() - TOKEN).astype(np.int32)))

    def encode(self, texts: list[str]) -> pa.ListArray:
        if len(self.numbers) > KNOWN_PIECES:
            self._forget()
        split = [np.fromiter(map(self.numbers.__getitem__, regex.findall(PIECES, text)), np.int32) for text in texts]
        new = list(islice(self.numbers, len(self.known), None))
        parts = [self._encode(new[at:at + BATCH_PIECES]) for at in range(0, len(new), BATCH_PIECES)]
        self.known = pa.concat_arrays([self.known, *parts])
        ids = self.known.take(pa.array(np.concatenate([np.zeros(0, np.int32), *split])))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.cumsum([0, *map(len, split)]))), ids.values)

    def decode(self, encoded: pa.ListArray) -> list[memoryview]:
        ids = encoded.flatten()
        if not len(ids):
            return [memoryview(b"")] * len(encoded)
        self._table("tokens", {"pos": pa.array(np.arange(len(ids), dtype=np.int32)), "id": ids})
        found = self.db.sql(_DECODE).to_arrow_table()["bytes"].combine_chunks()
        _, offsets, data = found.buffers()  # the tokens' bytes stand there one after the other
        ends = np.frombuffer(offsets, np.int32)[found.offset:][encoded.offsets.to_numpy()].tolist()
        return [memoryview(data)[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> Codec:
    """One codec for all tasks of a worker process, so that common pieces are encoded once."""
    return Codec(ranks)


def _round_trip(ranks: bytes):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        digest = lambda x: hashlib.sha256(x).hexdigest()
        for block in blocks(batches, target=BLOCK_BYTES):
            ids = codec.encode([t or "" for t in block.column("text").to_pylist()])
            listed = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string())), ",")
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()),
                 pa.array([digest(x.as_buffer()) for x in listed]), pa.array([digest(x) for x in codec.decode(ids)]), ids],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])
    return emit


def read_ranks(folder: str, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file of a vocabulary (a line per token: base64 bytes, rank); bounded, a few MB."""
    with open(f"{folder}/{name}", "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text and decode the ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: doc_id, n_tokens, ids_sha256 (of the decimal ids, comma-joined), decoded_sha256 (of the
    decoded bytes) and ids.  A null text is empty: no tokens."""
    return map_batches(
        docs.select("doc_id", "text"), _round_trip(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")


def token_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of each document; the folder of rank files defaults to the
    environment variable TOKENIZER_DIR."""
    import os
    return tokenize(documents(spark, folder), read_ranks(vocabulary or os.environ["TOKENIZER_DIR"])).drop("ids")
