import base64
import hashlib
import os
import random

import pyarrow as pa
import tiktoken

from banklens.llm import byte_bpe
from banklens.llm.byte_bpe import PIECES, Codec, read_ranks, tokenize
from tests.llm.conftest import ODD_TEXTS


def test_equals_tiktoken_and_round_trips(docs_of):
    ranks = read_ranks(os.environ["TOKENIZER_DIR"])
    reference = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=Codec(ranks).ranks, special_tokens={})
    pick = random.Random(2)
    texts = ODD_TEXTS + ["a   b\x1c\x1d x\x85y   z", "don't'S I'll", "日本語 🙂🙂", "²³ ٣4", "-" * 50 + " " * 40 + "q", "<|endoftext|>"]
    texts += ["".join(pick.choice("aeiou thn'.\n  é12ñ") for _ in range(pick.randrange(400))) for _ in range(60)]
    texts += [texts[-1]]
    for r in tokenize(docs_of(texts), ranks).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(text)
        assert r.n_tokens == len(r.ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tokenize(docs_of(["a"]).limit(0), ranks).collect() == []


def test_pieces_of_many_texts_are_encoded_together(monkeypatch):
    """A query has a fixed cost, so 800 kB of text with 2,000 new words must not take one for each small block."""
    queries, fill = [], Codec._table
    monkeypatch.setattr(Codec, "_table", lambda self, name, columns: (queries.append(name), fill(self, name, columns))[1])
    texts = [f" wörd{i}x" * 40 for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2000)), "text": texts})
    rows = pa.Table.from_batches(byte_bpe._round_trip(read_ranks(os.environ["TOKENIZER_DIR"]))(iter([batch])))
    assert rows["decoded_sha256"].to_pylist() == [hashlib.sha256(t.encode()).hexdigest() for t in texts]
    assert queries.count("start") == 1


def test_equal_ranks_and_forgotten_pieces(monkeypatch):
    """Tokens that can be made in several ways, with few pieces encoded at once and remembered."""
    monkeypatch.setattr(byte_bpe, "BATCH_PIECES", 7)
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 20)
    tokens = [bytes([b]) for b in range(256)] + [b"ba", b"aa", b"aaa", b"ab", b"aba", b"bab", b"abab", b"baa", b"bbabb"]
    codec = Codec(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    reference = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=codec.ranks, special_tokens={})
    pick = random.Random(3)
    for _ in range(10):
        texts = ["", *("".join(pick.choice("aaabb ") for _ in range(60)) for _ in range(20))]
        encoded = codec.encode(texts)
        assert encoded.to_pylist() == [reference.encode_ordinary(t) for t in texts]
        assert [bytes(t).decode() for t in codec.decode(encoded)] == texts
    assert codec.encode([""]).to_pylist() == [[]]
    assert Codec(b"YQ== 0").encode(["", "ab"]).to_pylist() == [[], [0, -1]]
    assert Codec(b"").encode([""]).to_pylist() == [[]]
