import math
import random
import re
from collections import Counter

import pytest

from banklens.llm import ranked_search
from banklens.llm.ranked_search import search_documents
from tests.llm.conftest import ODD_TEXTS


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, count):
    counts = [(d, Counter(terms(t))) for d, t in rows]
    counts = [(d, c) for d, c in counts if c]
    n_docs, n_words, held = len(counts), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    texts = {}
    for item, text in items:
        texts.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in texts.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_words
            scores.append((sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                               for t in wanted if t in c), doc_id))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1] is None, s[1] or 0))[:count]
        out += [(item, i + 1, d, s) for i, (s, d) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("held", [1_000_000, 300])  # all documents at once, or in many blocks
def test_equals_brute_force(spark, docs_of, monkeypatch, held):
    monkeypatch.setattr(ranked_search, "HELD", held)
    monkeypatch.setattr(ranked_search, "TEXTS", 9)
    pick = random.Random(4)
    word = lambda: pick.choice(["The", "of", "É", "a-b", f"w{int(pick.expovariate(0.05))}"])
    rows = [(i, " ".join(word() for _ in range(pick.choice([1, 5, 30, 200])))) for i in range(400)]
    rows += [rows[7]] * 12 + [(3, "another w1 text"), (None, rows[9][1])] + [(500 + i, t) for i, t in enumerate(ODD_TEXTS)]
    items = [(i, " ".join(word() for _ in range(pick.choice([1, 4, 40, 90])))) for i in range(20)]
    items += [items[3], (4, "w1 w2 w3"), (30, None), (31, ""), (32, "nowhere to be found"), (33, "the the THE")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = search_documents(docs_of(rows), table, 15).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, items, 15)
    assert search_documents(docs_of(rows).limit(0), table).collect() == []
    assert search_documents(docs_of(rows), table.limit(0)).collect() == []


def test_very_long_text(spark, docs_of):
    docs = docs_of(["needle " + "hay " * 500_000, "needle hay", "hay"])
    got = search_documents(docs, spark.createDataFrame([(1, "needle")], "item_id long, text string")).collect()
    assert [(r.rank, r.doc_id) for r in sorted(got)] == [(1, 1), (2, 0)]
