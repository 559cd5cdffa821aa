import hashlib
import random
import re

from banklens.llm.decontamination import benchmark_hits, build_index, proximity_matches
from tests.llm.conftest import ODD_TEXTS


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, length=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + length]), set()).add(str(item))
    out = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_equals_brute_force(spark, docs_of):
    pick = random.Random(1)
    text = lambda n: " ".join(pick.choice(["The", "of", "É", "a-b", f"w{pick.randrange(60)}"]) for _ in range(n))
    items = [(i, text(pick.choice([1, 3, 9, 10, 11, 30]))) for i in range(25)] + [(30, None), (31, ""), (32, "the THE the"), (33, "the the the")]
    items += [items[0], (40, items[5][1])]
    rows = [(i, " ".join(pick.choice([text(15), (items[pick.randrange(25)][1])]) for _ in range(6))) for i in range(150)]
    rows += [(200, "the " * 30), rows[3], (3, "other"), (None, rows[4][1])] + [(300 + i, t) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, term int")
    got = benchmark_hits(docs_of(rows), table).drop("item_ids").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, items)
    assert not any(r.contaminated for r in benchmark_hits(docs_of(rows), table.limit(0)).collect())
    assert benchmark_hits(docs_of(rows).limit(0), table).collect() == []


def test_proximity(spark, docs_of):
    docs = docs_of(["red fox x x x old barn", "barn x fox x old", "fox " + "x " * 30 + "old barn", "fox old"])
    items = spark.createDataFrame([(1, "fox old barn")], "item_id long, text string")
    got = proximity_matches(docs, build_index(docs), items, terms=3, span=8).collect()
    assert sorted((r.doc_id, r.start) for r in got) == [(0, 1), (1, 0)]
