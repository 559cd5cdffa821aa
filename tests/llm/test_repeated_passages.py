import hashlib
import random
import re
from collections import Counter

from banklens.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages
from tests.llm.conftest import ODD_TEXTS


def expected(rows, length=35):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(out, key=str)


def test_cover_meets_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force(docs_of):
    pick = random.Random(3)
    word = lambda n: " ".join(pick.choice("aé b cc ddd e. F g-h".split()) + str(pick.randrange(30)) for _ in range(n))
    shared = [word(n) for n in (33, 34, 35, 36, 60, 90)]
    rows = [(i, " ".join(pick.choice([word(pick.randrange(1, 40)), pick.choice(shared)]) for _ in range(pick.randrange(1, 7))))
            for i in range(120)]
    rows += [(200, "la " * 36), (201, "la " * 35), (202, word(3000)), rows[5], rows[5], (5, "other text"), (None, rows[7][1])]
    rows += [(300 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = remove_repeated_passages(docs_of(rows)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_empty_table(docs_of):
    assert remove_repeated_passages(docs_of([(1, "a")]).limit(0)).collect() == []
