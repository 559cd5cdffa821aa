import random
import re

from banklens.operators.components import connected_components
from banklens.llm.near_duplicates import near_duplicate_groups
from tests.llm.conftest import ODD_TEXTS


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def expected(rows):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low.setdefault(find(i), []).append(doc_id)
    low = {k: min((x for x in v if x is not None), default=None) for k, v in low.items()}
    return sorted(((d, len(s), low[find(i)], d == low[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def test_equals_brute_force(docs_of):
    pick = random.Random(5)
    word = lambda: str(pick.randrange(5000))
    rows = []
    for _ in range(12):
        text = [word() for _ in range(pick.randrange(4, 200))]
        for _ in range(12):  # a chain of edits: neighbours are linked, distant ones are not
            rows.append((len(rows), " ".join(text)))
            for _ in range(max(1, len(text) // 60)):
                text[pick.randrange(len(text))] = word()
    rows += [(500, rows[3][1].upper()), (2, rows[3][1]), rows[4], (None, "a text without an id"), (None, rows[9][1])]
    rows += [(600 + i, t) for i, t in enumerate(ODD_TEXTS)]
    pick.shuffle(rows)
    assert sorted((tuple(r) for r in near_duplicate_groups(docs_of(rows)).drop("row", "group").collect()), key=str) == expected(rows)


def test_empty_table(docs_of):
    assert near_duplicate_groups(docs_of([(1, "a")]).limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)} | {300: 200, 200: 200}
