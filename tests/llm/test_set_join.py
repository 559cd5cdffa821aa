import random
import re

import numpy as np
import pytest

from banklens.llm.set_join import cheapest_prefix, similar_document_groups
from tests.llm.conftest import ODD_TEXTS


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 3 else {tuple(w)} - {()}


def expected(rows, percent):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in set(group)}
    return sorted(((d, len(s), low[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("percent", [90, 60])
def test_equals_brute_force(docs_of, percent):
    pick = random.Random(percent)
    word = lambda: str(pick.randrange(3000))
    rows = []
    for _ in range(10):  # chains of edits around the threshold, all with one common line
        text = [word() for _ in range(pick.randrange(2, 160))] + "this line stands in every text".split()
        for _ in range(14):
            rows.append((len(rows), " ".join(text)))
            for _ in range(pick.randrange(1, 2 + len(text) // 40)):
                at = pick.randrange(len(text))
                text[at:at + pick.choice([0, 1, 1, 2])] = [word()] * pick.choice([0, 1, 1])
    base = [word() for _ in range(120)]  # many light edits of one text, which differ more from each other
    for _ in range(60):
        copy = list(base)
        for _ in range(pick.randrange(5)):
            copy[pick.randrange(120)] = word()
        rows.append((len(rows), " ".join(copy)))
    rows += [(900, rows[3][1].upper()), (2, rows[3][1]), rows[4], (None, "no id here"), (None, rows[9][1])]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    pick.shuffle(rows)
    assert sorted((tuple(r) for r in similar_document_groups(docs_of(rows), percent).collect()), key=str) == expected(rows, percent)


def test_very_long_text(docs_of):
    words = [f"w{i}" for i in range(200_000)]
    got = similar_document_groups(docs_of([" ".join(words), " ".join(words[:190_000]), " ".join(words[:150_000])])).collect()
    assert sorted(map(tuple, got)) == [(0, 199_998, 0), (1, 189_998, 0), (2, 149_998, 2)]


def test_empty_table(docs_of):
    assert similar_document_groups(docs_of(["a"]).limit(0)).collect() == []


def test_prefix_grows_while_it_saves_comparisons():
    assert cheapest_prefix(100, np.array([], np.int64), 90) == (1, 0)
    # every shingle occurs once more only: one match is enough to compare
    assert cheapest_prefix(8, np.array([2] * 8), 90) == (1, 1)
    # the shortest prefix already meets long lists; asking for more matches saves comparisons
    needed, held = cheapest_prefix(100, np.array([2] * 8 + [1000] * 92), 90)
    assert needed > 1 and held == 10 + needed
