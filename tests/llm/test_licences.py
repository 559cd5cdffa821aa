import random
import re

from banklens.llm.licences import PHRASES, TEMPLATES, Automaton, find_licences
from tests.llm.conftest import ODD_TEXTS


def test_matching_statistics_equal_brute_force():
    pick = random.Random(4)
    for _ in range(40):
        sequences = [[pick.randrange(3) for _ in range(pick.randrange(1, 12))] for _ in range(3)]
        text = [pick.randrange(4) for _ in range(40)]
        runs = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i, len(s) + 1)}
        for at, (_, length) in enumerate(Automaton(sequences).statistics(text)):
            assert length == max(n for n in range(at + 2) if tuple(text[at + 1 - n:at + 1]) in runs)


def test_phrases_equal_brute_force(docs_of):
    pick = random.Random(6)
    part = ["under the", "MIT License", "under the MIT License.", "Apache License, Version 2.0", "CC BY-NC", "cc", "by nc", "É", "the", "word"]
    texts = ODD_TEXTS + [" ".join(pick.choice(part) for _ in range(pick.randrange(30))) for _ in range(200)]
    rows = {r.doc_id: r for r in find_licences(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for p, label in PHRASES.items() for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
        r, starts = rows[i], [k for k, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(at), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_covered_templates(docs_of):
    notice = TEMPLATES["bsd"].split()
    texts = [" ".join(["intro"] * 3 + notice[:9] + ["x"] + notice[10:] + ["end"]), " ".join(notice[:6]), "of the and to"]
    rows = sorted(find_licences(docs_of(texts)).collect())
    assert [r.labels for r in rows] == ["bsd", "", ""]
    assert (rows[0].spans[0].first, rows[0].spans[0].end) == (3, 3 + len(notice))
    assert rows[0].score > 0.9 and 0 < rows[1].score < 0.6
    assert find_licences(docs_of(texts).limit(0)).collect() == []


def test_similar_notices_are_told_apart(docs_of):
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    free = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published"
    texts = {
        creative.format("Attribution"): "cc-by",
        creative.format("Attribution-NonCommercial"): "cc-by-nc",
        creative.format("Attribution-Non-Commercial"): "cc-by-nc",
        creative.format("Attribution-ShareAlike"): "cc-by-sa",
        creative.format("Attribution-NonCommercial-ShareAlike"): "cc-by-nc-sa",
        free.format("program", "General Public License"): "gpl",
        free.format("library", "Lesser General Public License"): "lgpl",
        free.format("program", "Lesser General Public License"): "lgpl",
        free.format("program", "Affero General Public License"): "agpl",
        "This work is licensed under the GNU General Public License v3.": "gpl-3",
        "This work is licensed under the GNU General Public License version 2.": "",
    }
    assert [r.labels for r in sorted(find_licences(docs_of(list(texts))).collect())] == list(texts.values())
    assert {r.labels for r in find_licences(docs_of(list(TEMPLATES.values()))).collect()} >= set(TEMPLATES)
