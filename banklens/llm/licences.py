"""Finds licence notices in texts with a generalised suffix automaton of licence tokens.

The automaton accepts every run of words of every template.  Streaming a text through it gives the
matching statistics: at each word, the longest run ending there that some template holds.  Long
matches of one template that follow each other, in the text and in the template, are chained; a
chain that covers enough of the template labels the text, if the words that tell the licence from
those with a similar notice stand there too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from banklens.llm.tables import documents
from banklens.llm.words import NOT_ALNUM, blocks, find_words

#: Phrases that label a text wherever their words stand next to each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices by which works name their licence, in the words of the licences' own publishers.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    "agpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-sa": "licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nd": "licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-nc-sa": "licensed under a creative commons attribution noncommercial sharealike 4 0 international license",
    "cc-by-nc-nd": "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: Words that tell a licence from others with a similar notice: one of these runs must begin within the notice.
NAMES = {
    "mit": ["deal in the software"],
    "apache-2": ["apache license"],
    "gpl-3": ["gnu general public license version 3", "gnu general public license v3", "gnu general public license v 3", "gnu general public license 3"],
    "gpl": ["gnu general public license"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    "agpl": ["gnu affero general public license"],
    "mpl-2": ["mozilla public license"],
    "cc-by": ["attribution 4"],
    "cc-by-nc": ["attribution noncommercial 4", "attribution non commercial 4"],
    "cc-by-sa": ["attribution sharealike 4", "attribution share alike 4"],
    "cc-by-nd": ["attribution noderivatives 4", "attribution no derivatives 4"],
    "cc-by-nc-sa": ["attribution noncommercial sharealike 4", "attribution non commercial share alike 4"],
    "cc-by-nc-nd": ["attribution noncommercial noderivatives 4", "attribution non commercial no derivatives 4"],
}

#: Words of the shortest match that is chained, most words between chained matches, and the
#: share of a template that a chain must cover.
MATCH, GAP, COVERED = 4, 6, 0.6


class Automaton:
    """Suffix automaton of several word sequences (lists of word ids)."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        # for each state: sequences that hold it, and where it first ends in them
        self.ends: list[dict[int, int]] = [{} for _ in self.next]
        for i, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence):
                state = self.next[state][word]
                self.ends[state].setdefault(i, at + 1)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            above = self.ends[self.link[state]]
            for i, at in self.ends[state].items():
                above[i] = min(at, above.get(i, at))

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of ``word`` as a state whose longest run is one word longer than ``state``'s."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word: the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str], names: dict[str, list[str]]):
        owners = [label for label, runs in names.items() for _ in runs]
        texts = [*phrases, *templates.values(), *(run for runs in names.values() for run in runs)]
        words = find_words(pa.array(texts), NOT_ALNUM, lower=True)
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        sequences = [ids[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
        self.names: dict[str, list[list[int]]] = {}
        for label, run in zip(owners, sequences[len(phrases) + len(templates):]):
            self.names.setdefault(label, []).append(run)
        sequences = sequences[:len(phrases) + len(templates)]
        self.labels = [*phrases.values(), *templates]
        self.sizes, self.phrases = [len(s) for s in sequences], len(phrases)
        self.automaton = Automaton(sequences)
        self.shortest = min([MATCH, *self.sizes[:self.phrases]])
        # phrases that end in each state: those whose own state lies on its suffix links
        whole = {}
        for i, sequence in enumerate(sequences[:self.phrases]):
            state = 0
            for word in sequence:
                state = self.automaton.next[state][word]
            whole.setdefault(state, []).append(i)
        self.done: list[list[int]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.done)), key=self.automaton.length.__getitem__):
            self.done[state] = whole.get(state, []) + self.done[self.automaton.link[state]]

    def scan(self, words: list[int], offset: int, places: list, matches: list) -> None:
        """Add phrase places (start, phrase) and maximal matches (template, start, end, end in the
        template) of a run of known words that starts at word ``offset``."""
        before = (0, 0)
        for at, (state, length) in enumerate([*self.automaton.statistics(words), (0, 0)]):
            if length <= before[1] and before[1] >= MATCH:
                for i, end in self.automaton.ends[before[0]].items():
                    if i >= self.phrases:
                        matches.append((i, offset + at - before[1], offset + at, end))
            for i in self.done[state]:
                if self.sizes[i] <= length:
                    places.append((offset + at + 1 - self.sizes[i], i))
            before = (state, length)

    def spans(self, matches: list) -> list[tuple[str, int, int, float]]:
        """Chains of matches: label, first word, end, covered share of the template."""
        chains: dict[int, list[list[int]]] = {}
        for i, start, end, to in sorted(matches):
            own = chains.setdefault(i, [])
            if own and start - own[-1][1] <= GAP and to > own[-1][2]:
                last = own[-1]
                last[3] += min(end - max(start, last[1]), to - last[2])
                last[1], last[2] = max(end, last[1]), to
            else:
                own.append([start, end, to, end - start])
        return [(self.labels[i], a, b, min(1.0, n / self.sizes[i])) for i, own in chains.items() for a, b, _, n in own]

    def named(self, label: str, words: list[int], start: int, end: int) -> bool:
        """Whether a run that tells this licence from others begins in the words start to end."""
        runs = self.names.get(label)
        return not runs or any(words[at:at + len(run)] == run for run in runs for at in range(start, end))


_RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, spans array<struct<label:string,first:int,end:int,covered:double>>")


def _scan(phrases: dict[str, str], templates: dict[str, str], names: dict[str, list[str]]):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates, names)
        for block in blocks(batches):
            words = find_words(block.column("text"), NOT_ALNUM, lower=True)
            ids = np.searchsorted(scanner.vocabulary, words.hashes).clip(max=len(scanner.vocabulary) - 1)
            known = scanner.vocabulary[ids] == words.hashes
            # runs of known words within a document; shorter runs hold no phrase and no match
            edge = np.zeros(len(known) + 1, dtype=bool)
            edge[words.first] = True
            starts = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])))
            ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False))) + 1
            long = ends - starts >= scanner.shortest
            starts, ends = starts[long], ends[long]
            owner = np.searchsorted(words.first, starts, "right") - 1
            found: list[tuple[list, list]] = [([], []) for _ in range(block.num_rows)]
            for doc, a, b in zip(owner.tolist(), starts.tolist(), ends.tolist()):
                scanner.scan(ids[a:b].tolist(), a - int(words.first[doc]), *found[doc])
            rows = []
            ids[~known] = -1
            for doc_id, first, n, (places, matches) in zip(block.column("doc_id").to_pylist(), words.first.tolist(), words.counts().tolist(), found):
                at = [p for p, _ in places]
                base = {scanner.labels[i] for _, i in places}
                spans = scanner.spans(matches)
                whole = [s for s in spans if s[3] >= COVERED]
                if whole:
                    text = ids[first:first + n].tolist()
                    whole = [s for s in whole if scanner.named(s[0], text, s[1], s[2])]
                more = {s[0] for s in whole}
                rows.append({
                    "doc_id": doc_id, "n_words": n, "n_base": len(at), "first_word": min(at, default=None), "last_word": max(at, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | more)),
                    "score": 1.0 if base else max((s[3] for s in spans), default=0.0),
                    "spans": [dict(zip(("label", "first", "end", "covered"), s)) for s in whole]})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
    return emit


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int32()), ("end", pa.int32()), ("covered", pa.float64())])))])


def find_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  names: dict[str, list[str]] = NAMES) -> DataFrame:
    """Label the licences that each whole text names.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``phrases`` maps phrases to
    labels, ``templates`` labels to notices and ``names`` labels to the runs of words
    of which a notice must hold one (a label without any needs none).  Returns one row per input row: doc_id, n_words, n_base
    (places of phrases), first_word and last_word (their smallest and largest start, or null),
    base_labels (of phrases), labels (with those of covered templates), score (1 with a phrase, else
    the best coverage) and spans (label, first word, end, covered share).  A null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(_scan(phrases, templates, names), _RESULT)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    return find_licences(documents(spark, folder)).drop("spans")
