"""Licence scan: licence notices in documents, by fixed phrases and by set similarity.

A phrase counts wherever its words stand consecutively. Beyond that, a document gets the label of every
licence notice of which it holds enough in one place, wherever its lines end. This finds notices with changed,
missing or added words. It is an exact set-similarity join: the words of each notice are ordered by how many
documents of the corpus hold them, rarest first, and a document is searched for a notice only if it passes the
prefix, length and positional filters, none of which loses a match.

Some licences share nearly all of their notice. Where one licence's notice would pass for another's, the words
that only one of them has decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices of common licences, as texts carry them.
NOTICES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software",
    ),
    "apache-2": ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license",),
    "gpl": (
        "licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published "
        "by the free software foundation",
    ),
    "lgpl": (
        "licensed under the gnu lesser general public license version 3",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
        "published by the free software foundation",
    ),
    "agpl": (
        "licensed under the gnu affero general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as "
        "published by the free software foundation",
    ),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v 2 0",),
    "cc-by": ("licensed under a creative commons attribution international license",),
    "cc-by-sa": ("licensed under a creative commons attribution sharealike international license",),
    "cc-by-nd": ("licensed under a creative commons attribution noderivatives international license",),
    "cc-by-nc": ("licensed under a creative commons attribution noncommercial international license",),
    "cc-by-nc-sa": ("licensed under a creative commons attribution noncommercial sharealike international license",),
    "cc-by-nc-nd": ("licensed under a creative commons attribution noncommercial noderivatives international license",),
}

#: Least share of a notice's distinct words that must stand in one place.
CONTAINMENT = 0.8
#: Words that a place may have for each word of the notice, and besides.
_STRETCH, _MORE_WORDS = 1.5, 4

#: A-Z in lower case; all other ASCII but digits and a-z become spaces.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _word_counts(documents: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of `words` stands; one number per word reaches the caller."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(words, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for word in words.intersection(_words(text)):
                    counts[word] += 1
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})

    rows = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in rows.collect()}


class _Notices:
    """The notices with their words in global order, and the index of their prefixes."""

    def __init__(self, notices: dict[str, tuple[str, ...]], counts: dict[bytes, int], containment: float):
        given = [(label, _words(text)) for label, texts in notices.items() for text in texts if _words(text)]
        every = sorted({word for _, words in given for word in words}, key=lambda word: (counts.get(word, 0), word))
        self.rank = {word: i for i, word in enumerate(every)}
        self.labels = [label for label, _ in given]
        self.sets = [sorted({self.rank[word] for word in words}) for _, words in given]
        self.room = [int(_STRETCH * len(words)) + _MORE_WORDS for _, words in given]
        self.least = [ceil(containment * len(words) - 1e-9) for words in self.sets]
        self.prefix: dict[int, list[tuple[int, int]]] = {}
        for notice, words in enumerate(self.sets):
            for at, word in enumerate(words[: len(words) - self.least[notice] + 1]):
                self.prefix.setdefault(word, []).append((notice, at))
        self.rare = frozenset(word for word, rank in self.rank.items() if rank in self.prefix)
        # Of each notice of another licence that would pass for this one: the words that only this one has, and only the other.
        self.rivals = [
            [(mine - other, other - mine) for label, other in zip(self.labels, map(set, self.sets), strict=True) if label != self.labels[i] and len(mine & other) >= self.least[i] and mine != other]
            for i, mine in enumerate(map(set, self.sets))
        ]

    def matches(self, text: list[bytes]) -> dict[str, float]:
        """Labels of the notices of which one place of `text` holds enough, with the largest share there."""
        if self.rare.isdisjoint(text):
            return {}
        places = [(at, self.rank[word]) for at, word in enumerate(text) if word in self.rank]
        ranks = sorted({rank for _, rank in places})
        found: dict[str, float] = {}
        checked = set()
        for at, rank in enumerate(ranks):
            for notice, place in self.prefix.get(rank, ()):
                if notice in checked:
                    continue
                checked.add(notice)  # this is the first word that both hold
                words, least = self.sets[notice], self.least[notice]
                if min(len(words) - place, len(ranks) - at) < least:
                    continue
                if len(set(words).intersection(ranks)) >= least and (common := self._densest(places, notice)):
                    label = self.labels[notice]
                    found[label] = max(found.get(label, 0), common / len(words))
        return found

    def _densest(self, places: list[tuple[int, int]], notice: int) -> int:
        """The most distinct words of `notice` that stand in one place where it is no other licence's; 0 if too few."""
        mine, rivals = set(self.sets[notice]), self.rivals[notice]
        places = [place for place in places if place[1] in mine.union(*(theirs for _, theirs in rivals))]
        inside: Counter[int] = Counter()
        most = first = common = 0
        for at, rank in places:
            inside[rank] += 1
            common += rank in mine and inside[rank] == 1
            while places[first][0] <= at - self.room[notice]:
                gone = places[first][1]
                inside[gone] -= 1
                common -= gone in mine and not inside[gone]
                first += 1
            if common > most and common >= self.least[notice] and all(self._held(ours, inside, 1) > self._held(theirs, inside, 0) for ours, theirs in rivals):
                most = common
        return most

    @staticmethod
    def _held(words: set[int], inside: Counter[int], none: int) -> float:
        return sum(inside[word] > 0 for word in words) / len(words) if words else none


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, tuple[str, ...]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Licence phrases and labels of each document (doc_id, text): one row per input row.

    Words are runs of digits, a-z and non-ASCII characters after lower-casing A-Z. `n_base` counts
    all places of the phrases, `first_word` and `last_word` are their smallest and largest first
    word (null without any). `labels` adds the labels of similar notices; `score` is 1 with a
    phrase, else the largest share of a notice found in one place, 0 below the threshold.
    A null or empty text has no words, empty labels and score 0.
    """
    index = _Notices(
        notices,
        _word_counts(documents, frozenset(word for texts in notices.values() for text in texts for word in _words(text))),
        containment,
    )
    needles = [(b" " + phrase.encode() + b" ", label) for phrase, label in phrases.items()]

    def scan(text: str | None) -> tuple:
        words = _words(text)
        flat, places, base = b" " + b" ".join(words) + b" ", [], set()
        for needle, label in needles:
            at, before, word = flat.find(needle), 0, 0
            while at >= 0:
                word += flat.count(b" ", before, at)
                places.append(word)
                base.add(label)
                at, before = flat.find(needle, at + 1), at
        similar = index.matches(words)
        return (
            len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | similar.keys())), 1.0 if base else max(similar.values(), default=0.0),
        )

    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [part.split()[0] for part in _SCHEMA.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan_batches, _SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and their places in every document."""
    return scan_licenses(table(spark, folder, "documents"))
