"""Licences in texts, with how much of each is there and where.

The templates are whole licence texts, the notices that licences ask to be put
into source files, and common one-line references.  Long ones are handled in
parts of up to ``PART`` words.  Their fingerprints, the least hash of every few
neighbouring word triples, form an inverted index.  A part is a candidate if the
text shares a fingerprint with it, or one for every ``EVIDENCE`` words of a
longer part, and so are the neighbours of a part that is found.  The words around are then aligned with the part in a narrow band,
which allows for words changed, added or left out.  Parts found in order make
up a template, which counts from ``MIN_COVERAGE`` of its words on.

Null and empty texts hold no notice.  Repeated rows and null ids are treated
like any other row.  A licence that occurs several times in a text is reported
each time; of templates that claim the same words, the one with most of them.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import words as W

TRIPLE = 3
WINDOW = 3  # any TRIPLE + WINDOW - 1 equal words share a fingerprint
BAND = 6  # words by which text and notice may drift apart
MIN_COVERAGE = 0.8
PART = 64
EVIDENCE = 20

# Whole texts, in the folder "licenses".
TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")

# The notice for source files of the GNU licences: name, version and the words
# by which the notices differ.
_GNU = """{what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version. {what} is distributed in
the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {name} for more details."""
GNU_NOTICES = {
    "GPL-2.0": ("This program", "General Public License", "2"),
    "GPL-3.0": ("This program", "General Public License", "3"),
    "LGPL-2.1": ("This library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("This library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("This program", "Affero General Public License", "3"),
}

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT (permission)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                        "and associated documentation files",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "Apache-2.0 (notice)": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "MPL-2.0 (notice)": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}


def templates() -> dict[str, str]:
    """All templates by name; whole texts and notices are marked as such."""
    texts = {f"{name} (text)": (files(__package__) / "licenses" / f"{name}.txt").read_text("utf-8") for name in TEXTS}
    gnu = {f"{name} (notice)": _GNU.format(what=what, name=title, version=version)
           for name, (what, title, version) in GNU_NOTICES.items()}
    return NOTICES | gnu | texts


class Index(NamedTuple):
    names: list[str]
    sizes: np.ndarray  # words of each template
    owner: np.ndarray  # the template of each part
    words: list[np.ndarray]  # of each part
    hashes: np.ndarray  # sorted fingerprints
    part: np.ndarray
    at: np.ndarray


def fingerprints(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen word triples of some texts and where they start; texts with
    fewer than WINDOW triples keep them all."""
    triples, at, begin = W.shingle_hashes(words, first, TRIPLE)
    if not len(triples):
        return triples, at
    chosen = np.repeat(np.diff(begin) <= WINDOW, np.diff(begin))
    if len(triples) >= WINDOW:
        least = W.slide(triples, WINDOW, np.minimum)
        for k in range(WINDOW):
            chosen[k:k + len(least)] |= triples[k:k + len(least)] == least
        # A window over two texts may have hidden the least at their edges.
        edge = np.unique(np.clip(begin[:, None] + np.arange(-WINDOW, WINDOW), 0, len(triples) - 1))
        chosen[edge] = True
    return triples[chosen], at[chosen]


def index(notices: dict[str, str]) -> Index:
    words, first = W.plain_words(*W.text_bytes(pa.array(list(notices.values()), pa.string())))
    sizes = np.diff(first)
    cuts = [np.linspace(a, b, -(-(b - a) // PART) + 1).astype(int) for a, b in pairwise(first.tolist())]
    owner = np.repeat(np.arange(len(notices)), [len(edges) - 1 for edges in cuts])
    begin = np.append(np.concatenate([edges[:-1] for edges in cuts]), first[-1])
    triples, at, made = W.shingle_hashes(words, begin, TRIPLE)  # all, so that a text's choice is always found
    part = np.repeat(np.arange(len(owner)), np.diff(made))
    order = np.argsort(triples, kind="stable")
    return Index(list(notices), sizes, owner, [words[a:b] for a, b in pairwise(begin.tolist())],
                 triples[order], part[order], (at - begin[part])[order])


def align(text: np.ndarray, notice: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best alignment of a notice near ``text[shift:]``: how many words agree,
    and the first and last word of the text that do."""
    none = (0.0, 0, -1, -1)  # score, agreeing words, first and last of them
    before: dict[int, tuple] = {}
    best = none
    for i, word in enumerate(notice):
        row: dict[int, tuple] = {}
        for j in range(max(0, shift + i - BAND), min(len(text), shift + i + BAND + 1)):
            score, agree, start, end = before.get(j - 1, none)
            if text[j] == word:
                here = (score + 1, agree + 1, j if start < 0 else start, j)
            else:
                here = (score - 0.5, agree, start, end)
            for score, agree, start, end in (before.get(j, none), row.get(j - 1, none)):
                here = max(here, (score - 0.5, agree, start, end))
            row[j] = here if here[0] > 0 else none
            best = max(best, row[j])
        before = row
    return best[1:]


def parts_in(text: np.ndarray, hits: np.ndarray, known: Index) -> list[tuple[int, int, int, int]]:
    """``(part, first word, last word, agreeing words)`` for the parts that
    ``hits (part, shift)``, in order, lead to, and for their neighbours."""
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    for hit in np.unique(hits[:, 0]).tolist():
        shifts = hits[hits[:, 0] == hit, 1]
        near = np.searchsorted(shifts, shifts + BAND, "right") - np.arange(len(shifts))
        for shift in shifts[near >= 1 + len(known.words[hit]) // EVIDENCE].tolist():
            waiting = [(hit, shift)]
            while waiting:
                part, there = waiting.pop()
                if not 0 <= part < len(known.owner) or known.owner[part] != known.owner[hit] or any(
                        start - BAND <= there <= end for _, start, end, _ in found.get(part, ())):
                    continue  # no such part, or found there already
                agree, start, end = align(text, known.words[part], there)
                if 2 * agree >= len(known.words[part]) and all(end != line[2] for line in found.get(part, ())):
                    found.setdefault(part, []).append((part, start, end, agree))
                    waiting += [(part - 1, start - len(known.words[part - 1])), (part + 1, end + 1)]
    return [line for lines in found.values() for line in lines]


def notices_in(data: np.ndarray, offsets: np.ndarray, known: Index) -> list[tuple[int, int, int, int, float]]:
    """``(row, template, first word, words, coverage)`` of every licence found."""
    words, first = W.plain_words(data, offsets)
    found, at = fingerprints(words, first)
    low = np.searchsorted(known.hashes, found, "left")
    count = np.searchsorted(known.hashes, found, "right") - low
    at = np.repeat(at, count)
    entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row = np.searchsorted(first, at, "right") - 1
    hits = np.stack([row, known.part[entry], at - first[row] - known.at[entry]], axis=1)
    hits = hits[np.lexsort(hits.T[::-1])]
    out = []
    for row in np.unique(hits[:, 0]).tolist():
        mine = hits[np.searchsorted(hits[:, 0], row):np.searchsorted(hits[:, 0], row, "right"), 1:]
        claims = []
        # Per template, the best row of parts up to each one: first and last word, agreeing words.
        chains: dict[int, dict[int, tuple[int, int, int]]] = {}
        for part, start, end, agree in sorted(parts_in(words[first[row]:first[row + 1]], mine, known), key=lambda p: p[1]):
            notice = int(known.owner[part])
            chain = chains.setdefault(notice, {})
            # A part goes on with earlier ones that lie about as far back as in the template.
            ahead = [line for before, line in chain.items() if before < part and -BAND <= start - line[1] <= 2 * PART * (part - before)]
            begin, _, sofar = max(ahead, key=lambda line: line[2], default=(start, 0, 0))
            chain[part] = begin, end, sofar + agree
            if sofar + agree >= MIN_COVERAGE * known.sizes[notice]:
                claims.append((sofar + agree, (sofar + agree) / known.sizes[notice], notice, begin, end))
        taken: list[tuple[int, int]] = []
        for _, coverage, notice, start, end in sorted(claims, reverse=True):
            if all(end < a or start > b for a, b in taken):
                taken.append((start, end))
                out.append((row, notice, start, end - start + 1, min(1.0, float(coverage))))
    return out


def scan(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``(doc_id, license, first_word, n_words, coverage)`` for every licence in
    every document.  Words are runs of letters and digits."""
    known = index(notices or templates())

    def rows(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
        ids, found = ids.to_pylist(), notices_in(data, offsets, known)
        return {"doc_id": pa.array([ids[row] for row, *_ in found], pa.int64()),
                "license": pa.array([known.names[line[1]] for line in found], pa.string()),
                "first_word": pa.array([line[2] for line in found], pa.int64()),
                "n_words": pa.array([line[3] for line in found], pa.int64()),
                "coverage": pa.array([line[4] for line in found], pa.float64())}
    return W.map_texts(docs, "doc_id long, license string, first_word long, n_words long, coverage double", rows)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
