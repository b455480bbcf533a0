"""License scan with marked-up templates compiled to word automata.

A template is plain wording with two kinds of markup: [[...]] may be left out, and
{{least-most}} stands for any so many words (names, years, versions).  All other wording is
mandatory and must match word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm import arrays as A
from carerisk.sources.tables import read_table

#: Phrases that name a license by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: How licenses begin that others have taken over and continued with terms of their own.
OPENINGS = {
    "mit-opening": "permission is hereby granted free of charge to any person obtaining a copy of {{1-6}} and associated documentation files",
    "bsd-opening": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
}

#: The rest of these licenses.
MIT_TERMS = """
    [[the software]] to deal in the software without restriction including without limitation the rights to use copy modify merge publish
    distribute [[sublicense]] [[sub license]] and or sell copies of the software and to permit persons to whom the software is furnished to do so
    subject to the following conditions {{0-1}} the above copyright notice and this permission notice [[including the next paragraph]] shall be
    included in all copies or substantial portions of the software the software is provided as is without warranty of any kind express or implied
    including but not limited to the warranties of merchantability fitness for a particular purpose and [[noninfringement]] [[non infringement]]
    in no event shall {{1-20}} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising
    from out of or in connection with the software or the use or other dealings in the software"""
BSD_TERMS = """
    {{0-1}} redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
    {{0-1}} redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
    in the documentation and or other materials provided with the distribution
    [[{{0-1}} all advertising materials mentioning features or use of this software must display the following acknowledgement
    this product includes software developed by {{1-20}}]]
    [[{{0-1}} neither the name of {{1-20}} nor the names of {{1-5}} may be used to endorse or promote products derived from this software
    without specific prior written permission]]
    [[{{0-1}} the name of {{1-20}} may not be used to endorse or promote products derived from this software without specific prior written permission]]
    this software is provided by {{1-20}} as is and any express or implied warranties including but not limited to the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed in no event shall {{1-20}} be liable for any direct indirect incidental
    special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits
    or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or
    otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"""

#: Labels and the license notices that earn them.
TEMPLATES = {
    "mit-notice": ["[[this {{1-3}} is]] released under the mit license", "licensed under the mit license",
                   OPENINGS["mit-opening"] + MIT_TERMS],
    "apache-notice": ["licensed under the apache license version {{1-2}} [[the license]]"],
    "gpl-notice": ["this {{1-3}} is licensed under the gnu [[lesser]] general public license [[as published by the free software foundation]] version {{1-2}}",
                   "under the terms of the gnu [[lesser]] general public license as published by the free software foundation"],
    "cc-by": ["licensed under [[a]] [[the]] cc by [[sa]] {{1-1}} 0", "licensed under [[a]] [[the]] creative commons attribution [[sharealike]] {{1-1}} 0"],
    "cc-by-restricted": ["licensed under [[a]] [[the]] cc by nc [[sa]] [[nd]] {{1-1}} 0", "licensed under [[a]] [[the]] cc by nd {{1-1}} 0",
                         "licensed under [[a]] [[the]] creative commons attribution noncommercial [[sharealike]] [[noderivatives]] {{1-1}} 0"],
    "bsd-notice": [OPENINGS["bsd-opening"] + BSD_TERMS],
}

#: Bytes of words (digits, letters, everything beyond ASCII), after lower-casing.
IN_WORD = np.array([b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])
TO_WORDS = bytes(int(A.LOWER[b]) if IN_WORD[A.LOWER[b]] else 32 for b in range(256))

RESULT = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


class Automaton:
    """Accepts the word sequences that a template allows."""

    def __init__(self, template: str):
        self.steps: dict[int, list[tuple[str | None, int]]] = defaultdict(list)
        self.skips: dict[int, list[int]] = defaultdict(list)
        self.mandatory: list[str] = []
        state, opened = 0, []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+-\d+\}\}|[^\s\[\]{}]+", template.lower()):
            if token == "[[":
                opened.append(state)
            elif token == "]]":
                self.skips[opened.pop()].append(state)
            elif token.startswith("{{"):
                least, most = map(int, token[2:-2].split("-"))
                ends = []
                for n in range(most):
                    if n >= least:
                        ends.append(state)
                    self.steps[state].append((None, state + 1))
                    state += 1
                for x in ends:
                    self.skips[x].append(state)
            else:
                self.steps[state].append((token, state + 1))
                state += 1
                if not opened:
                    self.mandatory.append(token)
        if opened or not self.mandatory:
            raise ValueError(f"a template needs mandatory wording and closed markup: {template}")
        self.end = state
        self.start = self._closed({0})
        self.first = {w for s in self.start for w, _ in self.steps[s]}

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for x in self.skips.get(todo.pop(), ()):
                if x not in states:
                    states.add(x)
                    todo.append(x)
        return states

    def accepts_at(self, words: list[str], at: int) -> bool:
        """Whether some sequence that begins at a place matches."""
        states = self.start
        while self.end not in states:
            if at >= len(words) or not states:
                return False
            states = self._closed({t for s in states for w, t in self.steps.get(s, ()) if w is None or w == words[at]})
            at += 1
        return True

    def found_in(self, words: list[str], places: dict[str, list[int]], unless: Iterable[Automaton] = ()) -> bool:
        """Whether it matches somewhere, and none of the others at the same place."""
        starts = range(len(words)) if None in self.first else (i for w in self.first for i in places.get(w, ()))
        return any(self.accepts_at(words, i) and not any(x.accepts_at(words, i) for x in unless) for i in starts)


def _scan(templates: dict[str, list[str]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(t)) for label, many in templates.items() for t in many]
        openings = [(label, Automaton(t)) for label, t in OPENINGS.items()]
        phrases = [(tuple(p.split()), label) for p, label in PHRASES.items()]
        # Only texts with the longest mandatory word of a template, or the last word of a phrase, can match.
        anchors = sorted({max(a.mandatory, key=len) for _, a in automata + openings} | {p[-1] for p, _ in phrases})
        joined = np.frombuffer("".join(anchors).encode(), np.uint8)
        ends = np.cumsum([len(x.encode()) for x in anchors])
        wanted = np.sort(A.word_hashes(np.append(0, ends[:-1]), ends, joined))
        for batch in batches:
            for ids, offsets, data in A.pieces_of(batch):
                low = A.LOWER[data]
                starts, stops, first = A.word_bounds(offsets, low, IN_WORD)
                hashes = A.word_hashes(starts, stops, low)
                hits = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes)
                some = set((np.searchsorted(first, hits, "right") - 1).tolist())
                counts, rows = np.diff(first).tolist(), []
                for d, doc_id in enumerate(ids.to_pylist()):
                    at, base, labels, begun = [], set(), set(), set()
                    if d in some:
                        words = data[offsets[d]: offsets[d + 1]].tobytes().translate(TO_WORDS).decode().split(" ")
                        words = [w for w in words if w]
                        places = defaultdict(list)
                        for i, w in enumerate(words):
                            places[w].append(i)
                        for phrase, label in phrases:
                            hit = [i for i in places.get(phrase[0], ()) if tuple(words[i: i + len(phrase)]) == phrase]
                            at += hit
                            base |= {label} if hit else set()
                        labels = {label for label, a in automata if a.found_in(words, places)}
                        begun = {label for label, a in openings if a.found_in(words, places, [x for _, x in automata])}
                    rows.append((doc_id, counts[d], len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                                 ",".join(sorted(base | labels | begun)), 1.0 if labels else 0.5 if base or begun else 0.0))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [x.split()[0] for x in RESULT.split(", ")])

    return scan


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Label every text with the licenses that it names or whose notices it carries.

    Takes doc_id and text (other columns are ignored).  Words are runs of digits, letters
    and non-ASCII characters, with A-Z lower-cased.  Returns per row n_words, n_base (places
    of a license's name), the first and last such place in words, base_labels from names,
    labels from names and templates, and a score: 1 with a whole notice, 0.5 with a name
    or the opening of a license that goes on differently or breaks off, else 0.  A null or empty text has no words and no labels; a null id stays null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_scan(templates or TEMPLATES), RESULT)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or granted in every document of the `documents` table."""
    return scan_licenses(read_table(spark, root, "documents"))
