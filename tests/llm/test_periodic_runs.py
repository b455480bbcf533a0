"""Periodic runs against a search through every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from carerisk.llm import arrays, periodic_runs


def all_runs(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Every stretch that agrees with itself some words later; the smallest such shift is its period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(least, times * q):
                found.setdefault((i - q, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up(pick: random.Random) -> list[str]:
    """Random words, periodic stretches, periods that are nearly periodic themselves, and copies."""
    out: list[str] = []
    for _ in range(pick.randrange(7)):
        kind = pick.randrange(4)
        if kind == 0:
            out += pick.choices("abcdefgh", k=pick.randrange(40))
        elif kind == 1:
            unit = pick.choices("abc", k=pick.randrange(1, 40))
            out += [unit[i % len(unit)] for i in range(pick.randrange(1, 170))]
        elif kind == 2:
            out += (pick.choices("ab", k=pick.randrange(1, 5)) * pick.randrange(1, 9) + ["a"]) * pick.randrange(1, 6)
        elif out:
            out += out[-pick.randrange(1, len(out) + 1):]
    return out[:900]


@pytest.mark.parametrize("piece", [37, 1 << 20])
def test_against_every_period(monkeypatch, piece):
    monkeypatch.setattr(arrays, "PIECE", piece)
    pick = random.Random(piece)
    for _ in range(60):
        docs = [made_up(pick) for _ in range(4)]
        texts = [" ".join(d).encode() for d in docs]
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts, ends, first = arrays.word_bounds(offsets, data)
        found = periodic_runs.periodic_runs(arrays.word_hashes(starts, ends, data), first)
        assert [[tuple(r[1:]) for r in found.tolist() if r[0] == d] for d in range(4)] == [all_runs(d) for d in docs]


def test_rows(spark):
    run = ["x", "y"] * 20
    texts = [None, "", " \n\t", "one", " ".join(["é"] * 30), "a b\n" + " ".join(run) + "  c " + " ".join(["z"] * 60)]
    rows = [(t, i, "n", 3) for i, t in enumerate(texts)] + [(texts[4], None, "n", 3), (texts[4], -1, "n", 3), (texts[4], -1, "n", 3)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, runs string, row int")
    found = periodic_runs.find_periodic_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) and set(got) == {*range(6), None, -1}
    assert [r.asDict() for r in got[5].runs] == [{"start": 2, "length": 40, "period": 2}, {"start": 43, "length": 60, "period": 1}]
    assert got[5].collapsed_text == "a b x y c z" and got[None].collapsed_text == "é" and got[0].collapsed_text == ""
    assert got[5].runs_sha256 == hashlib.sha256(b"2,40,2\n43,60,1\n").hexdigest()
    longest = {r.doc_id: r for r in periodic_runs.with_longest(found).collect()}
    assert tuple(longest[5])[2:7] == (2, 43, 60, 1, 60_000)
    assert tuple(longest[3])[1:7] == (1, 0, None, None, None, None)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def test_ties_go_to_the_smallest_start(spark):
    text = " ".join(["a"] * 30 + ["stop"] + ["b"] * 30 + ["stop"] + ["c", "d"] * 30)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert tuple(periodic_runs.with_longest(periodic_runs.find_periodic_runs(docs)).first())[2:6] == (3, 0, 30, 1)
