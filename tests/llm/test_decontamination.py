"""Benchmark items in documents, against every window of every text; all texts are made up."""

from __future__ import annotations

import random
from math import log1p

import pytest

from carerisk.llm import decontamination


def shingles(words: list[str], size: int = 5) -> list[tuple]:
    return [tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def best_windows(docs: dict, items: dict, least: float = 0.8) -> dict:
    """Highest similarity of each document and item among all windows, by definition."""
    sets = {i: set(shingles(w)) for i, w in items.items()}
    held = lambda s: sum(s in x for x in sets.values())
    weight = lambda x: sum(log1p(len(items) / max(1, held(s))) / log1p(len(items)) for s in x)
    out = {}
    for d, words in docs.items():
        listed = shingles(words)
        for i, own in sets.items():
            size = min(len(listed), len(shingles(items[i])))
            for k in range(len(listed) - size + 1):
                window = set(listed[k: k + size])
                if window & own:
                    share = weight(window & own) / weight(window | own)
                    if share >= least - 1e-9:
                        out[d, i] = max(share, out.get((d, i), 0))
    return out


@pytest.fixture(scope="module")
def made_up():
    """Items that share most of their wording, and documents that hold them with some words changed."""
    pick = random.Random(11)
    word = lambda: f"w{pick.randrange(5000)}"
    common = [word() for _ in range(30)]
    items = {i: (common if i % 2 else []) + [word() for _ in range(pick.choice([8, 12, 40]))] for i in range(24)}
    docs = {}
    for d in range(160):
        text = list(items[pick.randrange(24)])
        for _ in range(pick.choice([0, 0, 1, 1, 2])):
            at = pick.randrange(len(text))
            text[at: at + pick.randrange(2)] = [word()]
        docs[d] = [word() for _ in range(pick.randrange(30))] + text + [word() for _ in range(pick.randrange(30))]
    return docs, items


@pytest.mark.parametrize("slice_bytes", [16 << 20, 1000])
def test_against_every_window(spark, monkeypatch, made_up, slice_bytes):
    """No similar window is missed, also with common wording, in one pass and in several."""
    monkeypatch.setattr(decontamination, "SLICE_BYTES", slice_bytes)
    docs, items = made_up
    frame = spark.createDataFrame([(d, " ".join(w).upper(), 1) for d, w in docs.items()] + [(None, " ".join(items[0]), 1), (900, None, 1)],
                                  "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()] + [(0, ", ".join(items[0])), (77, "?"), (78, None)],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(frame, bench).collect()}
    want = best_windows(docs, items)
    assert len(want) > 50 and any(s < 0.85 for s in want.values())
    assert got == pytest.approx(want)


def test_short_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "only three words here"), (2, "three words"), (3, "")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Three words")], "item_id long, text string")
    assert sorted((r.doc_id, r.first_word, r.n_words) for r in decontamination.benchmark_matches(docs, items).collect()) == [(1, 1, 2), (2, 0, 2)]
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == decontamination.benchmark_matches(docs.limit(0), items).count() == 0


def test_one_phrase_in_many_items(spark):
    """A phrase that all items share makes none of them a match."""
    items = spark.range(2000).selectExpr("id AS item_id", "concat('the following is a question about ', repeat(concat('w', id, ' '), 9)) AS text")
    docs = spark.createDataFrame([(1, "the following is a question about nothing " * 50)], "doc_id long, text string")
    assert decontamination.benchmark_matches(docs, items).count() == 0
