"""Paragraph fingerprints against plain sets of paragraphs, on made-up texts."""

from __future__ import annotations

import random
import re

from carerisk.llm import fingerprints

PARAGRAPH = re.compile(r"[^\n]{100,}?[.!?](?=\s|$)|[^\n]+")


def paragraphs(text: str | None) -> set[str]:
    return {x.strip() for x in PARAGRAPH.findall(text or "")} - {""}


def alike(a: str | None, b: str | None) -> float:
    a, b = paragraphs(a), paragraphs(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_against_sets(spark):
    pick = random.Random(8)
    line = lambda: " ".join(f"w{pick.randrange(10**6)}é" for _ in range(pick.randrange(1, 40))) + "."
    rows = [(None, None, "", 1), (1, None, "a", 1), (2, "a\n\n a \nb", "b\na", 1), (2, "a\n\n a \nb", "b\na", 1), (3, "  ", "\n", 1)]
    for i in range(4, 60):
        old = [line() for _ in range(pick.choice([0, 1, 5, 300]))]
        new = [x for x in old if pick.random() < 0.9] + [line() for _ in range(pick.choice([0, 1, 40]))]
        rows.append((i, "\n".join(old), " ".join(new) if i % 5 == 0 else "\n".join(new), 1))
    frame = spark.createDataFrame(rows, "doc_id long, old string, row string, kept int")
    found = fingerprints.compare_texts(frame, "old", ["row"])
    assert found.columns == ["doc_id", "kept", "old_fingerprint", "row_fingerprint", "near_row"]
    got = sorted(found.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert len(got) == len(rows)
    for r, (doc_id, old, new, _) in zip(got, rows):
        assert r.doc_id == doc_id and abs(r.near_row - alike(old, new)) < 1e-12
        assert (r.old_fingerprint == r.row_fingerprint) == (paragraphs(old) == paragraphs(new))
    assert fingerprints.compare_texts(frame.limit(0), "old", ["row"]).count() == 0


def test_tangled_sketches_are_made_again(spark, monkeypatch):
    """With two cells in a table, most differences need larger sketches first."""
    monkeypatch.setattr(fingerprints, "CELL_BITS", 1)
    monkeypatch.setattr(fingerprints, "PRINT_BITS", 1)
    monkeypatch.setattr(fingerprints, "SHARE", 64)
    old, new = ("\n".join(f"{w} {i}" for i in range(40)) for w in ("old", "new"))
    frame = spark.createDataFrame([(1, old, new + "\nold 7")], "doc_id long, old string, new string")
    assert fingerprints.compare_texts(frame, "old", ["new"]).first().near_new == 1 / 80


def test_recovered_digests(spark):
    rows = spark.createDataFrame([(0, 1, [5, 6, 7], [7, 8])], "row long, pair int, base array<long>, other array<long>")
    found = fingerprints.differing_paragraphs(rows).first()
    assert found.complete and sorted((d.n, d.digest) for d in found.differing) == [(-1, 8), (1, 5), (1, 6)]
