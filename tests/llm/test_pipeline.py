"""The corpus pipeline, stage by stage and as a whole, and the mixture's weights; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from carerisk.llm import mixing

PICK = random.Random(3)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epochs int"


def prose(n: int = 120) -> str:
    return " ".join(f"w{PICK.randrange(10**5)}" for _ in range(n))


GOOD, ITEM = [prose() for _ in range(12)], prose(30)
ROWS = [(i, t, "en", f"src{i % 3}", 1, 7) for i, t in enumerate(GOOD)] + [
    (20, GOOD[0], "en", "src1", 1, 7), (21, GOOD[1] + " end", "en", "src1", 1, 7),  # copies
    (30, prose(50) + " " + ITEM + " " + prose(50), "en", "src1", 1, 7),  # holds a benchmark item
    (40, "too short", "en", "src1", 1, 7), (41, None, None, None, None, None), (-1, "again and again " * 60, "en", "src1", 1, 7),
    (None, prose(), "en", "src1", 1, 7), (5, GOOD[5], "en", "src2", 1, 7)]  # without an id; a repeated row


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage(spark, folder):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    copies, leak, bad = {20, 21}, {30}, {40, 41, -1}
    ids = {r[0] for r in ROWS if r[0] is not None}
    want = [ids - bad, ids - copies, ids - leak]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, want):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.collect()} == expected, name
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)  # reads some sources again at the cost of others
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.where("source = 'src0'").collect()} == {0, 3, 6, 9}
    once = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert once.where("doc_id = 5").count() == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole(spark, folder):
    shards = corpus_pipeline.run(spark, folder).collect()
    assert {0, 3, 6, 9} < {r.doc_id for r in shards} <= set(range(12))
    assert all(0 <= r.shard < 24 for r in shards)


def mixture(spark, languages: dict) -> Counter:
    """Tokens read in each language, of documents with ten words."""
    names = [x for x, n in languages.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "a b c d e f g h i j", "src0", x) for i, x in enumerate(names)],
                                 "doc_id long, text string, source string, lang string")
    out = Counter()
    for r in mixing.mix(mixing.with_domain(docs)).collect():
        out[r.lang] += r.used_tokens
    return out


def test_values_without_a_weight_get_their_share(spark):
    assert mixture(spark, {"en": 98, None: 2}) == {"en": 980, "": 20}
    assert mixture(spark, {"en": 50, "it": 20, "de": 30}) == {"en": 700, "it": 200, "de": 100}
