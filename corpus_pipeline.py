"""From crawled documents to shards of training data.

Each stage takes the documents that the one before kept, with all their columns; the last
returns every document's shard.  Rows without an id can't be judged beside others, so every
stage leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm.decontamination import benchmark_matches
from carerisk.llm.mixing import mix, with_domain
from carerisk.llm.near_dedup import near_duplicate_groups
from carerisk.llm.quality_rules import quality_verdicts
from carerisk.llm.sharding import shard_documents
from carerisk.llm.staging import staged
from carerisk.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents with an id that isn't among the dropped ones."""
    return docs.where("doc_id IS NOT NULL").join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules on length, repetition and symbols."""
    return _without(docs, quality_verdicts(docs).where("NOT kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows with equal id and text."""
    kept = _without(docs, near_duplicate_groups(docs).where("NOT kept"))
    repeated = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents in the proportions of the target mixture, once for each epoch that reads them."""
    epochs = "epochs"
    while epochs in docs.columns:
        epochs += "_"
    chosen = mix(with_domain(docs)).groupBy("doc_id").agg(F.max("epochs").alias(epochs))
    return docs.join(chosen, "doc_id").withColumn(epochs, F.explode(F.sequence(F.lit(1), F.col(epochs)))).select(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards of nearly equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; every stage's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
