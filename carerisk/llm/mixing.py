"""Mix sources to target weights under one token budget.

The sources are leaves of a tree (domain, language, source).  The budget flows down by the
weights of the children; what a child can't supply goes to its siblings, and only what a
whole branch can't supply goes to the branches beside it.  Each leaf then reads its
documents in seeded order, epoch after epoch, until its tokens are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerisk.llm.running import with_total_before
from carerisk.llm.staging import staged
from carerisk.sources.tables import read_table

LEVELS = ("domain", "lang", "source")

#: Weights of the children of a node, by level and value.
WEIGHTS = {
    "domain": {"crawl": 0.5, "curated": 0.5},
    "lang": {"en": 0.7, "de": 0.1, "fr": 0.1, "es": 0.1},
    "source": {},
}

#: Sources of the broad crawl; all others are curated.
CRAWLED = ("src0",)


def allocate(leaves: DataFrame, levels: tuple[str, ...], budget: int) -> DataFrame:
    """Share a budget among leaves with columns of `levels`, weight_<level> and supply.

    Adds `granted`.  Within a node every child gets its weight's share or all it can supply,
    and the shares grow until the node's budget or its supply is used up.
    """
    out = leaves.withColumn("granted", F.lit(float(budget)))
    for k, level in enumerate(levels):
        above, weight = list(levels[:k]), f"weight_{level}"
        nodes = out.groupBy(*above, level).agg(F.first(weight).alias("w"), F.sum("supply").alias("s"), F.first("granted").alias("b"))
        nodes = nodes.where("w > 0").withColumn("ratio", F.col("s") / F.col("w"))
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        order = siblings.orderBy("ratio", level)
        taken = F.coalesce(F.sum("s").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", (F.col("b") - taken) / rest)
        nodes = nodes.withColumn("granted", F.greatest(F.lit(0.0), F.least("s", F.col("w") * F.max("share").over(siblings))))
        out = out.drop("granted").join(nodes.select(*above, level, "granted"), [*above, level])
    return out


def with_weights(leaves: DataFrame, levels: tuple[str, ...], listed: dict[str, Column]) -> DataFrame:
    """Add weight_<level>: what part of its node's budget each child is due.

    `listed` gives the weights of a level by value, null for values that aren't listed.  Those get
    their share of the node's tokens, and listed ones divide the rest by their weights.  On a
    level without weights all children are due the same.
    """
    for k, level in enumerate(levels):
        if level not in listed:
            leaves = leaves.withColumn(f"weight_{level}", F.lit(1.0))
            continue
        node = Window.partitionBy(F.lit(0), *levels[:k])
        child = F.sum("tokens").over(Window.partitionBy(F.lit(0), *levels[:k], level))
        leaves = leaves.withColumn("w", listed[level]).withColumn("of_child", F.col("tokens") / child)
        others = F.coalesce(F.sum(F.when(F.col("w").isNull(), F.col("tokens"))).over(node), F.lit(0)) / F.sum("tokens").over(node)
        due = F.col("w") / F.sum(F.col("w") * F.col("of_child")).over(node) * (1 - others)
        leaves = leaves.withColumn(f"weight_{level}", F.coalesce(due, child / F.sum("tokens").over(node))).drop("w", "of_child")
    return leaves


def mix(docs: DataFrame, levels: tuple[str, ...] = LEVELS, weights: dict[str, dict[str, float]] | None = None,
        budget: int | None = None, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """Choose documents so that each source reaches its share of the token budget.

    Takes doc_id, text and the columns of `levels` (others are ignored; a null value is a
    node of its own, named '').  Tokens are words between white space.  The budget defaults
    to all tokens there are.  Returns a row for each chosen document: doc_id, the levels,
    n_tokens, epochs (how often it is read) and used_tokens (over all epochs; the last
    document of a leaf may be used in part).  Values that `weights` doesn't list get their share
    of the tokens, so they are neither repeated nor left out.  Nodes of weight 0, texts without words and
    rows without an id are left out; repeated rows count as further documents.
    """
    weights = WEIGHTS if weights is None else weights
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), *map(name, levels),
                                                   F.regexp_count("text", F.lit("[^ \\t-\\r]+")).cast("long").alias("n_tokens")).where("n_tokens > 0")
    rows = staged(rows, "token-counts")
    leaves = rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))

    listed = {x: F.coalesce(*(F.when(F.col(x) == v, float(w)) for v, w in weights.get(x, {}).items()), F.lit(None).cast("double")) for x in levels}
    usable = F.coalesce(F.least(*listed.values(), F.lit(1.0)), F.lit(1.0)) > 0
    leaves = with_weights(leaves.where(usable), levels, {x: c for x, c in listed.items() if any(w > 0 for w in weights.get(x, {}).values())})
    leaves = staged(leaves.withColumn("supply", F.col("tokens") * F.lit(float(max_epochs))), "leaves")
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    granted = allocate(leaves, levels, budget).select(*levels, "tokens", F.round("granted").cast("long").alias("granted"))
    granted = granted.withColumn("full", F.expr("granted DIV tokens")).withColumn("rest", F.expr("granted % tokens")).drop("tokens", "granted")
    placed = rows.join(staged(granted, "grants"), list(levels)).withColumn("order", F.xxhash64("doc_id", F.lit(seed), "full"))
    placed = with_total_before(placed, list(levels), "order", "n_tokens", "begins")
    part = F.greatest(F.lit(0), F.least("n_tokens", F.col("rest") - F.col("begins")))
    placed = placed.withColumn("epochs", (F.col("full") + (part > 0).cast("int")).cast("int"))
    return placed.where("epochs > 0").select("doc_id", *levels, "n_tokens", "epochs", (F.col("full") * F.col("n_tokens") + part).alias("used_tokens"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the domain of each document's source."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*CRAWLED), "crawl").otherwise("curated"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the `documents` table that make up the target mixture."""
    return mix(with_domain(read_table(spark, root, "documents")))
