"""Fingerprint texts by paragraph, and count the paragraphs in which two versions differ.

A fingerprint is an invertible Bloom lookup sketch: every paragraph's digest is added to one
cell of each of three tables.  Subtracting two sketches cancels what the texts share.  A cell
left with one digest gives it away; taking it out of its other cells frees more of them,
until all differing digests are known.  If some stay tangled, larger sketches are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerisk.llm.staging import staged

#: A paragraph is a line; a long one ends with the first sentence beyond so many characters.
PARAGRAPH_CHARS = 100
PARAGRAPH = rf"[^\n]{{{PARAGRAPH_CHARS},}}?[.!?](?=\s|$)|[^\n]+"

#: Bits of a digest that choose its cell in each of three tables: in a fingerprint, and in the sketches that are subtracted.
PRINT_BITS, CELL_BITS = 3, 6

#: Paragraphs of both texts for each subtracted sketch at first, and how many times more sketches a retry takes.
SHARE, GROWTH = 2, 8

#: Digests whose cells one task adds up.
TASK_DIGESTS = 250_000


def paragraph_digests(text: Column) -> Column:
    """The digests of a text's different paragraphs; white space around them doesn't count."""
    parts = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), lambda x: F.btrim(x, F.lit(" \t\r\n\f\v")))
    return F.array_distinct(F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.xxhash64(x)))


def _in_cell(digest: str, cell: str, bits: int) -> str:
    """SQL for whether a digest belongs to a cell; cells count through the three tables."""
    return f"shiftrightunsigned({digest}, {CELL_BITS} * shiftright({cell}, {bits})) & {(1 << bits) - 1} = {cell} & {(1 << bits) - 1}"


def fingerprint(digests: str) -> Column:
    """A text's sketch as hexadecimal numbers, one for each cell."""
    cell = f"aggregate({digests}, 0L, (sum, d) -> if({_in_cell('d', 'i', PRINT_BITS)}, sum ^ d, sum))"
    return F.expr(f"array_join(transform(sequence(0, {(3 << PRINT_BITS) - 1}), i -> lower(lpad(hex({cell}), 16, '0'))), '')")


def _peeled() -> str:
    """SQL for what peeling a sketch `cells` recovers: its digests, with 1 or -1 for their text, and the cells left."""
    cells = "array<struct<cell: int, n: bigint, digest: bigint, checked: bigint>>"
    known = "array<struct<n: bigint, digest: bigint>>"
    single = "get(filter(state.cells, c -> abs(c.n) = 1 AND c.checked = xxhash64(c.digest)), 0)"
    without = (f"filter(transform(state.cells, c -> if({_in_cell('one.digest', 'c.cell', CELL_BITS)}, "
               "struct(c.cell AS cell, c.n - one.n AS n, c.digest ^ one.digest AS digest, c.checked ^ one.checked AS checked), c)), "
               "c -> c.n <> 0 OR c.digest <> 0)")
    step = (f"get(transform(array({single}), one -> if(one IS NULL, state, named_struct('cells', CAST({without} AS {cells}), "
            f"'known', CAST(array_append(state.known, struct(one.n AS n, one.digest AS digest)) AS {known})))), 0)")
    # More steps than paragraphs that a sketch can hold find nothing.
    return (f"aggregate(sequence(1, size(cells)), named_struct('cells', CAST(cells AS {cells}), 'known', CAST(array() AS {known})), "
            f"(state, k) -> {step})")


def differing_paragraphs(pairs: DataFrame, growth: int = 1) -> DataFrame:
    """Subtract the sketches of two texts and peel the difference.

    Takes row, pair (together a key) and the digests of two texts as `base` and `other`.
    Returns for each pair with a difference its digests (n is 1 for those of `base` only, -1 for
    `other` only), and whether all were recovered.  The digests are dealt over several sketches,
    `growth` times as many as usual.
    """
    signed = F.explode(F.expr("concat(transform(base, d -> struct(1L AS n, d AS digest)), transform(other, d -> struct(-1L AS n, d AS digest)))"))
    sketches = F.expr(f"{growth} * (1 + (size(base) + size(other)) DIV {SHARE})")
    tasks = 1 + (pairs.agg(F.sum(F.size("base") + F.size("other"))).first()[0] or 0) // TASK_DIGESTS
    rows = pairs.repartition(tasks, "row").select("row", "pair", sketches.alias("sketches"), signed.alias("p"))
    cells = [f"{t << CELL_BITS} + int(shiftrightunsigned(p.digest, {t * CELL_BITS}) & {(1 << CELL_BITS) - 1})" for t in range(3)]
    rows = rows.select("row", "pair", F.expr(f"pmod(shiftrightunsigned(p.digest, {3 * CELL_BITS}), sketches)").alias("sketch"), "p.*",
                       F.explode(F.expr(f"array({', '.join(cells)})")).alias("cell"))
    cells = rows.groupBy("row", "pair", "sketch", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor(F.xxhash64("digest")).alias("checked"))
    left = cells.where("n <> 0 OR digest <> 0").groupBy("row", "pair", "sketch").agg(
        F.collect_list(F.struct("cell", "n", "digest", "checked")).alias("cells"))
    peeled = left.select("row", "pair", F.expr(_peeled()).alias("peeled"))
    return peeled.groupBy("row", "pair").agg(F.flatten(F.collect_list("peeled.known")).alias("differing"),
                                             F.bool_and(F.size("peeled.cells") == 0).alias("complete"))


def compare_texts(rows: DataFrame, base: str, others: list[str]) -> DataFrame:
    """Fingerprint each row's texts and tell how alike they are.

    `base` and `others` name text columns.  They are replaced by <name>_fingerprint and, for each
    of the others, near_<name>: the share of both texts' different paragraphs that they have in
    common, from 0 to 1.  Equal texts have equal fingerprints.  Null and empty texts have no
    paragraphs and are alike; every row is judged on its own, so repeated rows and null
    keys stay.
    """
    names = [base, *others]
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in names], F.lit(0).alias("nothing"))
    texts = staged(rows.select(F.monotonically_increasing_id().alias("row"), kept.alias("kept"),
                               *[paragraph_digests(F.col(f"`{c}`")).alias(f"digests_{k}") for k, c in enumerate(names)]), "paragraphs")
    pairs = texts.select("row", F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col("digests_0").alias("base"), F.col(f"digests_{k}").alias("other"))
        for k in range(1, len(names))])).alias("p")).select("row", "p.*")
    todo, growth, known = pairs, 1, None
    while True:
        found = staged(differing_paragraphs(todo, growth).select(
            "row", "pair", "complete", *[F.expr(f"size(filter(differing, d -> d.n = {n}))").alias(c) for n, c in ((1, "removed"), (-1, "added"))]),
            "differing-paragraphs")
        complete = found.where("complete")
        known = complete if known is None else known.unionByName(complete)
        # Stored on its own, so that the join knows how small it is.
        failed = staged(found.where("NOT complete").select("row", "pair"), "tangled-sketches")
        if failed.isEmpty():
            break
        todo, growth = pairs.join(failed, ["row", "pair"], "left_semi"), growth * GROWTH
    of_pair = lambda c, k: F.max(F.when(F.col("pair") == k, F.col(c))).alias(f"{c}_{k}")
    known = known.groupBy("row").agg(*[of_pair(c, k) for c in ("removed", "added") for k in range(1, len(names))])
    out = texts.join(known, "row", "left")
    near = lambda k: F.expr(f"coalesce((size(digests_0) - coalesce(removed_{k}, 0)) / nullif(size(digests_0) + coalesce(added_{k}, 0), 0), 1D)")
    return out.select(*[F.col("kept").getField(c).alias(c) for c in rows.columns if c not in names],
                      *[fingerprint(f"digests_{k}").alias(f"{c}_fingerprint") for k, c in enumerate(names)],
                      *[near(k).alias(f"near_{c}") for k, c in enumerate(names) if k])
