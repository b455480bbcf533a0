"""Whiten embeddings with an exact covariance from bit planes.

Entries become whole numbers.  Each batch packs the bits of every dimension across its rows
into words, so the product sum of two dimensions is a weighted count of bits that both
share: sum over planes a and b of 2 ** (a + b) * popcount(plane a AND plane b).  Sums stay whole
numbers until the covariance is centred; only then do they become floating-point for the
eigenvectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm.staging import staged
from carerisk.sources.tables import read_table

#: An entry c becomes floor(SCALE * c) + SHIFT; what lies beyond a 62-bit number counts as the largest one.
SCALE, SHIFT, LARGEST = 1024, 100_000, 1 << 61

#: Halves of the sums, which can be longer than a decimal.
SUMS = "size int, i int, j int, upper decimal(38,0), lower decimal(38,0)"
PROJECTED = "vec_id long, deviation long, whitened array<double>"


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, entries as whole numbers) of a batch's usable vectors, for each length that occurs."""
    vectors = batch.column(batch.schema.get_field_index("embedding"))
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        some = values[(ends[rows] - size)[:, None] + np.arange(size)]
        usable = np.isfinite(some).all(axis=1)
        if usable.any():
            with np.errstate(over="ignore"):
                whole = np.clip(np.floor(some[usable] * SCALE), -LARGEST, LARGEST)
            yield rows[usable], whole.astype(np.int64) + SHIFT


def product_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of x[:, i] * x[:, j], as Python numbers."""
    rows, size = x.shape
    low = x.min(axis=0)
    shifted = np.ascontiguousarray((x - low).astype(np.uint64).T)
    planes, owner, weight = [], [], []
    for d in range(size):
        bits = np.arange(int(shifted[d].max()).bit_length(), dtype=np.uint64)
        packed = np.packbits((shifted[d] >> bits[:, None] & np.uint64(1)).astype(np.uint8), axis=1)
        planes.append(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64))
        owner += [d] * len(bits)
        weight += bits.tolist()
    planes, owner = np.concatenate(planes), np.array(owner, int)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for p in range(len(planes)):
        shared[p, p:] = np.bitwise_count(planes[p:] & planes[p]).sum(axis=1, dtype=np.uint32)
    shared += np.triu(shared, 1).T
    powers = np.zeros((len(planes), size), object)
    powers[np.arange(len(planes)), owner] = [1 << b for b in weight]
    short = rows.bit_length() + 2 * max(weight, default=0) + 4 < 63
    about_low = powers.astype(np.int64).T @ shared @ powers.astype(np.int64) if short else powers.T @ shared.astype(object) @ powers
    # From sums about the smallest entries back to sums about zero.
    low, totals = low.astype(object), shifted.astype(object).sum(axis=1)
    return about_low.astype(object) + np.outer(low, totals) + np.outer(totals, low) + rows * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length of vectors: their number (i and j -1), sums (j -1), and sums of products."""
    found: dict[int, np.ndarray] = defaultdict(lambda: 0)
    for batch in batches:
        for _, x in whole_vectors(batch):
            with_one = np.zeros((x.shape[1] + 1,) * 2, object)
            with_one[0, 0], with_one[1:, 0], with_one[1:, 1:] = len(x), x.astype(object).sum(axis=0), product_sums(x)
            found[x.shape[1]] = found[x.shape[1]] + with_one
    for size, sums in found.items():
        i, j = np.tril_indices(size + 1)
        upper, lower = zip(*(divmod(int(v), 1 << 64) for v in sums[i, j]))
        whole = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays([pa.array([size] * len(i), pa.int32()), pa.array(i - 1, pa.int32()), pa.array(j - 1, pa.int32()),
                                          pa.array(upper, pa.int64()).cast(whole), pa.array([str(v) for v in lower]).cast(whole)],
                                         ["size", "i", "j", "upper", "lower"])


@dataclass
class Whitening:
    """Components of the vectors of one length: their number, mean, directions and shares of the variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    values: np.ndarray
    explained: list[float]


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all usable vectors of the commonest length; None without any.

    Only one number for each pair of dimensions reaches the driver program.
    """
    sums = staged(vectors.select("embedding").mapInArrow(_scatter, SUMS).groupBy("size", "i", "j").agg(
        F.sum("upper").alias("upper"), F.sum("lower").alias("lower")), "embedding-sums")
    common = sums.where("i = -1").orderBy(F.desc("upper"), F.desc("lower"), F.desc("size")).first()
    if common is None:
        return None
    found = np.zeros((common.size + 1,) * 2, object)
    for r in sums.where(F.col("size") == common.size).collect():
        found[r.i + 1, r.j + 1] = found[r.j + 1, r.i + 1] = (int(r.upper) << 64) + int(r.lower)
    n, totals = found[0, 0], found[0, 1:]
    centred = n * found[1:, 1:] - np.outer(totals, totals)
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()])
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    # A share this small is rounding: such a component has no direction of its own.
    values = np.where(values > trace * len(covariance) * np.finfo(float).eps, values, 0.0)
    return Whitening(n, totals.tolist(), directions, values, [float(v) / trace if trace else 0.0 for v in values])


def _project(fitted: Whitening):
    whole = np.array([s // fitted.n for s in fitted.sums], np.int64)
    rest = np.array([s % fitted.n for s in fitted.sums], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(divide="ignore", invalid="ignore"):
            factors = fitted.directions / np.sqrt(fitted.values)
        for batch in batches:
            for rows, x in whole_vectors(batch):
                if x.shape[1] != len(whole):
                    continue
                x = x - whole
                near = x - rest / fitted.n
                with np.errstate(over="ignore", invalid="ignore"):
                    apart = x * np.int64(fitted.n) - rest
                    exact = (apart * apart).sum(axis=1)
                fits = (near ** 2).sum(axis=1) * float(fitted.n) ** 2 < 2.0 ** 63 * 0.999
                out = near @ np.where(fitted.values > 0, factors, np.nan)
                listed = pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1],
                                                  pa.array(out.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(exact, mask=~fits), listed],
                                                 ["vec_id", "deviation", "whitened"])

    return project


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project embeddings on their main components, each scaled to variance 1.

    Takes vec_id and embedding (other columns are ignored).  Vectors that are null or empty, hold
    null or non-finite entries, or differ in length from most are left out; repeated rows
    count each time; a null id stays null.  Returns one row per vector and component, from
    the largest variance on: n (vectors fitted), deviation (n squared times the squared
    distance from the mean, exact; null beyond a long), whitened, explained (share of the
    variance) and identity_error (how far the covariance of all results is from the
    identity).  A component without variance has a null for whitened.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = staged(vectors.mapInArrow(_project(fitted), PROJECTED), "whitened")
    real = [k for k, v in enumerate(fitted.values) if v > 0]
    pairs = [(a, b) for a in real for b in real if a <= b]
    w = lambda k: F.get("whitened", F.lit(k))
    moments = found.agg(F.count(F.lit(1)), *[F.covar_pop(w(a), w(b)) for a, b in pairs]).first()
    error = max((abs(v - (a == b)) for v, (a, b) in zip(moments[1:], pairs)), default=0.0)
    explained = F.get(F.array(*[F.lit(v) for v in fitted.explained]), F.col("k"))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight main components of every vector of the `embeddings` table."""
    return whiten(read_table(spark, root, "embeddings"))
