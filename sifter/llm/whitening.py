"""Whitening of embeddings: components without correlation and of variance one.

Entries are read as whole steps of a fixed size, so that sums are exact and equal
vectors are surely equal. Each distinct vector is kept once with the number of
rows that have it. The fit weighs it by that number or by one, and what it
becomes is computed once and joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.session import store

STEPS = 256
COMPONENTS = 4
LONG = 2.0**63
#: An eigenvalue below this share of the trace is rounding, not variance.
NO_VARIANCE = 1e-13
_SUMS = "weight long, sums array<struct<high: long, low: long>>"
_PRODUCTS = "line int, products array<double>"
_WHITENED = "x array<long>, weight long, deviation long, whitened array<double>"


def quantized(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """(vec_id, x): each entry c as floor(steps * c); vectors that are null or hold null or non-finite entries go.

    What lies beyond a long counts as the nearest one.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    fine = F.col("embedding").isNotNull() & F.forall(
        entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    steps_of = lambda c: F.floor(F.least(F.greatest(c * steps, F.lit(-LONG)), F.lit(LONG)))
    return embeddings.where(fine).select("vec_id", F.transform(entries, steps_of).alias("x"))


def vectors(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """Lists of numbers as lines of a matrix; short ones end in zeros."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    if (sizes == dimensions).all():
        return values.reshape(len(column), dimensions)
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = values
    return out


class Fit:
    """Number, exact sums and components of the vectors of ``weighted`` (x, weight)."""

    def __init__(self, weighted: DataFrame, components: int) -> None:
        self.dimensions = weighted.agg(F.max(F.size("x"))).first()[0] or 0
        self.n, self.sums = self._sums(weighted)
        # The mean as a whole number and a rest, so that large entries lose nothing when it is taken off.
        self.mean = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n for s in self.sums], np.int64)
        values, axes = np.linalg.eigh(self._covariance(weighted)) if self.dimensions else (np.empty(0), np.empty((0, 0)))
        self.trace = float(values.sum())
        order = np.argsort(-values)[:components]
        self.values, self.axes = values[order], axes[:, order]
        self.varied = self.values > NO_VARIANCE * self.trace

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) - self.rest / self.n

    def _sums(self, weighted: DataFrame) -> tuple[int, list[int]]:
        """The total weight and the sum of each dimension; in two halves of 32 bits, which can't overflow in a task."""
        dimensions = self.dimensions

        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, high, low = 0, np.zeros(dimensions, np.int64), np.zeros(dimensions, np.int64)
            for batch in batches:
                x, weight = vectors(batch.column("x"), dimensions), batch.column("weight").to_numpy()
                total, high, low = total + int(weight.sum()), high + weight @ (x >> 32), low + weight @ (x & 0xFFFFFFFF)
            sums = [{"high": int(h), "low": int(l)} for h, l in zip(high, low)]
            kind = pa.list_(pa.struct([("high", pa.int64()), ("low", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([sums], kind)], ["weight", "sums"])

        whole = lambda half: F.sum(F.col("col")[half].cast("decimal(38,0)"))
        found = weighted.mapInArrow(of_partition, _SUMS).select("weight", F.posexplode("sums")).groupBy("pos").agg(
            F.sum("weight"), whole("high"), whole("low")).orderBy("pos").collect()
        return int(found[0][1]) if found else 0, [(int(high) << 32) + int(low) for _, _, high, low in found]

    def _covariance(self, weighted: DataFrame) -> np.ndarray:
        """The covariance with divisor n: each task multiplies its centred vectors, and lines of the products are added up."""
        dimensions, centred = self.dimensions, self.centred

        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            products = np.zeros((dimensions, dimensions))
            for batch in batches:
                x = centred(vectors(batch.column("x"), dimensions))
                products += (x * batch.column("weight").to_numpy()[:, None]).T @ x
            yield pa.RecordBatch.from_arrays([pa.array(range(dimensions), pa.int32()), pa.array(list(products))], ["line", "products"])

        def added(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"line": [key[0]], "products": [np.sum(np.stack(lines["products"]), axis=0)]})

        lines = weighted.mapInArrow(of_partition, _PRODUCTS).groupBy("line").applyInPandas(added, _PRODUCTS).collect()
        return np.array([row.products for row in sorted(lines)]).reshape(dimensions, dimensions) / self.n

    def whiten(self, weighted: DataFrame) -> DataFrame:
        """(x, weight, deviation, whitened) of each distinct vector."""
        dimensions, n, mean, rest, varied, centred = self.dimensions, self.n, self.mean, self.rest, self.varied, self.centred
        scaled = self.axes / np.sqrt(np.where(varied, self.values, 1))

        def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = vectors(batch.column("x"), dimensions)
                near = centred(x)
                too_large = (near**2).sum(axis=1) * float(n) ** 2 > LONG * (1 - 1e-9)
                deviation = ((n * (x - mean) - rest) ** 2).sum(axis=1)
                whitened = [[value if real else None for value, real in zip(line, varied)] for line in (near @ scaled).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x"), batch.column("weight"), pa.array(deviation, mask=too_large), pa.array(whitened, pa.list_(pa.float64()))],
                    ["x", "weight", "deviation", "whitened"])

        return weighted.mapInArrow(of_partition, _WHITENED)


def identity_error(whitened: DataFrame, varied: list[int]) -> float | None:
    """How far the covariance of the components ``varied`` is from the identity at most; None without any."""
    if not varied:
        return None
    value, weight = F.col("whitened"), F.col("weight")
    mean = lambda column: F.sum(column * weight) / F.sum(weight)
    means = whitened.agg(*[mean(value[i]) for i in varied]).first()
    away = {i: value[i] - F.lit(m) for i, m in zip(varied, means)}
    pairs = [(i, j) for i in varied for j in varied if i <= j]
    found = whitened.agg(*[mean(away[i] * away[j]) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))


def whiten(embeddings: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False, steps: int = STEPS) -> DataFrame:
    """The first whitened ``components`` of each vector of ``embeddings`` (vec_id, embedding; other columns are ignored).

    Vectors that are null or hold null or non-finite entries are left out; a
    vector shorter than others counts as ending in zeros. The result has one row
    per vector and component: vec_id, component (from 1, by falling variance), n
    (weight of the fit), deviation (sum of (n * x - sums) squared; null beyond a
    long), whitened, explained (share of the variance), identity_error. With
    ``weigh_copies`` a vector counts in the fit as often as it occurs, else once.
    A component without variance has no scale: whitened is null there. The
    driver holds one matrix of dimensions by dimensions, and no rows.
    """
    rows = quantized(embeddings, steps)
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = store(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    fit = Fit(distinct, components)
    whitened = store(fit.whiten(distinct), "whitened-vectors")
    error = identity_error(whitened, np.flatnonzero(fit.varied).tolist())
    explained = F.array(*[F.lit(float(v / fit.trace) if fit.trace > 0 else 0.0) for v in fit.values])
    return rows.join(whitened, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of all embeddings, fitted on distinct vectors."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
