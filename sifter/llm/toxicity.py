"""Toxicity of documents, also where words are disguised.

Disguised words are restored first. What tells toxic documents is learnt from
labelled ones: words and word beginnings that mostly toxic documents have. The
evidence of all of these in a text makes its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.deobfuscation import CODE, LETTERS, Deobfuscator, letter_counts
from sifter.llm.folds import bounded_sample, fold
from sifter.llm.rows import ROW, filter_rows, number_rows, whole_text
from sifter.llm.textbytes import LOWER_CASE, SpanHashes, slabs, word_spans

HELD_OUT_FOLDS = 5
THRESHOLD = 0.5
#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 40_000
#: Word beginnings of these lengths count beside whole words, so that other forms of a word are told too.
BEGINNINGS = (4, 5)
#: A feature must be in this share of the toxic documents, and in three at least.
LEAST_SHARE = 0.005
LEAST_EVIDENCE = 3.5


def text_features(column: pa.StringArray, restore: Deobfuscator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of the words of texts and of their beginnings, disguised words both as written and restored."""
    for first, data, offsets in slabs(column):
        data = LOWER_CASE[data]
        words, texts = restore.restored(data, offsets)
        yield _word_features(data, offsets, first)
        if words:
            coded = [w.encode() for w in words]
            rows, hashes = _word_features(np.frombuffer(b"".join(coded), np.uint8), np.cumsum([0, *map(len, coded)]), 0)
            yield texts[rows] + first, hashes


def _word_features(data: np.ndarray, offsets: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, texts = word_spans(CODE[data] > 0, offsets)
    spans = SpanHashes(data)
    hashes = [spans.of(starts, ends)]
    hashes += [spans.of(starts, np.minimum(starts + n, ends)) ^ np.uint64(n) for n in BEGINNINGS]
    return np.tile(texts + first, len(hashes)), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    """Sorted hashes of telling features with their evidence, and how evidence becomes a score."""

    letters: np.ndarray
    hashes: np.ndarray
    evidence: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def weigh(self, column: pa.StringArray, restore: Deobfuscator) -> np.ndarray:
        """The summed evidence of each text; a feature counts once."""
        total = np.zeros(len(column))
        if not len(self.hashes):
            return total
        likely = np.zeros(1 << 20, bool)
        likely[self.hashes >> np.uint64(44)] = True
        found = []
        for rows, hashes in text_features(column, restore):
            maybe = likely[hashes >> np.uint64(44)]
            rows, hashes = rows[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            found.append(rows[hit] * len(self.hashes) + at[hit])
        rows, at = np.divmod(np.unique(np.concatenate(found or [np.empty(0, np.int64)])), len(self.hashes))
        np.add.at(total, rows, self.evidence[at])
        return total

    def score(self, column: pa.StringArray, restore: Deobfuscator) -> np.ndarray:
        """How likely each text is toxic, 0 to 1."""
        return 1 / (1 + np.exp(-(np.log1p(self.weigh(column, restore)) * self.slope + self.shift)))


def count_letters(docs: DataFrame) -> np.ndarray:
    """Letter counts over all given documents; at most LETTERS ** 3 numbers reach the driver."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for _, data, offsets in slabs(batch.column(0)):
                counts += letter_counts(data, offsets)
        grams = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts[grams])], ["gram", "n"])

    counts = np.zeros(LETTERS**3)
    summed = docs.select(whole_text().alias("text")).mapInArrow(of_partition, "gram long, n long").groupBy("gram").agg(F.sum("n"))
    for gram, n in summed.collect():
        counts[gram] = n
    return counts


def _feature_counts(sample: DataFrame, letters: np.ndarray) -> DataFrame:
    """In how many toxic and other documents each feature is."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Deobfuscator(letters)
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            rows, hashes = (np.concatenate(x) for x in zip(*text_features(batch.column(0), restore)))
            order = np.lexsort((rows, hashes))
            rows, hashes = rows[order], hashes[order]
            new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][:len(rows)])
            rows, hashes = rows[new], hashes[new]
            if not len(rows):
                continue
            starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            bad = np.add.reduceat(toxic[rows].astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[starts].view(np.int64)), pa.array(bad), pa.array(np.diff(np.r_[starts, len(rows)]) - bad)],
                ["feature", "toxic", "other"])

    return sample.select("text", "toxic").mapInArrow(of_batches, "feature long, toxic long, other long").groupBy(
        "feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on labelled documents outside the held-out fold.

    ``labels`` has doc_id and toxic. Letters are counted over all documents
    outside that fold. Three quarters of the labelled documents, of which at most
    ``sample_rows`` are used, give the telling features; the rest fit the score.
    """
    training = fold(HELD_OUT_FOLDS) != 0
    letters = count_letters(docs.where(training))
    known = labels.where(training & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    sample = bounded_sample(docs, known, sample_rows)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    counted = sample.where(part != 0)
    totals = {r.toxic: r["count"] for r in counted.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    evidence = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("other") + 0.5) / (good + 1))
    telling = (
        _feature_counts(counted, letters).where(F.col("toxic") >= max(3, bad * LEAST_SHARE))
        .select("feature", evidence.alias("evidence")).where(F.col("evidence") >= LEAST_EVIDENCE).toArrow())
    hashes = telling.column(0).to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(letters, hashes[order], telling.column(1).to_numpy()[order])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Deobfuscator(letters)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.weigh(batch.column(0), restore)), batch.column(1)], ["e", "toxic"])

    fitted = sample.where(part == 0).select("text", "toxic").mapInArrow(weighed, "e double, toxic int").toArrow()
    model.slope, model.shift = _logistic(np.log1p(fitted.column(0).to_numpy()), fitted.column(1).to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's steps with a weak prior."""
    if not len(x):
        return 1.0, -3.0
    rows, at = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ at))
        slope = rows.T @ (p - y) / len(x) + 1e-4 * at
        curve = (rows * (p * (1 - p))[:, None]).T @ rows / len(x) + 1e-4 * np.eye(2)
        at -= np.linalg.solve(curve, slope)
    return float(at[0]), float(at[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The toxicity of each document: _row, doc_id, held_out, score and predicted.

    ``docs`` has doc_id and text; other columns are ignored. There is one row per
    input row. Null and empty texts hold no evidence and get the lowest score.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Deobfuscator(model.letters)
        for batch in batches:
            scores = model.score(batch.column(3), restore)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [ROW, "doc_id", "held_out", "score", "predicted"])

    rows = number_rows(docs).select(
        ROW, F.col("doc_id").cast("long"), (fold(HELD_OUT_FOLDS) == 0).alias("held_out"), whole_text().alias("text"))
    return rows.mapInArrow(of_batches, f"{ROW} long, doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model learnt from ``labels`` rejects."""
    rejected = score_toxicity(docs, train_toxicity(docs, labels)).where("predicted = 1").select(ROW)
    return filter_rows(docs, rejected, "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learnt from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, train_toxicity(docs, labels)).drop(ROW)
