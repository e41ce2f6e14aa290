"""Text quality by positive-unlabelled learning.

Trusted good documents are the only examples; everything else is unlabelled web
text, a mixture of good and bad. Given the share of good documents, the risk of
calling a bad document good follows from the unlabelled ones minus the good
ones among them. That difference can't be negative, so where a model overfits
it below zero, the step goes back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.folds import bounded_sample, fold
from sifter.llm.rows import whole_text
from sifter.llm.textbytes import WHITE_SPACE, SpanHashes, slabs, word_spans

HELD_OUT_FOLDS = 5
THRESHOLD = 0.3
#: Most trusted and most unlabelled documents that a model is fitted on.
SAMPLE_ROWS = 12_000
#: Kinds of bytes: each mark and control is one of its own; letters, capitals, digits and other scripts are one each.
KINDS = 39
KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                bytes(range(128, 256)), bytes({*range(32), 127} - {10}),
                                *(bytes([b]) for b in b"\n !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")]):
    KIND[list(_bytes)] = _kind
FEATURES = KINDS * KINDS + 5


def features(column: pa.StringArray) -> np.ndarray:
    """One row per text: how often each kind of byte follows each, and how much the text repeats itself."""
    out = np.zeros((len(column), FEATURES), np.float32)
    for first, data, offsets in slabs(column):
        rows, lengths = len(offsets) - 1, np.diff(offsets)
        kinds, text = KIND[data], np.repeat(np.arange(rows), lengths)
        pairs = kinds[:-1] * KINDS + kinds[1:]
        inner = text[:-1] == text[1:]
        counts = np.bincount(text[:-1][inner] * KINDS * KINDS + pairs[inner], minlength=rows * KINDS * KINDS)
        part = out[first:first + rows]
        part[:, :KINDS * KINDS] = np.sqrt(counts.reshape(rows, -1) / np.maximum(lengths, 1)[:, None])
        starts, ends, of = word_spans(~WHITE_SPACE[data], offsets)
        words = np.bincount(of, minlength=rows)
        hashes = SpanHashes(data).of(starts, ends)
        again = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=rows)
        squeezed = [len(zlib.compress(data[a:b], 1)) for a, b in zip(offsets[:-1], offsets[1:])]
        part[:, -5:] = np.stack([
            np.log1p(lengths) / 10, again / np.maximum(words, 1), squeezed / (lengths + 20.0),
            lengths / np.maximum(words, 1) / 20, words == 0], axis=1)
    return out


@dataclass
class QualityModel:
    """A linear model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.StringArray) -> np.ndarray:
        """How likely each text is a good one, 0 to 1."""
        margin = np.clip((features(column) - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-margin.astype(np.float64)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02,
        decay: float = 1e-4, tolerance: float = 0.05) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model; ``prior`` is the share of positives.

    A risk of down to ``-tolerance`` passes for noise of the sample, not for overfitting.
    """
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-2
    positive, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    weights, bias = np.zeros(positive.shape[1], np.float32), 0.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)

    def gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope.astype(np.float32) @ x, slope.sum()) / len(x)

    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) for x in (positive, unlabelled))
        # The loss is that of logistic regression, bounded so that one text can't outweigh the rest.
        loss = lambda q: -np.log(np.clip(1 - q, 1e-4, 1))
        bad_risk = loss(u).mean() - prior * loss(p).mean()
        as_bad = gradient(unlabelled, u) - prior * gradient(positive, p)
        move = prior * gradient(positive, p - 1) + as_bad if bad_risk >= -tolerance else -as_bad
        move[:-1] += decay * weights
        first, second = 0.9 * first + 0.1 * move, 0.99 * second + 0.01 * move**2
        change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = (weights - change[:-1]).astype(np.float32), bias - float(change[-1])
    return QualityModel(mean, scale, weights, bias)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on the documents outside the held-out fold.

    ``labels`` has doc_id and quality. Its good documents are the trusted ones,
    and its share of good ones is the class prior; the unlabelled ones are any
    documents. At most ``sample_rows`` of each are used. Without a good document
    to learn from, all texts score alike: 0 if there are labels, else 0.5.
    """
    training = fold(HELD_OUT_FOLDS) != 0
    known = labels.where(training & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    good = bounded_sample(docs, known.where("quality = 1").select("doc_id").distinct(), sample_rows)
    other = bounded_sample(docs, docs.where(training & F.col("doc_id").isNotNull()).select("doc_id").distinct(), sample_rows)
    positive, unlabelled = _vectors(good), _vectors(other)
    if not len(positive) or not len(unlabelled):
        nothing = np.zeros(FEATURES, np.float32)
        return QualityModel(nothing, nothing + 1, nothing, 0.0 if prior is None else -np.inf)
    return fit(positive, unlabelled, min(prior, 0.99))


def _vectors(texts: DataFrame) -> np.ndarray:
    """The features of a bounded sample of texts, on the driver."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column(0)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["features"])

    rows = texts.select("text").mapInArrow(of_batches, "features binary").toArrow().column(0).to_pylist()
    return np.frombuffer(b"".join(rows), np.float16).reshape(-1, FEATURES).astype(np.float32)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The quality of each document: doc_id, held_out, score and predicted.

    ``docs`` has doc_id and text; other columns are ignored. There is one row per
    input row. A null text counts as empty; empty texts are scored like others.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), (fold(HELD_OUT_FOLDS) == 0).alias("held_out"), whole_text().alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learnt from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, train_quality(docs, labels))
