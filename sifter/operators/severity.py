"""Severity of bugs and feature requests, learnt from answers that a hosted model gave before.

Severities are ordered, so one model of proportional odds tells for every step
whether a text lies above it: each answer trains once for each step, with a token that names it,
and all steps share the weights of the words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.operators.scoring import text_tokens
from sifter.session import store

STEPS = range(10)
#: One answer in so many is kept back for measuring the error.
HOLDOUT = 5


def held_out() -> Column:
    """Whether an answer is kept back: by the item alone, so that copies in several runs stay together."""
    return F.pmod(F.xxhash64("item_id"), F.lit(HOLDOUT)) == 0


def _tokens() -> Column:
    """A text's distinct words and its category."""
    return F.concat(F.array_distinct(text_tokens(F.col("text"))), F.array(F.concat(F.lit("__category_"), F.coalesce("category", F.lit("")))))


@dataclass
class SeverityModel:
    """Scores of words, and for each step how much it takes to be above it."""

    hashing: HashingTF
    model: LogisticRegressionModel

    @classmethod
    def fit(cls, answered: DataFrame, num_features: int = 1 << 16, reg: float = 0.1) -> SeverityModel:
        """Learn from ``answered`` (text, category, severity from 0 to 10).

        Texts are split into words once and stored, as each step and each pass of the training reads them.
        """
        hashing = HashingTF(inputCol="_tokens", outputCol="_words", numFeatures=num_features, binary=True)
        split = store(answered.where(F.col("severity").isNotNull()).select(_tokens().alias("_tokens"), "severity"), "answered-words")
        steps = split.select("*", F.explode(F.array(*map(F.lit, STEPS))).alias("_step"))
        rows = steps.select(F.concat("_tokens", F.array(F.concat(F.lit("__above_"), F.col("_step")))).alias("_tokens"),
                            (F.col("severity") > F.col("_step")).cast("double").alias("label"))
        return cls(hashing, LogisticRegression(featuresCol="_words", regParam=reg, maxIter=50, standardization=False).fit(hashing.transform(rows)))

    def severity(self, items: DataFrame) -> DataFrame:
        """``items`` (text, category) with the expected ``severity``."""
        scored = self.model.transform(self.hashing.transform(items.withColumn("_tokens", _tokens())))
        score = vector_to_array("rawPrediction")[1]
        above = [float(self.model.coefficients[self.hashing.indexOf(f"__above_{step}")]) for step in STEPS]
        expected = sum((1 / (1 + F.exp(-score - F.lit(weight))) for weight in above), F.lit(0.0))
        return scored.withColumn("severity", expected).drop("_tokens", "_words", "rawPrediction", "probability", "prediction")
