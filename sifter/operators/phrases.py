"""Phrases that questions use clearly more often than other feedback does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.text import TOKEN
from sifter.operators.aggregates import counted_for_category

#: A log-likelihood ratio that chance exceeds once in a thousand times.
CLEARLY = 10.83
LONGEST = 3


def phrases(text: Column, longest: int = LONGEST) -> Column:
    """The distinct runs of one to ``longest`` lower-cased words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))

    def of(n: int) -> Column:
        return F.transform(words, lambda _, i: F.when(i + n <= F.size(words), F.array_join(F.slice(words, i + 1, n), " ")))

    return F.array_distinct(F.filter(F.concat(*map(of, range(1, longest + 1))), lambda phrase: phrase.isNotNull()))


def log_likelihood_ratio(n_questions: Column, n_others: Column, questions: Column, others: Column) -> Column:
    """How surely two shares differ: 2 * sum of O * ln(O / E) over items with and without something, questions and others."""
    total, having = questions + others, n_questions + n_others
    cells = [(n_questions, having, questions), (n_others, having, others),
             (questions - n_questions, total - having, questions), (others - n_others, total - having, others)]
    return 2 * sum((F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(0.0) for observed, row, column in cells), F.lit(0.0))


def knowledge_gap_phrases(triaged: DataFrame, runs: DataFrame, at_least: float = CLEARLY) -> DataFrame:
    """Per app, the phrases with a larger share among questions than among other feedback, if the difference is clear.

    One row per app and phrase: n_questions and n_others are the items whose
    summary has it, score is the log-likelihood ratio.
    """
    apps = runs.where(F.col("valid") & F.col("app_name").isNotNull()).select("run_id", "app_name")
    question = F.col("raw_category") == "question"
    items = counted_for_category(triaged).join(apps, "run_id").select("app_name", question.alias("question"), "summary")
    count = lambda name, of: F.count_if(of).alias(name)
    totals = items.groupBy("app_name").agg(count("questions", F.col("question")), count("others", ~F.col("question")))
    found = items.select("app_name", "question", F.explode(phrases(F.col("summary"))).alias("phrase")).groupBy("app_name", "phrase").agg(
        count("n_questions", F.col("question")), count("n_others", ~F.col("question")))
    numbers = [F.col(c).cast("double") for c in ("n_questions", "n_others", "questions", "others")]
    more = F.col("n_questions") * F.col("others") > F.col("n_others") * F.col("questions")
    scored = found.where(F.col("n_questions") > 0).join(totals.where("questions > 0 AND others > 0"), "app_name").where(more)
    return scored.withColumn("score", log_likelihood_ratio(*numbers)).where(F.col("score") >= at_least).select(
        "app_name", "phrase", "n_questions", "n_others", "score")
