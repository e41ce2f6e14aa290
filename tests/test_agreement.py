"""Agreement of trained scorers with recorded verdicts, counted by hand."""

from pyspark.sql import functions as F

from sifter.operators.agreement import scorer_agreement


class ScorersThatReadTheText:
    """Stands in for trained models: the text itself names the verdict."""

    def moderation(self, df):
        return df.withColumn("moderation", F.when(F.col("text") == "buy", "spam").otherwise("notspam"))

    def ai_probability(self, df):
        return df.withColumn("ai_prob", F.when(F.col("text") == "buy", 0.9).otherwise(0.8))

    def categorize(self, df):
        return df.withColumn("category", F.lit("bug"))

    def sentiment_score(self, df):
        return df.withColumn("sentiment_type", F.lit("neutral"))


def test_agreement_counts_verdicts_as_logged(spark):
    items = spark.createDataFrame([(1, "a", "buy"), (1, "b", None), (2, "a", "buy"), (2, "unanswered", "buy")],
                                  "run_id long, item_id string, text string")
    # Made-up replies of a hosted model.
    replies = spark.createDataFrame([
        (1, "a", "moderation", 1, '{"category": "spam"}'), (1, "b", "moderation", 1, '{"category": "spam"}'),
        (2, "a", "moderation", 1, '{"category": "notspam"}'), (2, "a", "moderation", 2, '{"category": "Spam"}'),
        (1, "a", "ai_detect", 1, '{"documents": [{"class_probabilities": {"ai": 0.81}}]}'),
        (1, "b", "ai_detect", 1, '{"documents": [{"class_probabilities": {"ai": 0.8}}]}'),
        (2, "a", "ai_detect", 1, '{"error": "busy"}'),
        (1, "a", "categorize", 1, '{"category": ""}'), (1, "b", "categorize", 1, '{"category": "bug"}'),
        (1, "a", "sentiment", 1, '{"score": 1}'), (3, "not landed", "sentiment", 1, '{"type": "neutral"}'),
    ], "run_id long, item_id string, task string, attempt int, reply string")
    got = {tuple(r) for r in scorer_agreement(items, replies, ScorersThatReadTheText()).collect()}
    assert got == {("moderation", "spam", 2, 1), ("moderation", "Spam", 1, 0), ("ai_detect", "true", 1, 1),
                   ("ai_detect", "false", 1, 1), ("categorize", "bug", 1, 1)}
