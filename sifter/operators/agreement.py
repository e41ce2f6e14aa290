"""How often the trained scorers say what a hosted model said."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.functions.replies import extract_members
from sifter.operators.replies import AI_DETECT, AI_THRESHOLD, CATEGORIZE, MODERATION, SENTIMENT, ai_rejected
from sifter.operators.scoring import TextModels, tokenised
from sifter.sources.replies import ITEM_TASKS, item_replies_wide

#: The reply member that holds the hosted verdict of each task.
VERDICTS = {
    "moderation": MODERATION["moderation"],
    "ai_detect": AI_DETECT["ai_prob"],
    "categorize": CATEGORIZE["raw_category"],
    "sentiment": SENTIMENT["sentiment_type"],
}


def _above(probability: str, threshold: float):
    return F.when(F.col(probability).isNotNull(), ai_rejected(F.col(probability), threshold).cast("string"))


def scorer_agreement(items: DataFrame, replies: DataFrame, models: TextModels, ai_threshold: float = AI_THRESHOLD) -> DataFrame:
    """Per task and verdict of the hosted model: items that got it, and those the trained scorer gives the same.

    Verdicts are compared as they were logged, so ``Spam`` agrees with nothing.
    Machine-written text is ``true`` or ``false``, by the threshold. Items
    without a verdict (no answer, an unreadable or an empty one) don't count.
    """
    wide = item_replies_wide(replies, {t: ITEM_TASKS[t] for t in VERDICTS})
    answered = items.select("run_id", "item_id", "text").join(wide, ["run_id", "item_id"])
    hosted = extract_members(answered, {ITEM_TASKS[t]: {f"{t}_hosted": member} for t, member in VERDICTS.items()})
    hosted = hosted.withColumn("ai_detect_hosted", _above("ai_detect_hosted", ai_threshold))
    scored = tokenised(hosted.select("text", *[f"{t}_hosted" for t in VERDICTS]))
    for add_verdict in (models.moderation, models.ai_probability, models.categorize, models.sentiment_score):
        scored = add_verdict(scored)
    trained = {"moderation": F.col("moderation"), "ai_detect": _above("ai_prob", ai_threshold),
               "categorize": F.col("category"), "sentiment": F.col("sentiment_type")}
    verdicts = F.array(*[
        F.struct(F.lit(t).alias("task"), F.col(f"{t}_hosted").alias("hosted"), trained[t].alias("trained")) for t in VERDICTS
    ])
    return scored.select(F.inline(verdicts)).where("hosted != ''").groupBy("task", "hosted").agg(
        F.count("*").alias("n_items"),
        F.count_if(F.col("hosted") == F.col("trained")).alias("n_agree"),
    )
