"""Typed fields extracted from model replies, with the documented defaults.

Each extractor is a set of column expressions over a reply column, so the
same code serves the per-task reply views and the triage pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.replies import (
    LOOSE_NUMBER,
    LOOSE_ONE,
    NUMBER,
    STRING,
    extract_members,
    parseable,
)
from sifter.sources.replies import latest_replies

SPAM_VERDICTS = ("spam", "nsfw")
AI_THRESHOLD = 0.8


# What each reply task yields: {output column: (json path, kind)}.
MODERATION = {"moderation": ("$.category", STRING), "moderation_reason": ("$.reason", STRING)}
AI_DETECT = {"ai_prob": ("$.documents[0].class_probabilities.ai", NUMBER)}
CATEGORIZE = {"raw_category": ("$.category", STRING), "summary": ("$.summary", STRING), "reason": ("$.reason", STRING)}
DUPLICATE = {"says_duplicate": ("$.answer", LOOSE_ONE)}
SENTIMENT = {"sentiment_type": ("$.type", STRING), "sentiment_score": ("$.score", LOOSE_NUMBER)}
DIGEST = {"digest": ("$.answer", STRING)}


def impact_spec(prefix: str = "") -> dict:
    return {f"{prefix}impact": ("$.impact", STRING), f"{prefix}severity": ("$.severity", LOOSE_NUMBER)}


def moderation_rejected(moderation: Column) -> Column:
    """Exactly 'spam' or 'nsfw' (case-sensitive); anything else, NULL included, passes."""
    return F.coalesce(moderation.isin(*SPAM_VERDICTS), F.lit(False))


def ai_rejected(ai_prob: Column, threshold: float = AI_THRESHOLD) -> Column:
    """Strictly above the threshold; NULL and NaN pass."""
    return F.coalesce(ai_prob.isNotNull() & ~F.isnan(ai_prob) & (ai_prob > F.lit(threshold)), F.lit(False))


def impact_defaults(impact: Column, severity: Column) -> tuple[Column, Column]:
    """Impact '' when absent; severity clamped into [0, 10], 0 when absent."""
    return (
        F.coalesce(impact, F.lit("")),
        F.coalesce(F.least(F.greatest(severity, F.lit(0.0)), F.lit(10.0)), F.lit(0.0)),
    )


def sentiment_defaults(kind: Column, score: Column) -> tuple[Column, Column]:
    return F.coalesce(kind, F.lit("")), F.coalesce(score, F.lit(0.0))


def _task_reply(items: DataFrame, latest: DataFrame, task: str) -> DataFrame:
    r = latest.where(F.col("task") == task).select("run_id", "item_id", "reply")
    return items.select("run_id", "item_id").join(r, ["run_id", "item_id"], "left")


def moderation_verdicts(items: DataFrame, replies: DataFrame) -> DataFrame:
    r = extract_members(_task_reply(items, latest_replies(replies), "moderation"), {"reply": MODERATION})
    return r.select(
        "run_id", "item_id", "moderation", "moderation_reason",
        moderation_rejected(F.col("moderation")).alias("rejected"),
    )


def ai_probabilities(items: DataFrame, replies: DataFrame, threshold: float = AI_THRESHOLD) -> DataFrame:
    r = extract_members(_task_reply(items, latest_replies(replies), "ai_detect"), {"reply": AI_DETECT})
    return r.select("run_id", "item_id", "ai_prob", ai_rejected(F.col("ai_prob"), threshold).alias("rejected"))


def category_replies(items: DataFrame, replies: DataFrame) -> DataFrame:
    r = extract_members(_task_reply(items, latest_replies(replies), "categorize"), {"reply": CATEGORIZE})
    return r.select("run_id", "item_id", F.col("raw_category").alias("category"), "summary", "reason")


def duplicate_verdicts(items: DataFrame, replies: DataFrame) -> DataFrame:
    r = extract_members(_task_reply(items, latest_replies(replies), "duplicate"), {"reply": DUPLICATE})
    return r.select("run_id", "item_id", "says_duplicate")


def impact_replies(replies: DataFrame) -> DataFrame:
    latest = latest_replies(replies).where(F.col("task").isin("bug_impact", "feature_impact"))
    r = extract_members(latest, {"reply": impact_spec()})
    impact, severity = impact_defaults(F.col("impact"), F.col("severity"))
    return r.select("run_id", "item_id", "task", impact.alias("impact"), severity.alias("severity"))


def given_severities(replies: DataFrame) -> DataFrame:
    """(run_id, item_id, category, severity) of impact replies that state a severity; those that don't have no row."""
    latest = latest_replies(replies).where(F.col("task").isin("bug_impact", "feature_impact"))
    stated = extract_members(latest, {"reply": impact_spec()}).where(F.col("severity").isNotNull())
    category = F.when(F.col("task") == "bug_impact", "bug").otherwise("feature_request")
    return stated.select("run_id", "item_id", category.alias("category"), impact_defaults(F.col("impact"), F.col("severity"))[1].alias("severity"))


def sentiment_replies(replies: DataFrame) -> DataFrame:
    latest = latest_replies(replies).where(F.col("task") == "sentiment")
    r = extract_members(latest, {"reply": SENTIMENT})
    kind, score = sentiment_defaults(F.col("sentiment_type"), F.col("sentiment_score"))
    return r.select("run_id", "item_id", kind.alias("sentiment_type"), score.alias("sentiment_score"))


def reply_error_report(replies: DataFrame) -> DataFrame:
    """Per run and task: keys, keys never answered, answered unparseably, and retried."""
    latest = latest_replies(replies)
    return latest.groupBy("run_id", "task").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("reply").isNull()).alias("n_missing"),
        F.count_if(F.col("reply").isNotNull() & ~parseable(F.col("reply"))).alias("n_unparseable"),
        F.count_if(F.col("attempts") > 1).alias("n_retried"),
    )


def reply_usage_by_model(replies: DataFrame) -> DataFrame:
    """Per model and task: calls made, keys served, calls that failed and keys never answered.

    A call is one (run, item, task, attempt); rows logged twice count once.
    Useful for budgeting hosted-model use and spotting a failing model.
    """
    calls = replies.groupBy("run_id", "item_id", "task", "attempt").agg(
        F.max("model").alias("model"),
        F.max(F.col("reply").isNotNull().cast("int")).alias("answered"),
    )
    keys = calls.groupBy("model", "task", "run_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(1 - F.col("answered")).alias("n_failed"),
        F.max("answered").alias("key_answered"),
    )
    return keys.groupBy("model", "task").agg(
        F.sum("n_calls").cast("bigint").alias("calls"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("n_failed").cast("bigint").alias("failed_calls"),
        F.count_if(F.col("key_answered") == 0).alias("unanswered_keys"),
        F.count_if(F.col("n_calls") > 1).alias("retried_keys"),
    )


def reply_cost_report(replies: DataFrame) -> DataFrame:
    """Per run and model: calls made, retries and failures, to budget hosted-model use.

    A call is one (item, task, attempt) of a run, however often it was logged;
    the calls for a run's digests have no item. A failure is a call without a
    reply, even if a later attempt answered.
    """
    calls = replies.groupBy("run_id", "model", "item_id", "task", "attempt").agg(
        F.max(F.col("reply").isNotNull()).alias("answered"))
    return calls.groupBy("run_id", "model").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(~F.col("answered")).alias("failures"),
    )
