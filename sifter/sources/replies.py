"""The model reply log reduced to one answer per call key.

The log holds one row per call attempt, with retries at higher attempt numbers
and some rows logged twice. Both reductions below are single hash
aggregations (partial aggregation before the shuffle); no window is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-item scoring tasks, and the reply column each becomes in the wide form.
ITEM_TASKS = {
    "moderation": "moderation_reply",
    "ai_detect": "ai_detect_reply",
    "categorize": "categorize_reply",
    "duplicate": "duplicate_reply",
    "bug_impact": "bug_impact_reply",
    "feature_impact": "feature_impact_reply",
    "sentiment": "sentiment_reply",
}
# Run-level digest tasks per category.
DIGEST_TASKS = {
    "feature_request": "digest_feature_request",
    "bug": "digest_bug",
    "feedback": "digest_feedback",
    "question": "digest_question",
}


def latest_replies(replies: DataFrame) -> DataFrame:
    """One row per (run_id, item_id, task): the latest attempt that answered.

    ``reply`` is the reply of the highest attempt with a reply; ``error`` the
    error of the highest attempt when no attempt answered; ``attempts`` the
    number of distinct attempt numbers (exact repeated rows count once).
    """
    answered = F.when(F.col("reply").isNotNull(), F.col("attempt"))
    agg = replies.groupBy("run_id", "item_id", "task").agg(
        F.max_by("reply", answered).alias("reply"),
        F.max_by("error", F.col("attempt")).alias("_last_error"),
        F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
    )
    return agg.select(
        "run_id", "item_id", "task", "reply",
        F.when(F.col("reply").isNull(), F.col("_last_error")).alias("error"),
        "attempts",
    )


def item_replies_wide(replies: DataFrame, tasks: dict[str, str] | None = None) -> DataFrame:
    """One row per (run_id, item_id) with the latest answered reply of each item task.

    A single aggregation keyed like the feedback table, so joining it to the
    items is a join of two tables hash-partitioned on the same key.
    """
    tasks = tasks or ITEM_TASKS
    cols = [
        F.max_by("reply", F.when((F.col("task") == t) & F.col("reply").isNotNull(), F.col("attempt"))).alias(c)
        for t, c in tasks.items()
    ]
    return (
        replies.where(F.col("item_id").isNotNull() & F.col("task").isin(list(tasks)))
        .select("run_id", "item_id", "task", "attempt", "reply")
        .groupBy("run_id", "item_id")
        .agg(*cols)
    )


def run_replies_wide(replies: DataFrame) -> DataFrame:
    """One row per run with the latest answered reply of each digest task."""
    cols = [
        F.max_by("reply", F.when((F.col("task") == t) & F.col("reply").isNotNull(), F.col("attempt"))).alias(t)
        for t in DIGEST_TASKS.values()
    ]
    return (
        replies.where(F.col("item_id").isNull() & F.col("task").isin(list(DIGEST_TASKS.values())))
        .select("run_id", "task", "attempt", "reply")
        .groupBy("run_id")
        .agg(*cols)
    )
