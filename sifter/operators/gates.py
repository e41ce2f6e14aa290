"""The gate chain: moderation, machine-written text, category and duplicates.

Gates never drop rows; they set flags and a ``disposition`` so every count is a
plain aggregate and every rejected item stays explainable. Gate 1, 2 and 4
pass on a failed model call while gate 3 rejects, so the flags are built with
explicit NULL handling rather than a bare ``filter(~cond)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.functions.replies import extract_members
from sifter.operators.replies import (
    AI_DETECT,
    AI_THRESHOLD,
    CATEGORIZE,
    DUPLICATE,
    MODERATION,
    SENTIMENT,
    ai_rejected,
    impact_defaults,
    impact_spec,
    moderation_rejected,
    sentiment_defaults,
)

DISPOSITIONS = ("spam", "nsfw", "ai_generated", "uncategorized", "duplicate", "no_ticket", "ticket")
TICKET_CATEGORIES = ("bug", "feature_request", "feedback")
STANDARD_CATEGORIES = ("feedback", "bug", "feature_request", "question")


def parse_replies(items: DataFrame) -> DataFrame:
    """Parse the wide reply columns of ``items`` into typed scoring columns.

    Adds moderation, moderation_reason, ai_prob, raw_category, summary,
    reason, says_duplicate, and the enrichment columns bug_impact,
    bug_severity, feature_impact, feature_severity, sentiment_type and
    sentiment_score (with their documented defaults).
    """
    out = extract_members(items, {
        "moderation_reply": MODERATION,
        "ai_detect_reply": AI_DETECT,
        "categorize_reply": CATEGORIZE,
        "duplicate_reply": DUPLICATE,
        "bug_impact_reply": impact_spec("bug_"),
        "feature_impact_reply": impact_spec("feature_"),
        "sentiment_reply": SENTIMENT,
    })
    bug_impact, bug_severity = impact_defaults(F.col("bug_impact"), F.col("bug_severity"))
    feat_impact, feat_severity = impact_defaults(F.col("feature_impact"), F.col("feature_severity"))
    kind, score = sentiment_defaults(F.col("sentiment_type"), F.col("sentiment_score"))
    out = out.withColumns({
        "bug_impact": bug_impact, "bug_severity": bug_severity,
        "feature_impact": feat_impact, "feature_severity": feat_severity,
        "sentiment_type": kind, "sentiment_score": score,
    })
    return out.drop(*[c for c in items.columns if c.endswith("_reply")])


def apply_first_gates(scored: DataFrame, ai_threshold: float = AI_THRESHOLD) -> DataFrame:
    """Gates 1 and 2: adds rejection ('spam'/'nsfw'/NULL), ai_rejected and reached_category."""
    rejection = F.when(moderation_rejected(F.col("moderation")), F.col("moderation"))
    out = scored.withColumn("rejection", rejection)
    out = out.withColumn("ai_rejected", F.col("rejection").isNull() & ai_rejected(F.col("ai_prob"), ai_threshold))
    return out.withColumn("reached_category", F.col("rejection").isNull() & ~F.col("ai_rejected"))


def attach_tags(scored: DataFrame, tags: DataFrame) -> DataFrame:
    """Exact lookup of the reply's category among the run's tag names.

    ``tag_id`` is set only for items that reached the category gate;
    ``categorised`` marks items that passed it.
    """
    lookup = tags.select("run_id", F.col("category").alias("raw_category"), F.col("tag_id").alias("_tag_id"))
    joined = scored.join(lookup, ["run_id", "raw_category"], "left")
    return joined.withColumn("tag_id", F.when(F.col("reached_category"), F.col("_tag_id"))).withColumn(
        "categorised", F.col("reached_category") & F.col("_tag_id").isNotNull()
    ).drop("_tag_id")


def mark_similar_duplicates(tagged: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Duplicate rule without a model: an earlier categorised item of the same run
    and category has a summary with token-set Jaccard >= threshold."""
    from sifter.operators.dedup import categorised_items, duplicates_similar

    dups = duplicates_similar(categorised_items(tagged), threshold).select(
        "run_id", "item_id", F.col("duplicate_of").isNotNull().alias("_similar")
    )
    joined = tagged.join(dups, ["run_id", "item_id"], "left")
    return joined.withColumn("has_known", F.coalesce(F.col("_similar"), F.lit(False))).withColumn(
        "is_duplicate", F.col("categorised") & F.col("has_known")
    ).drop("_similar")


def mark_exact_duplicates(tagged: DataFrame) -> DataFrame:
    """Duplicate rule without a model: an earlier categorised item of the same run
    and category has a byte-equal summary."""
    first = (
        tagged.where(F.col("categorised") & F.col("summary").isNotNull())
        .groupBy("run_id", "raw_category", "summary")
        .agg(F.min(F.struct("seq", "item_id")).alias("_first_copy"))
    )
    joined = tagged.join(first, ["run_id", "raw_category", "summary"], "left")
    earlier = F.coalesce(F.struct("seq", "item_id") > F.col("_first_copy"), F.lit(False))
    return joined.withColumn("has_known", F.col("categorised") & earlier).withColumn(
        "is_duplicate", F.col("has_known")
    ).drop("_first_copy")


def mark_judged_duplicates(tagged: DataFrame) -> DataFrame:
    """The triage duplicate rule: the model says duplicate and an earlier summary exists.

    "Earlier" means a categorised item of the same run and exact category with
    a lower ``(seq, item_id)`` and a non-null summary. Only the first such key
    per group matters, so it comes from one aggregation (partial on the map
    side) joined back on ``(run_id, category)`` -- no window over a run.
    """
    first = (
        tagged.where(F.col("categorised") & F.col("summary").isNotNull())
        .groupBy("run_id", "raw_category")
        .agg(F.min(F.struct("seq", "item_id")).alias("_first_known"))
    )
    joined = tagged.join(first, ["run_id", "raw_category"], "left")
    has_earlier = F.coalesce(F.struct("seq", "item_id") > F.col("_first_known"), F.lit(False))
    return joined.withColumn("has_known", F.col("categorised") & has_earlier).withColumn(
        "is_duplicate", F.col("has_known") & F.col("says_duplicate")
    ).drop("_first_known")


def disposition() -> "F.Column":
    return (
        F.when(F.col("rejection").isNotNull(), F.col("rejection"))
        .when(F.col("ai_rejected"), "ai_generated")
        .when(~F.col("categorised"), "uncategorized")
        .when(F.col("is_duplicate"), "duplicate")
        .when(~F.col("raw_category").isin(*TICKET_CATEGORIES), "no_ticket")
        .otherwise("ticket")
    )


def route() -> "F.Column":
    return (
        F.when(F.col("raw_category").isin("bug", "feature_request"), "impact")
        .when(F.col("raw_category") == "feedback", "sentiment")
        .otherwise("none")
    )
