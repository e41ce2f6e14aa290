"""Run digests and the rendered run report.

Digests are either the answers of the run-level digest replies, or, without a
model, computed from the data: the largest exact-duplicate group per category
and the most frequent terms among question summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.functions.text import js_number, token_set
from sifter.operators.aggregates import counted_for_category
from sifter.functions.replies import extract_members
from sifter.operators.replies import DIGEST
from sifter.sources.replies import DIGEST_TASKS, run_replies_wide

# The digest a report section shows, its heading, and the category feeding it.
REPORT_DIGESTS = (
    ("top_feature", "Top requested feature: ", "feature_request"),
    ("top_bug", "Top reported bug: ", "bug"),
    ("top_feedback", "Top customer feedback: ", "feedback"),
    ("knowledge_gaps", "Knowledge gaps: ", "question"),
)
SENTIMENT_HEADING = "Overall Customer Sentiment Score: "
# Legend after the sentiment score: Play Store wording, and the other channels' wording.
PLAYSTORE_LEGEND = " \n-ve indicates negative feedback +ve is positive feedback"
OTHER_LEGEND = " \n (Negative = -1, Neutral = 0, Positive = 1)"


def digests(summarised: DataFrame, replies: DataFrame) -> DataFrame:
    """The digest reply's answer for each run and category of ``summarised`` (run_id, category)."""
    wide = run_replies_wide(replies.join(summarised.select("run_id").distinct(), "run_id", "left_semi"))
    picked = None
    for category, task in DIGEST_TASKS.items():
        picked = (F.when(F.col("category") == category, F.col(task)) if picked is None
                  else picked.when(F.col("category") == category, F.col(task)))
    rows = summarised.select("run_id", "category").join(wide, "run_id", "left").select(
        "run_id", "category", picked.alias("digest_reply")
    )
    return extract_members(rows, {"digest_reply": DIGEST}).select("run_id", "category", "digest")


def digest_for(summarised: DataFrame, replies: DataFrame, category: str) -> DataFrame:
    return digests(summarised.where(F.col("category") == category), replies).select("run_id", "digest")


def top_groups_native(triaged: DataFrame, runs: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per run and ticket category, the head of the largest exact-duplicate group.

    Exact-duplicate groups are items with the same run, category and summary;
    the head is the earliest. Ties go, for feedback, to the higher sentiment
    score of the head (0 when absent), then to the earlier head.
    """
    items = triaged.where(
        F.col("categorised") & F.col("summary").isNotNull()
        & F.col("raw_category").isin("bug", "feature_request", "feedback")
    ).join(runs.where(F.col("valid")).select("run_id"), "run_id", "left_semi")
    groups = items.groupBy("run_id", "raw_category", "summary").agg(
        F.min(F.struct("seq", "item_id")).alias("head"),
        F.count(F.lit(1)).alias("group_size"),
    )
    scores = sentiment.select("run_id", F.col("item_id").alias("_head_id"), F.col("sentiment_score").alias("_score"))
    groups = groups.withColumn("_head_id", F.col("head.item_id")).join(scores, ["run_id", "_head_id"], "left")
    tie = F.when(F.col("raw_category") == "feedback", F.coalesce(F.col("_score"), F.lit(0.0))).otherwise(F.lit(0.0))
    rank_key = F.struct(F.col("group_size"), tie, -F.col("head.seq"), F.col("head.item_id"))
    best = groups.groupBy("run_id", "raw_category").agg(
        F.max_by(F.struct(F.col("head.item_id").alias("item_id"), "summary", "group_size"), rank_key).alias("b")
    )
    return best.select(
        "run_id", F.col("raw_category").alias("category"), F.col("b.item_id").alias("item_id"),
        F.col("b.summary").alias("top_summary"), F.col("b.group_size").alias("group_size"),
    )


def knowledge_gap_terms(triaged: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the k terms found in the most question summaries (ties by term)."""
    questions = counted_for_category(triaged).where(F.col("raw_category") == "question").join(
        runs.where(F.col("valid")).select("run_id"), "run_id", "left_semi"
    )
    terms = questions.select("run_id", F.explode(token_set(F.col("summary"))).alias("term"))
    df = terms.groupBy("run_id", "term").agg(F.count(F.lit(1)).alias("df"))
    w = Window.partitionBy("run_id").orderBy(F.col("df").desc(), F.col("term"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(k))).select(
        "run_id", "rank", "term", "df"
    )


def run_report_sections(runs: DataFrame, sentiment: DataFrame, rejections: DataFrame, categories: DataFrame,
                        digest_rows: DataFrame) -> DataFrame:
    """Each valid run's report sections in order, positions 1..n without gaps."""
    pivot = digest_rows.groupBy("run_id").agg(
        *[F.max(F.when(F.col("category") == cat, F.col("digest"))).alias(name) for name, _, cat in REPORT_DIGESTS]
    )
    base = (
        runs.where(F.col("valid")).select("run_id", "channel")
        .join(sentiment.select("run_id", "overall"), "run_id", "left")
        .join(rejections, "run_id", "left")
        .join(categories, "run_id", "left")
        .join(pivot, "run_id", "left")
    )
    legend = F.when(F.col("channel") == "playstore", PLAYSTORE_LEGEND).otherwise(OTHER_LEGEND)

    def num(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("string")

    sections = [
        F.struct(F.lit("sentiment").alias("section"),
                 F.concat(F.lit(SENTIMENT_HEADING), js_number(F.col("overall")), legend).alias("body")),
        *[
            F.struct(F.lit(name).alias("section"), F.concat(F.lit(heading), F.col(name)).alias("body"))
            for name, heading, _ in REPORT_DIGESTS
        ],
        F.struct(F.lit("rejections").alias("section"), F.concat(
            F.lit("Spam reviews: "), num("spam"), F.lit("\nNSFW reviews: "), num("nsfw"),
            F.lit("\nDuplicate reviews: "), num("duplicate"), F.lit("\nAI reviews detected: "), num("ai_generated"),
        ).alias("body")),
        F.struct(F.lit("categories").alias("section"), F.concat(
            F.lit("Total feedback: "), num("feedback"), F.lit(" \n Total bugs: "), num("bug"),
            F.lit(" \n Total feature Requests: "), num("feature_request"), F.lit(" \n Total questions: "), num("question"),
        ).alias("body")),
    ]
    present = F.filter(F.array(*sections), lambda s: s["body"].isNotNull())
    return base.select("run_id", F.posexplode(present).alias("pos", "s")).select(
        "run_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("s.section").alias("section"),
        F.col("s.body").alias("body"),
    )
