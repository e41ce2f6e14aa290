"""Per-run counts, summary lists and sentiment.

Everything groups by ``run_id`` (or by run and category) with hash
aggregation, which combines partial results on the map side, so a run that
holds a large share of all items costs no more than many small ones. Results
are joined back to the valid runs so an empty run still reports zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.operators.gates import DISPOSITIONS, STANDARD_CATEGORIES

REJECTIONS = ("spam", "nsfw", "duplicate", "ai_generated")


def _per_valid_run(runs: DataFrame, counts: DataFrame, zero_cols: list[str]) -> DataFrame:
    valid = runs.where(F.col("valid")).select("run_id")
    out = valid.join(counts, "run_id", "left")
    for c in zero_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def rejection_counts(triaged: DataFrame, runs: DataFrame) -> DataFrame:
    counts = triaged.groupBy("run_id").agg(
        *[F.count_if(F.col("disposition") == d).alias(d) for d in REJECTIONS]
    )
    return _per_valid_run(runs, counts, list(REJECTIONS)).select("run_id", *REJECTIONS)


def counted_for_category(triaged: DataFrame) -> DataFrame:
    """Items that count towards the category totals: categorised, standard, with a summary."""
    return triaged.where(
        F.col("categorised") & F.col("summary").isNotNull() & F.col("raw_category").isin(*STANDARD_CATEGORIES)
    )


def category_counts(triaged: DataFrame, runs: DataFrame) -> DataFrame:
    counted = counted_for_category(triaged)
    counts = counted.groupBy("run_id").agg(
        *[F.count_if(F.col("raw_category") == c).alias(c) for c in STANDARD_CATEGORIES]
    )
    return _per_valid_run(runs, counts, list(STANDARD_CATEGORIES)).select("run_id", *STANDARD_CATEGORIES)


def summary_lists(triaged: DataFrame, runs: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per run and category, the counted summaries in arrival order, as digest input.

    The result is one string per group by definition, but the group is not
    gathered and sorted in one task: entries are range-partitioned on
    ``(run, category, seq, item_id)`` into ``chunks`` contiguous pieces, each
    piece is sorted and joined where it lies, and only the at most ``chunks``
    joined pieces of a group are put together in order at the end.
    """
    spark = triaged.sparkSession
    parts = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = counted_for_category(triaged).join(runs.where(F.col("valid")).select("run_id"), "run_id", "left_semi")
    entries = counted.select("run_id", F.col("raw_category").alias("category"), "seq", "item_id", "summary")
    entries = entries.repartitionByRange(parts, "run_id", "category", "seq", "item_id").withColumn(
        "_chunk", F.spark_partition_id()
    )

    def joined(texts):
        return F.when(F.col("category") == "question", F.array_join(texts, "\n")).otherwise(
            F.array_join(texts, "\n\n")
        )

    pieces = entries.groupBy("run_id", "category", "_chunk").agg(
        F.array_sort(F.collect_list(F.struct("seq", "item_id", "summary"))).alias("_entries"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        "run_id", "category",
        F.struct(F.col("_entries")[0]["seq"].alias("seq"), F.col("_entries")[0]["item_id"].alias("item_id"),
                 joined(F.transform("_entries", lambda e: e["summary"])).alias("text")).alias("_piece"),
        "_n",
    )
    grouped = pieces.groupBy("run_id", "category").agg(
        F.array_sort(F.collect_list("_piece")).alias("_pieces"), F.sum("_n").alias("n")
    )
    return grouped.select(
        "run_id", "category", joined(F.transform("_pieces", lambda p: p["text"])).alias("summaries"),
        F.col("n").cast("bigint").alias("n"),
    )


def summarised_categories(triaged: DataFrame, runs: DataFrame) -> DataFrame:
    """The categories (run_id, category) of each valid run that have a summary to digest."""
    counted = counted_for_category(triaged).join(runs.where(F.col("valid")).select("run_id"), "run_id", "left_semi")
    return counted.select("run_id", F.col("raw_category").alias("category")).distinct()


def exact_sum(score: Column) -> Column:
    """The sum of doubles, the same in whatever order they are added.

    Doubles are added as decimals of their shortest form. Where one doesn't fit
    (beyond 1e20), all are added as doubles.
    """
    decimal = score.try_cast("decimal(38,18)")
    return F.when(F.count_if(score.isNotNull() & decimal.isNull()) > 0, F.sum(score)).otherwise(F.sum(decimal).cast("double"))


def overall_sentiment(triaged: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum of feedback-ticket scores over all counted feedback, and the plain mean.

    ``overall`` divides by the run's counted feedback, duplicates included,
    and is NULL when that count is 0; ``avg_scored`` is the mean over scored
    items only.
    """
    is_scored = (F.col("disposition") == "ticket") & (F.col("ticket_type") == "feedback")
    score = F.coalesce(F.col("sentiment_score"), F.lit(0.0))
    per_run = triaged.groupBy("run_id").agg(
        exact_sum(F.when(is_scored, score)).alias("_sum"),
        F.count_if(is_scored).alias("n_scored"),
        F.count_if(
            F.col("categorised") & F.col("summary").isNotNull() & (F.col("raw_category") == "feedback")
        ).alias("_feedback"),
    )
    out = _per_valid_run(runs, per_run, ["n_scored", "_feedback"])
    return out.select(
        "run_id",
        F.when(F.col("_feedback") > 0, F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("_feedback")).alias("overall"),
        F.when(F.col("n_scored") > 0, F.col("_sum") / F.col("n_scored")).alias("avg_scored"),
        "n_scored",
    )


def disposition_totals(triaged: DataFrame) -> DataFrame:
    return triaged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        *[F.count_if(F.col("disposition") == d).alias(f"n_{d}") for d in DISPOSITIONS],
    )


def disposition_counts(triaged: DataFrame, runs: DataFrame) -> DataFrame:
    """Seven rows per valid run, one per disposition, zeros included (an unpivot, no cross join)."""
    cols = [f"n_{d}" for d in DISPOSITIONS]
    wide = _per_valid_run(runs, disposition_totals(triaged), cols)
    stacked = ", ".join(f"'{d}', n_{d}" for d in DISPOSITIONS)
    return wide.select("run_id", F.expr(f"stack({len(DISPOSITIONS)}, {stacked}) as (disposition, n)"))


def run_stats(triaged: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per valid run: items, tickets, rejections, categories and overall sentiment."""
    totals = disposition_totals(triaged)
    cats = counted_for_category(triaged).groupBy("run_id").agg(
        *[F.count_if(F.col("raw_category") == c).alias(c) for c in STANDARD_CATEGORIES]
    )
    sent = overall_sentiment(triaged, runs).select("run_id", "overall")
    base = runs.where(F.col("valid")).select("run_id", "channel", "target")
    out = base.join(totals, "run_id", "left").join(cats, "run_id", "left").join(sent, "run_id", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "run_id", "channel", "target",
        zero("n_items").alias("n_items"),
        zero("n_ticket").alias("n_tickets"),
        zero("n_uncategorized").alias("n_uncategorized"),
        zero("n_no_ticket").alias("n_no_ticket"),
        zero("n_spam").alias("spam"),
        zero("n_nsfw").alias("nsfw"),
        zero("n_duplicate").alias("duplicate"),
        zero("n_ai_generated").alias("ai_generated"),
        *[zero(c).alias(c) for c in STANDARD_CATEGORIES],
        "overall",
    )


def triage_funnel(feedback: DataFrame, triaged: DataFrame, runs: DataFrame) -> DataFrame:
    """Per valid run, the items left after the limit and after each gate."""
    fetched = feedback.groupBy("run_id").agg(F.count(F.lit(1)).alias("fetched"))
    d = F.col("disposition")
    stages = triaged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~d.isin("spam", "nsfw")).alias("after_moderation"),
        F.count_if(~d.isin("spam", "nsfw", "ai_generated")).alias("after_ai"),
        F.count_if(~d.isin("spam", "nsfw", "ai_generated", "uncategorized")).alias("after_category"),
        F.count_if(d.isin("no_ticket", "ticket")).alias("after_duplicates"),
        F.count_if(d == "ticket").alias("tickets"),
    )
    cols = ["fetched", "kept", "after_moderation", "after_ai", "after_category", "after_duplicates", "tickets"]
    valid = runs.where(F.col("valid")).select("run_id")
    out = valid.join(fetched, "run_id", "left").join(stages, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def target_daily_summary(stats: DataFrame, sentiment_sums: DataFrame, runs: DataFrame) -> DataFrame:
    """Roll run results up per channel, target and UTC day of the run's command time."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("run_ts") / 86400).cast("int"))
    meta = runs.where(F.col("valid")).select("run_id", day.alias("day"))
    joined = stats.join(meta, "run_id").join(sentiment_sums, "run_id", "left")
    grouped = joined.groupBy("channel", "target", "day").agg(
        F.count(F.lit(1)).alias("n_runs"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_items", "n_tickets", "spam", "nsfw", "duplicate", "ai_generated", "feedback")],
        exact_sum(F.coalesce(F.col("_score_sum"), F.lit(0.0))).alias("_score_sum"),
    )
    return grouped.select(
        "channel", "target", "day", "n_runs", "n_items", "n_tickets", "spam", "nsfw", "duplicate", "ai_generated",
        "feedback",
        F.when(F.col("feedback") > 0, F.col("_score_sum") / F.col("feedback")).alias("sentiment"),
    )


def feedback_score_sums(triaged: DataFrame) -> DataFrame:
    """Per run, the sum of feedback-ticket sentiment scores."""
    is_scored = (F.col("disposition") == "ticket") & (F.col("ticket_type") == "feedback")
    return triaged.where(is_scored).groupBy("run_id").agg(
        exact_sum(F.coalesce(F.col("sentiment_score"), F.lit(0.0))).alias("_score_sum")
    )
