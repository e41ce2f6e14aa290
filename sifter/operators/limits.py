"""Per-run limits and top-n rankings.

``limit_per_run`` keeps the first ``row_limit`` items of a run. A plain window
over ``run_id`` would put a run's every item into one task, so runs are cut into
chunks by a range partitioning: their counts tell in which chunk a run's limit
falls, and only that chunk is ranked. Runs without a limit skip all of this.

The top-n rankings use a literal ``n``, which Spark turns into a
``WindowGroupLimit`` that trims each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.session import store

def limit_per_run(feedback: DataFrame, runs: DataFrame, chunks: int | None = None) -> DataFrame:
    """Keep, per valid run, its ``row_limit`` items of lowest ``(seq, item_id)``, whatever the limit.

    Item keys are range-partitioned, so a run is a row of chunks. Their counts
    tell in which chunk the limit falls, and only that one is ranked; the items
    themselves are read once and compared with the last key kept.
    """
    limits = runs.where(F.col("valid")).select("run_id", "row_limit")
    parts = chunks or int(feedback.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = feedback.select("run_id", "item_id", "seq").join(limits.where(F.col("row_limit").isNotNull()), "run_id")
    keys = store(keys.repartitionByRange(parts, "run_id", "seq", "item_id").withColumn("_chunk", F.spark_partition_id()), "item-keys")
    before = Window.partitionBy("run_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        keys.groupBy("run_id", "row_limit", "_chunk").agg(F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .where((F.col("_before") < F.col("row_limit")) & (F.col("row_limit") <= F.col("_before") + F.col("_n")))
    )
    in_chunk = Window.partitionBy("run_id", "_chunk").orderBy("seq", "item_id")
    last_kept = (
        keys.join(cut.select("run_id", "_chunk", "_before"), ["run_id", "_chunk"])
        .withColumn("_rank", F.row_number().over(in_chunk) + F.col("_before"))
        .where(F.col("_rank") == F.col("row_limit"))
        .select("run_id", F.struct("seq", "item_id").alias("_last"))
    )
    per_run = limits.join(last_kept, "run_id", "left")
    key = F.struct(F.col("seq"), F.col("item_id"))
    # A run with fewer items than its limit has no last key and keeps them all.
    return feedback.join(per_run, "run_id").where(F.col("_last").isNull() | (key <= F.col("_last"))).drop("row_limit", "_last")


def top_n(items: DataFrame, n: int, order_cols: list, out_cols: list[str]) -> DataFrame:
    """Rows ranked 1..n per run by ``order_cols`` (a literal n: partial top-n before shuffle)."""
    w = Window.partitionBy("run_id").orderBy(*order_cols)
    return (
        items.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(int(n)))
        .select("run_id", "rank", *out_cols)
    )


def top_rated_reviews(playstore_items: DataFrame, n: int = 10) -> DataFrame:
    """Per Play Store run, the n highest-rated reviews (then most helpful, then page order)."""
    order = [F.col("rating").desc_nulls_last(), F.col("engagement").desc_nulls_last(), F.col("seq"), F.col("item_id")]
    return top_n(playstore_items, n, order, ["item_id", "rating", "engagement"])


def most_recent_reviews(appstore_items: DataFrame, n: int = 10) -> DataFrame:
    """Per App Store run, the n most recently posted reviews."""
    order = [F.col("posted_at").desc_nulls_last(), F.col("seq"), F.col("item_id")]
    return top_n(appstore_items, n, order, ["item_id", "posted_at"])


def default_engagement(tweets: DataFrame):
    return F.coalesce(F.col("favorite_count"), F.lit(0)) + F.coalesce(F.col("retweet_count"), F.lit(0))


def top_engagement_tweets(tweets: DataFrame, n: int = 10, score=None) -> DataFrame:
    """Per hashtag run, the n tweets with the highest engagement score."""
    scored = tweets.withColumn("score", (score if score is not None else default_engagement(tweets)).cast("bigint"))
    order = [F.col("score").desc(), F.col("seq"), F.col("item_id")]
    return top_n(scored, n, order, ["item_id", "score"])
