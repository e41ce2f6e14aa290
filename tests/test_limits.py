"""Per-run limits and rankings against direct window computations."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sifter.operators.limits import limit_per_run, top_engagement_tweets
from sifter.plans import queries as q


@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_limit_matches_plain_window(spark, chunks):
    # Made-up items: one run far larger than its limit, one smaller, one without a limit.
    items = [("big", f"i{k}", (k * 7919) % 1000) for k in range(1000)]
    items += [("small", f"s{k}", k) for k in range(3)] + [("free", f"f{k}", k) for k in range(20)]
    items += [("half", f"h{k}", k * 3) for k in range(1000)]
    fb = spark.createDataFrame(items, "run_id string, item_id string, seq bigint")
    runs = spark.createDataFrame([("big", 37, True), ("small", 10, True), ("free", None, True), ("half", 500, True)],
                                 "run_id string, row_limit bigint, valid boolean")
    got = sorted((r.run_id, r.item_id) for r in limit_per_run(fb, runs, chunks=chunks).collect())
    w = Window.partitionBy("run_id").orderBy("seq", "item_id")
    ref = fb.join(runs, "run_id").withColumn("rn", F.row_number().over(w)).where(
        F.col("row_limit").isNull() | (F.col("rn") <= F.col("row_limit"))
    )
    assert got == sorted((r.run_id, r.item_id) for r in ref.collect())
    assert sum(1 for r in got if r[0] == "big") == 37


def test_top_tweets_rank_is_dense_and_ordered(spark):
    rows = [("r", "a", 1, 5, 0), ("r", "b", 2, None, 5), ("r", "c", 3, 9, 1), ("r", "d", 4, 0, 0)]
    tweets = spark.createDataFrame(rows, "run_id string, item_id string, seq bigint, favorite_count bigint, retweet_count bigint")
    got = [(r.rank, r.item_id, r.score) for r in top_engagement_tweets(tweets, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 10), (2, "a", 5), (3, "b", 5)]


def test_top_rated_on_data(spark, sf001):
    top = q.top_rated_reviews(spark, sf001)
    per_run = top.groupBy("run_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per_run.where((F.col("m") != F.col("n")) | (F.col("n") > 10)).count() == 0
