"""The triage jobs against their plain-SQL restatement, and their invariants."""

import time

import pytest
from pyspark.sql import functions as F

from sifter.plans import queries as q
from sifter.plans.jobs import run_triage_job
from sifter.plans.triage import TriageInputs
from sifter.session import scratch_path
from tests.conftest import duck, rows_of, sql_rows
from tests.expected import EXPECTED_SQL

SQL_CHECKED = ["feedback_union", "limit_per_run", "latest_replies", "reply_usage_by_model", "triage_all_channels",
               "disposition_counts", "category_counts", "overall_sentiment", "run_tags", "dedup_trigger_events",
               "scan_playstore", "scan_appstore", "scan_tweets", "gate_moderation", "gate_ai_text", "attach_tags",
               "gate_category", "duplicates_exact", "duplicates_judged", "route_category", "rejection_counts",
               "triage_funnel", "summary_lists", "run_log_entries", "top_rated_reviews",
               "page_fetch_failures", "impact_tickets", "feedback_tickets", "moderation_verdicts",
               "ai_probabilities", "category_replies", "duplicate_verdicts", "attach_run_defaults", "run_stats",
               "most_recent_reviews", "top_engagement_tweets"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql_on_sf001(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    assert rows_of(df) == sql_rows(duck(sf001), EXPECTED_SQL[name], df.columns)


@pytest.mark.parametrize("name", ["triage_all_channels", "latest_replies"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(q, name)(spark, odd_dir)
    assert rows_of(df) == sql_rows(duck(odd_dir), EXPECTED_SQL[name], df.columns)


def test_dispositions_sum_to_kept_items(spark, sf001):
    stats = q.run_stats(spark, sf001)
    total = (F.col("n_tickets") + F.col("n_uncategorized") + F.col("n_no_ticket") + F.col("spam") + F.col("nsfw")
             + F.col("duplicate") + F.col("ai_generated"))
    assert stats.where(total != F.col("n_items")).count() == 0
    funnel = q.triage_funnel(spark, sf001).collect()
    for r in funnel:
        chain = [r.fetched, r.kept, r.after_moderation, r.after_ai, r.after_category, r.after_duplicates, r.tickets]
        assert chain == sorted(chain, reverse=True)


def test_channel_jobs_partition_the_all_channel_job(spark, sf001):
    all_rows = set(rows_of(q.triage_all_channels(spark, sf001).drop("channel")))
    parts = set()
    for fn in (q.triage_playstore_run, q.triage_appstore_run, q.triage_tweet_run):
        parts |= set(rows_of(fn(spark, sf001)))
    assert parts == all_rows


def test_first_item_of_a_category_is_never_a_duplicate(spark, sf001):
    t = q._triage(spark, sf001).detailed.where(F.col("categorised") & F.col("summary").isNotNull())
    first = t.groupBy("run_id", "raw_category").agg(F.min(F.struct("seq", "item_id")).alias("f"))
    heads = t.join(first, ["run_id", "raw_category"]).where(F.struct("seq", "item_id") == F.col("f"))
    assert heads.where(F.col("is_duplicate")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = rows_of(q.triage_all_channels(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of(q.triage_all_channels(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_a_triage_job_leaves_no_shuffle_files(spark, sf001):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    run_triage_job(TriageInputs.from_folder(spark, sf001), scratch_path(spark, "triage"), channels=("twitter",))
    for _ in range(50):  # files go in the background
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
