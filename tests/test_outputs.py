"""Ticket text, notices, numbers, and idempotent writers."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sifter.functions.text import js_number
from sifter.operators.tickets import feedback_tickets, impact_tickets, run_log_entries
from sifter.plans import queries as q
from sifter.session import scratch_path
from sifter.sinks.tables import LOG_SCHEMA, REPORT_SCHEMA, write_run_log, write_run_report, write_tickets


@pytest.mark.parametrize("value,text", [(7.0, "7"), (6.5, "6.5"), (-1.0, "-1"), (0.0, "0"), (0.45, "0.45"),
                                        (0.1 + 0.2, "0.30000000000000004"), (1e-4, "0.0001"), (123456789.5, "123456789.5"),
                                        (2.0 / 3.0, "0.6666666666666666"), (1 / 3000, "0.0003333333333333333"),
                                        (-2.5e-9, "-0.0000000025"), (12345678.25, "12345678.25"), (3e20, "300000000000000000000")])
def test_numbers_print_like_javascript(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(js_number(F.col("x")).alias("s")).first().s == text


def _triaged_rows(spark):
    # Made-up triaged items covering each channel and the tweet media cases.
    rows = [
        ("r1", "playstore", "p1", "ticket", "bug", "T1", "https://u/1", "text {x}", [], "Crash on start", 7.0, None, None, None, "t-bug"),
        ("r1", "playstore", "p2", "ticket", "feedback", "T2", "https://u/2", "nice", [], None, None, "love it", "positive", 1.0, "t-fb"),
        ("r2", "twitter", "w1", "ticket", "feature_request", "T3", "https://tw/1", "pls add", ["m1", "m2"], "Wanted", 6.5, None, None, None, "t-fr"),
        ("r2", "twitter", "w2", "ticket", "feedback", "T4", "https://tw/2", "meh", [], None, None, "ok", "neutral", 0.0, "t-fb2"),
        ("r2", "twitter", "w3", "ticket", "feedback", "T5", "https://tw/3", None, ["m3"], None, None, None, "negative", -1.0, "t-fb2"),
    ]
    return spark.createDataFrame(rows, "run_id string, channel string, item_id string, disposition string, ticket_type string, "
                                 "title string, url string, text string, media_urls array<string>, impact string, severity double, "
                                 "summary string, sentiment_type string, sentiment_score double, tag_id string")


def test_impact_ticket_bodies(spark):
    got = {r.item_id: r.body for r in impact_tickets(_triaged_rows(spark)).collect()}
    assert got["p1"] == "Ticket created from Playstore review https://u/1\n\ntext {x}\n\nCrash on start\n\n Bug severity: 7"
    assert got["w1"] == ("Ticket created from Twitter tweet review https://tw/1\n\npls add\n\nWanted\n\n Bug severity: 6.5"
                         "\n\nlinked image m1,m2")


def test_feedback_ticket_bodies(spark):
    got = {r.item_id: r.body for r in feedback_tickets(_triaged_rows(spark)).collect()}
    assert got["p2"] == "Review Summary: love it\n\n Feedback Sentiment: positive\n\n Sentiment Score: 1"
    assert got["w2"] == "Tweet: mehReview Summary: ok\n\n Feedback Sentiment: neutral\n\n Sentiment Score: 0"
    assert got["w3"] == ("Tweet: Review Summary: \n\n Feedback Sentiment: negative\n\n Sentiment Score: -1"
                         "\n\nlinked image m3")


def test_notices_expire_one_minute_after_the_run(spark, sf001):
    t = q._triage(spark, sf001)
    log = run_log_entries(t.detailed, t.runs).join(t.runs.select("run_id", "run_ts"), "run_id")
    assert log.where(F.col("expires_at") != F.col("run_ts") + F.expr("INTERVAL 1 MINUTE")).count() == 0
    bodies = [r.body for r in log.select("body").limit(2000).collect()]
    assert any(b.startswith("Created ticket: <") for b in bodies)


def test_ticket_writes_are_idempotent(spark, sf001):
    t = q._triage(spark, sf001)
    from sifter.operators.tickets import ticket_payloads
    existing = spark.read.parquet(f"{sf001}/ticket_store.parquet")
    payloads = ticket_payloads(t.materialized, t.runs)
    path = scratch_path(spark, "tickets-test")
    first = write_tickets(payloads, path, existing=existing)
    n_first = first.count()
    assert n_first > 0
    assert first.join(existing.select("run_id", "item_id"), ["run_id", "item_id"], "left_semi").count() == 0
    assert first.select("run_id", "item_id").distinct().count() == n_first
    second = write_tickets(payloads, path, existing=existing)
    assert second.count() == 0
    assert spark.read.parquet(path).count() == n_first


def test_run_log_rewrite_replaces_only_its_runs(spark):
    path = scratch_path(spark, "runlog-test")
    rows = [("a", "o", "b1", None, 1), ("b", "o", "b2", None, 1), ("c", "o", "b3", None, 2)]
    write_run_log(spark.createDataFrame(rows, LOG_SCHEMA), path)
    write_run_log(spark.createDataFrame([("z", "o", "b9", None, 1)], LOG_SCHEMA), path)
    got = sorted((r.run_id, r.item_id) for r in spark.read.parquet(path).collect())
    assert got == [(1, "z"), (2, "c")]
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    log = write_run_log(spark.createDataFrame([("c", "o", "b3", None, 2)], LOG_SCHEMA), path, runs)
    assert [(r.run_id, r.item_id) for r in log.collect()] == [(2, "c")]


def test_small_runs_are_written_by_many_tasks_one_file_each(spark, tmp_path):
    sections = spark.createDataFrame([(i, "section", "text", run) for run in range(40) for i in range(3)], REPORT_SCHEMA)
    assert write_run_report(sections.repartition(5), f"{tmp_path}/report").count() == 120
    files = [f.relative_to(tmp_path / "report") for f in Path(tmp_path, "report").rglob("*.parquet")]
    assert len(files) == len({f.parent for f in files}) == 40
    assert len({re.match(r"part-(\d+)", f.name)[1] for f in files}) > 3
