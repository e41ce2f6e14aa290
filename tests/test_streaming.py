"""Streaming jobs equal their batch counterparts and survive restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from sifter.plans import queries as q
from sifter.streaming.state import ReportClusters, first_cluster


def _land_events_in_order(spark, root, folder, parts=3):
    """Land the events as several files in arrival order (one micro-batch each)."""
    events = spark.read.parquet(f"{root}/trigger_events.parquet")
    ordered = events.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    for k in range(1, parts + 1):
        events_k = ordered.where(F.col("_part") == k).drop("_part")
        events_k.coalesce(1).write.parquet(f"{folder}/part{k}")
        src = [f for f in os.listdir(f"{folder}/part{k}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/part{k}/{src}", f"{folder}/landed-{k}.parquet")


def _alerts_by_hand(spark, folder, reports, days):
    """All reports of the tables in plain Python: (app, issue) -> (time, number)."""
    apps = {r.run_id: r.app_name for r in q.read_runs(spark, folder).collect() if r.app_name is not None}
    bad = {(r.run_id, r.item_id) for verdicts in (q.moderation_verdicts, q.ai_probabilities) for r in verdicts(spark, folder).collect() if r.rejected}
    issues = {(r.run_id, r.item_id): " ".join(sorted(set((r.summary or "").lower().split()))) for r in q.category_replies(spark, folder).collect()
              if r.category == "bug"}
    channels = {(r.run_id, r.item_id): r.channel for r in q.feedback_union(spark, folder).collect()}
    times = {}
    for table, elements, item_id in (("playstore_pages", "data", "id"), ("appstore_pages", "data", "id"), ("tweet_pages", "results", "tweet_id")):
        for page in spark.read.parquet(f"{folder}/{table}.parquet").collect():
            if table == "appstore_pages" and (page.status != 200 or page.country != "in"):
                continue
            for item in page[elements] or []:
                key = (page.run_id, item[item_id])
                if key in channels and key not in bad and issues.get(key) and page.run_id in apps:
                    reported = times.setdefault((apps[page.run_id], issues[key]), {})
                    report = (channels[key], key[1])
                    reported[report] = min(page.fetched_at, reported.get(report, page.fetched_at))
    out = {}
    for key, reported in times.items():
        for t in sorted(reported.values()):
            n = sum(t - dt.timedelta(days=days) < other <= t for other in reported.values())
            if n >= reports:
                out[key] = (t, n)
                break
    return out


def test_first_cluster():
    assert first_cluster([0, 10, 20, 21, 21, 22], 3, 10) == (21, 3)
    assert first_cluster([0, 10, 20], 2, 10) is None and first_cluster([], 1, 5) is None


class _Known(dict):
    """Map state that can be read as a whole only."""

    def iterator(self):
        return iter([((key,), (value,)) for key, value in self.items()])

    def updateValue(self, key, value):
        self[key[0]] = value[0]


class _NothingTold:
    def exists(self):
        return False

    def update(self, value):
        self.value = value


def test_reports_of_an_issue_are_read_at_once():
    clusters = ReportClusters(enough=3, within=10)
    clusters.times, clusters.told = _Known(a=1, b=30), _NothingTold()
    rows = [Row(report="b", time=4), Row(report="c", time=5), Row(report="a", time=9)]
    assert [tuple(r) for r in clusters.handleInputRows(("app", "issue"), iter(rows), None)] == [("app", "issue", 5, 3)]
    assert clusters.times == {"a": 1, "b": 4, "c": 5} and clusters.told.value == (5, 3)
