"""Rules that hand-worked rows show: order of pages, odd white space, exact sums, prompts, costs and releases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sifter.functions.replies import LOOSE_NUMBER, extract_members
from sifter.functions.text import token_set
from sifter.operators.aggregates import exact_sum
from sifter.operators.releases import release_bug_rates
from sifter.operators.replies import reply_cost_report
from sifter.session import release, store
from sifter.sources.events import parse_row_limit
from sifter.sources.pages import channel_page_failures, fetch_order_seq, reported_items


def test_pages_a_microsecond_apart_stay_in_order(spark):
    at = dt.datetime(2026, 3, 1, 12, 0, 0, 5)
    rows = spark.createDataFrame([("b", at + dt.timedelta(microseconds=1), 0), ("a", at, 60000)], "id string, t timestamp, pos int")
    assert [r.id for r in rows.orderBy(fetch_order_seq(F.col("t"), F.col("pos"))).collect()] == ["a", "b"]


def test_pages_without_a_place_in_the_order_are_reported_alone(spark):
    far, near = dt.datetime(2040, 1, 1), dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame([(1, "playstore", "app", True)], "run_id long, channel string, target string, valid boolean")
    pages = spark.createDataFrame([(1, "app", far, [("a",)]), (1, "app", near, [("b",)])],
                                  "run_id long, target string, fetched_at timestamp, data array<struct<id: string>>")
    assert [r.item_id for r in reported_items(pages, runs, "playstore").collect()] == ["b"]
    assert [r.reason for r in channel_page_failures(pages, runs, "playstore", "data", "id").collect()] == ["no_order"]


def test_app_store_pages_without_status_or_country_are_reported(spark):
    runs = spark.createDataFrame([(1, "appstore", "9", True)], "run_id long, channel string, target string, valid boolean")
    pages = spark.createDataFrame([(1, "9", "in", 1, None, [("a",)]), (1, "9", None, 2, 200, [("b",)]), (1, "9", "in", 3, 200, [("c",)])],
                                  "run_id long, target string, country string, page int, status int, data array<struct<id: string>>")
    got = {r.page: r.reason for r in channel_page_failures(pages, runs, "appstore", "data", "id").collect()}
    assert got == {1: "status_null", 2: "other_country"}


def test_numbers_between_odd_spaces_are_numbers(spark):
    replies = spark.createDataFrame([('{"severity": "\u00a07\u3000"}',)], "reply string")
    assert extract_members(replies, {"reply": {"severity": ("$.severity", LOOSE_NUMBER)}}).first().severity == 7.0


def test_white_space_of_any_script_parts_tokens(spark):
    df = spark.createDataFrame([("a\u00a0b\u3000c",)], "s string")
    assert sorted(df.select(token_set(F.col("s"))).first()[0]) == ["a", "b", "c"]


def test_a_limit_beyond_any_number_keeps_all(spark):
    df = spark.createDataFrame([("99999999999999999999999",)], "p string")
    limit, ok = parse_row_limit(F.col("p"))
    assert tuple(df.select(limit, ok).first()) == (2**63 - 1, True)


def test_sums_do_not_depend_on_partitions(spark):
    values = [(x,) for x in (0.1, 0.2, 0.3, -0.7, 1e-3) * 40]
    sums = {spark.createDataFrame(values, "x double").repartition(n).agg(exact_sum(F.col("x"))).first()[0] for n in (1, 3, 8)}
    assert sums == {-3.96}


def test_stored_stages_go_on_release(spark):
    stored = store(spark.range(5), "release-test")
    path = stored.inputFiles()[0].removeprefix("file://")
    assert stored.count() == 5 and os.path.exists(path)
    release(spark)
    assert not os.path.exists(path)


def test_calls_cost_once_however_often_logged(spark):
    rows = [(1, "m", "a", "t", 1, None), (1, "m", "a", "t", 1, None), (1, "m", "a", "t", 2, "r"), (1, "m", None, "d", 1, "r"), (1, "M", "a", "t", 1, "r")]
    got = reply_cost_report(spark.createDataFrame(rows, "run_id int, model string, item_id string, task string, attempt int, reply string"))
    assert sorted(map(tuple, got.collect())) == [(1, "M", 1, 0, 0), (1, "m", 3, 1, 1)]


def test_releases_compare_number_by_number(spark):
    # Made-up reviews: item "b" was fetched by two runs, and the later one calls it a bug.
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    triaged = spark.createDataFrame([(1, "playstore", "a", "bug", "t"), (1, "playstore", "b", "question", "t"), (2, "playstore", "b", "bug", "t"),
                                     (2, "playstore", "c", "question", "t"), (2, "playstore", "d", "bug", "t"), (2, "playstore", "e", "x", None)],
                                    "run_id int, channel string, item_id string, category string, tag_id string")
    runs = spark.createDataFrame([(1, "app", t0), (2, "app", t1)], "run_id int, target string, run_ts timestamp")
    page = "run_id int, target string, fetched_at timestamp, data array<struct<id string, version string>>"
    pages = spark.createDataFrame([(1, "app", t0, [("a", "2.9.1"), ("b", "9")]), (2, "app", t1, [("b", "2.10.0"), ("c", "2.10.0"), ("d", "beta"), ("e", "1")])], page)
    none = spark.createDataFrame([], "run_id int, target string, country string, status int, page int, data array<struct<id string, version string>>")
    got = sorted(map(tuple, release_bug_rates(triaged, runs, pages, none).collect()))
    assert got == [("playstore", "app", "2.10.0", 2, 1, 0.5, "2.9.1", -0.5), ("playstore", "app", "2.9.1", 1, 1, 1.0, None, None)]
