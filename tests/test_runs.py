"""Run events: limits, targets, validity, tags and quarantine."""

import pytest
from pyspark.sql import functions as F

from sifter.plans import queries as q
from sifter.sources.events import parse_row_limit
from tests.conftest import duck, rows_of, sql_rows
from tests.expected import EXPECTED_SQL


@pytest.mark.parametrize("raw,limit,ok", [
    (None, None, True), ("", 10, True), ("  ", 10, True), (" 5 ", 5, True), ("12abc", 12, True),
    ("abc", None, False), ("help", None, False), ("0", 0, False), ("-5", None, False), ("250", 250, True),
])
def test_row_limit_parsing(spark, raw, limit, ok):
    df = spark.createDataFrame([(raw,)], "p string")
    row_limit, limit_ok = parse_row_limit(F.col("p"))
    r = df.select(row_limit.alias("l"), limit_ok.alias("ok")).first()
    assert r.ok is ok
    if ok:
        assert r.l == limit


@pytest.mark.parametrize("name", ["read_runs", "invalid_run_quarantine"])
def test_runs_match_sql(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    assert rows_of(df) == sql_rows(duck(sf001), EXPECTED_SQL[name], df.columns)


def test_no_credentials_in_runs(spark, sf001):
    text = " ".join(str(v) for r in q.read_runs(spark, sf001).collect() for v in r)
    events = spark.read.parquet(f"{sf001}/trigger_events.parquet")
    secrets = {r.t for r in events.select(F.col("context.secrets.service_account_token").alias("t")).collect() if r.t}
    assert secrets and not any(s in text for s in secrets)


def test_tags_once_per_run_and_name(spark, sf001):
    tags = q.run_tags(spark, sf001)
    assert tags.count() == tags.select("run_id", "category").distinct().count()


def test_dedup_counts_every_delivery(spark, sf001):
    d = q.dedup_trigger_events(spark, sf001)
    events = spark.read.parquet(f"{sf001}/trigger_events.parquet")
    assert d.agg(F.sum("deliveries")).first()[0] == events.count()
    assert d.where(F.col("first_received_at") > F.col("last_received_at")).count() == 0
