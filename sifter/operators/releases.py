"""Bug reports by app release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _versions(pages: DataFrame, channel: str, order: str) -> DataFrame:
    """The version that the first element of each item on a run's pages names."""
    if channel == "appstore":
        pages = pages.where((F.col("status") == 200) & (F.col("country") == "in"))
    elements = pages.select("run_id", "target", order, F.posexplode("data").alias("pos", "r")).where(F.col("r.id").isNotNull())
    return elements.groupBy("run_id", "target", F.col("r.id").alias("item_id")).agg(
        F.min_by(F.struct(F.col("r.version")), F.struct(order, "pos"))["version"].alias("version"))


def release_bug_rates(triaged: DataFrame, runs: DataFrame, playstore: DataFrame, appstore: DataFrame) -> DataFrame:
    """Per store app and release, the share of bug reports and its change from the release before.

    Items with a tag count, duplicates included; one that several runs of an app
    fetched counts once, as the latest run has it. Releases are numbers joined by
    dots, and compare number by number.
    """
    versions = _versions(playstore, "playstore", "fetched_at").withColumn("channel", F.lit("playstore")).union(
        _versions(appstore, "appstore", "page").withColumn("channel", F.lit("appstore")))
    items = (
        triaged.where(F.col("tag_id").isNotNull()).select("run_id", "channel", "item_id", "category")
        .join(runs.select("run_id", "target", "run_ts"), "run_id")
        .join(versions, ["run_id", "channel", "target", "item_id"])
    )
    latest = F.struct(F.col("run_ts").isNotNull(), "run_ts", "run_id")
    once = items.groupBy("channel", "target", "item_id").agg(F.max_by(F.struct("category", "version"), latest).alias("i"))
    rates = once.where(F.col("i.version").rlike(r"\A[0-9]+(\.[0-9]+)*\z")).groupBy(
        "channel", "target", F.col("i.version").alias("version")).agg(
        F.count("*").alias("n_items"), F.count_if(F.col("i.category") == "bug").alias("n_bugs"),
    ).withColumn("bug_rate", F.col("n_bugs") / F.col("n_items"))
    # A number sorts by how many digits it has without leading zeros, then by these.
    numbers = F.transform(F.split("version", r"\."), lambda n: F.struct(
        F.length(F.ltrim(n, F.lit("0"))).alias("digits"), F.ltrim(n, F.lit("0")).alias("number")))
    order = Window.partitionBy("channel", "target").orderBy(numbers, "version")
    return rates.select(
        "channel", "target", "version", "n_items", "n_bugs", "bug_rate", F.lag("version").over(order).alias("previous_version"),
        (F.col("bug_rate") - F.lag("bug_rate").over(order)).alias("rate_change"))
