"""Scans of landed API pages: Play Store, App Store and hashtag search.

Each landed page row holds one API response. A scan keeps the pages of valid
runs of its channel whose ``target`` matches the run, explodes the response
array in page order and drops repeated ids within a run.

``seq`` is computed arithmetically from the page's order key and the element
position, so no window over a run is needed and a very large run spreads over
as many tasks as its pages do:

* Play Store and tweets: microseconds of ``fetched_at`` since 2026, shifted
  left by 16 bits, plus the position. A page of over 65,536 elements, or with a
  time over four years away, can't be put in order: it is left out and reported
  among the failed pages, while other pages and runs go on;
* App Store: the page number shifted left by 32 bits, plus the position.

Rows that share a ``seq`` (the same page landed twice) are resolved by
``item_id`` wherever an order is needed. Repeated ids keep their lowest-seq
element through one aggregation keyed by ``(run_id, item_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.sources.events import valid_runs

_US_2026 = 1767225600000000
_PAGE_BITS = 16


def orderable(fetched_at: Column, elements: Column) -> Column:
    """Whether a page's time and number of elements fit into the order key."""
    since = F.unix_micros(fetched_at) - F.lit(_US_2026)
    return fetched_at.isNotNull() & (F.abs(since) < F.lit(1 << (63 - _PAGE_BITS))) & (F.coalesce(F.size(elements), F.lit(0)) <= F.lit(1 << _PAGE_BITS))


def fetch_order_seq(fetched_at: Column, pos: Column) -> Column:
    """The order key of an element of an `orderable` page."""
    return F.shiftleft(F.unix_micros(fetched_at) - F.lit(_US_2026), _PAGE_BITS) + pos.cast("bigint")


def page_order_seq(page: Column, pos: Column) -> Column:
    return page.cast("bigint") * F.lit(1 << 32) + pos.cast("bigint")


def _matching_pages(pages: DataFrame, runs: DataFrame, channel: str) -> DataFrame:
    """Page rows of valid runs of ``channel`` whose target equals the run's target."""
    keys = valid_runs(runs, channel).select("run_id", F.col("target").alias("_run_target"))
    return pages.join(keys, "run_id").where(F.col("target") == F.col("_run_target")).drop("_run_target")


def first_per_item(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the lowest-seq element of each (run_id, item_id)."""
    rest = [c for c in columns if c not in ("run_id", "item_id", "seq")]
    order = F.struct(F.col("seq"), *[F.col(c) for c in rest])
    return (
        rows.groupBy("run_id", "item_id")
        .agg(F.min(order).alias("_r"))
        .select("run_id", "item_id", *[F.col(f"_r.{c}").alias(c) for c in ["seq", *rest]])
        .select(*columns)
    )


def scan_playstore(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per review of valid Play Store runs, in page order."""
    rows = playstore_rows(pages, runs)
    return first_per_item(rows, rows.columns)


def playstore_rows(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """`scan_playstore` before repeated reviews go; also for streams of pages."""
    exploded = _matching_pages(pages.select("run_id", "target", "fetched_at", "data").where(orderable(F.col("fetched_at"), F.col("data"))), runs, "playstore").select(
        "run_id", "fetched_at", F.posexplode("data").alias("pos", "r")
    )
    return exploded.where(F.col("r.id").isNotNull()).select(
        "run_id",
        F.col("r.id").alias("item_id"),
        fetch_order_seq(F.col("fetched_at"), F.col("pos")).alias("seq"),
        F.col("r.url").alias("url"),
        F.col("r.title").alias("title"),
        F.col("r.text").alias("text"),
        F.col("r.userName").alias("author"),
        F.col("r.score").alias("rating"),
        F.col("r.date").alias("posted_at"),
        F.col("r.thumbsUp").cast("bigint").alias("engagement"),
    )


def scan_appstore(pages: DataFrame, runs: DataFrame, country: str = "in", page_numbers=None) -> DataFrame:
    """One row per review of valid App Store runs for ``country``, in page order.

    Only pages with status 200 contribute; ``page_numbers`` optionally restricts
    the pages read (default: all).
    """
    rows = appstore_rows(pages, runs, country, page_numbers)
    return first_per_item(rows, rows.columns)


def appstore_rows(pages: DataFrame, runs: DataFrame, country: str = "in", page_numbers=None) -> DataFrame:
    """`scan_appstore` before repeated reviews go; also for streams of pages."""
    selected = pages.select("run_id", "target", "country", "page", "status", "data").where(
        (F.col("status") == 200) & (F.col("country") == country)
    )
    if page_numbers is not None:
        selected = selected.where(F.col("page").isin(list(page_numbers)))
    exploded = _matching_pages(selected, runs, "appstore").select(
        "run_id", "page", F.posexplode("data").alias("pos", "r")
    )
    return exploded.where(F.col("r.id").isNotNull()).select(
        "run_id",
        F.col("r.id").alias("item_id"),
        page_order_seq(F.col("page"), F.col("pos")).alias("seq"),
        "page",
        F.col("r.url").alias("url"),
        F.col("r.title").alias("title"),
        F.col("r.text").alias("text"),
        F.col("r.userName").alias("author"),
        F.col("r.rating").alias("rating"),
        F.col("r.updated").alias("posted_at"),
    )


def scan_tweets(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per tweet of valid hashtag runs, in result order."""
    rows = tweet_rows(pages, runs)
    return first_per_item(rows, rows.columns)


def tweet_rows(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """`scan_tweets` before repeated tweets go; also for streams of pages."""
    exploded = _matching_pages(pages.select("run_id", "target", "fetched_at", "results").where(orderable(F.col("fetched_at"), F.col("results"))), runs, "twitter").select(
        "run_id", "fetched_at", F.posexplode("results").alias("pos", "t")
    )
    return exploded.where(F.col("t.tweet_id").isNotNull()).select(
        "run_id",
        F.col("t.tweet_id").alias("item_id"),
        fetch_order_seq(F.col("fetched_at"), F.col("pos")).alias("seq"),
        F.col("t.text").alias("text"),
        F.col("t.user.username").alias("username"),
        F.col("t.media_url").alias("media_url"),
        F.col("t.creation_date").alias("posted_at"),
        F.col("t.favorite_count").alias("favorite_count"),
        F.col("t.retweet_count").alias("retweet_count"),
        F.col("t.reply_count").alias("reply_count"),
    )


def channel_page_failures(pages: DataFrame, runs: DataFrame, channel: str, array_col: str, id_field: str) -> DataFrame:
    """Page rows of one channel's table that yield no item, with the first reason that applies."""
    keys = valid_runs(runs, channel).select("run_id", F.col("target").alias("_run_target"), F.lit(True).alias("_ok"))
    page = F.col("page") if "page" in pages.columns else F.lit(None).cast("int")
    has_item = F.exists(F.col(array_col), lambda e: e[id_field].isNotNull())
    reason = F.when(F.col("_ok").isNull(), "invalid_run").when(
        F.col("target").isNull() | (F.col("target") != F.col("_run_target")), "target_mismatch"
    )
    if channel == "appstore":
        reason = reason.when(~F.col("country").eqNullSafe("in"), "other_country").when(
            ~F.col("status").eqNullSafe(200), F.concat(F.lit("status_"), F.coalesce(F.col("status").cast("string"), F.lit("null")))
        )
    reason = reason.when(F.col(array_col).isNull(), "missing_response").when(~has_item, "empty_page")
    if channel != "appstore":
        reason = reason.when(~orderable(F.col("fetched_at"), F.col(array_col)), "no_order")
    cols = ["run_id", "target", array_col] + (["page", "country", "status"] if channel == "appstore" else ["fetched_at"])
    return (
        pages.select(*cols)
        .join(keys, "run_id", "left")
        .select(F.lit(channel).alias("channel"), "run_id", page.alias("page"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def page_fetch_failures(playstore: DataFrame, appstore: DataFrame, tweets: DataFrame, runs: DataFrame) -> DataFrame:
    """Every landed page row that yields no feedback, with the first reason that applies."""
    return (
        channel_page_failures(playstore, runs, "playstore", "data", "id")
        .unionByName(channel_page_failures(appstore, runs, "appstore", "data", "id"))
        .unionByName(channel_page_failures(tweets, runs, "twitter", "results", "tweet_id"))
    )


def reported_items(pages: DataFrame, runs: DataFrame, channel: str) -> DataFrame:
    """(run_id, channel, item_id, fetched_at) of every item on the pages that a scan reads; also for streams of pages."""
    if channel == "appstore":
        pages = pages.where((F.col("status") == 200) & (F.col("country") == "in"))
    elements, item_id = ("results", "tweet_id") if channel == "twitter" else ("data", "id")
    if channel != "appstore":
        pages = pages.where(orderable(F.col("fetched_at"), F.col(elements)))
    matching = _matching_pages(pages.select("run_id", "target", "fetched_at", elements), runs, channel)
    items = matching.select("run_id", F.lit(channel).alias("channel"), F.explode(F.col(elements)[item_id]).alias("item_id"), "fetched_at")
    return items.where(F.col("item_id").isNotNull())
