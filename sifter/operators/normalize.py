"""Canonical feedback rows from scanned reviews and tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.sources.pages import scan_appstore, scan_playstore, scan_tweets

# Provenance lines and fallback titles per channel.
FALLBACK_TITLE = {
    "playstore": "Ticket created from Playstore review ",
    "appstore": "Ticket created from Appstore review ",
}
PROVENANCE = {
    "playstore": "Ticket created from Playstore review ",
    "appstore": "Ticket created from App review ",
    "twitter": "Ticket created from Twitter tweet review ",
}
TWEET_STATUS_URL = "https://twitter.com/htTweets/status/"

FEEDBACK_COLUMNS = ["run_id", "channel", "item_id", "seq", "url", "title", "text", "author", "media_urls"]


def normalize_store_reviews(scanned: DataFrame, channel: str) -> DataFrame:
    """Store reviews as feedback; a NULL or empty title falls back to the provenance title."""
    fallback = F.concat(F.lit(FALLBACK_TITLE[channel]), F.coalesce(F.col("url"), F.lit("")))
    title = F.when(F.col("title").isNotNull() & (F.col("title") != ""), F.col("title")).otherwise(fallback)
    return scanned.select(
        "run_id",
        F.lit(channel).alias("channel"),
        "item_id",
        "seq",
        "url",
        title.alias("title"),
        "text",
        "author",
        F.array().cast("array<string>").alias("media_urls"),
    )


def normalize_reviews(playstore_pages: DataFrame, appstore_pages: DataFrame, runs: DataFrame) -> DataFrame:
    return normalize_store_reviews(scan_playstore(playstore_pages, runs), "playstore").unionByName(
        normalize_store_reviews(scan_appstore(appstore_pages, runs), "appstore")
    )


def normalize_tweet_rows(scanned: DataFrame, runs: DataFrame) -> DataFrame:
    """Tweets as feedback: status URL, synthesised title and media links."""
    targets = runs.select("run_id", F.col("target").alias("_hashtag"))
    title = F.concat(
        F.lit("Tweet from "), F.coalesce(F.col("username"), F.lit("")),
        F.lit(" using the hashtag "), F.coalesce(F.col("_hashtag"), F.lit("")),
    )
    media = F.coalesce(F.filter(F.col("media_url"), lambda u: u.isNotNull()), F.array().cast("array<string>"))
    return scanned.join(targets, "run_id", "left").select(
        "run_id",
        F.lit("twitter").alias("channel"),
        "item_id",
        "seq",
        F.concat(F.lit(TWEET_STATUS_URL), F.col("item_id")).alias("url"),
        title.alias("title"),
        "text",
        F.col("username").alias("author"),
        media.alias("media_urls"),
    )


def normalize_tweets(tweet_pages: DataFrame, runs: DataFrame) -> DataFrame:
    return normalize_tweet_rows(scan_tweets(tweet_pages, runs), runs)


def feedback_union(playstore_pages: DataFrame, appstore_pages: DataFrame, tweet_pages: DataFrame,
                   runs: DataFrame) -> DataFrame:
    """The canonical feedback table of all channels, before any limit or gate."""
    return normalize_reviews(playstore_pages, appstore_pages, runs).unionByName(
        normalize_tweets(tweet_pages, runs)
    ).select(*FEEDBACK_COLUMNS)


def channel_feedback(channel: str, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Feedback rows of one channel from its page table."""
    if channel == "playstore":
        return normalize_store_reviews(scan_playstore(pages, runs), "playstore")
    if channel == "appstore":
        return normalize_store_reviews(scan_appstore(pages, runs), "appstore")
    if channel == "twitter":
        return normalize_tweets(pages, runs)
    raise ValueError(f"unknown channel {channel!r}")
