"""Ticket payloads, run defaults and per-item outcome notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.text import js_number
from sifter.operators.normalize import PROVENANCE

NOTICE_TTL_MINUTES = 1


def provenance(channel: Column, url: Column) -> Column:
    line = F.when(channel == "playstore", PROVENANCE["playstore"]).when(
        channel == "appstore", PROVENANCE["appstore"]
    ).when(channel == "twitter", PROVENANCE["twitter"])
    return F.concat(line, F.coalesce(url, F.lit("")))


def review_text(channel: Column, url: Column, text: Column) -> Column:
    """Provenance line, a blank line, then the text (NULL text as '')."""
    return F.concat(provenance(channel, url), F.lit("\n\n"), F.coalesce(text, F.lit("")))


def media_suffix(channel: Column, media_urls: Column) -> Column:
    """'\\n\\nlinked image a,b' for a tweet with media links, else ''."""
    has_media = (channel == "twitter") & (F.size(F.coalesce(media_urls, F.array())) > 0)
    return F.when(has_media, F.concat(F.lit("\n\nlinked image "), F.array_join(media_urls, ","))).otherwise("")


def ticket_key(run_id: Column, item_id: Column) -> Column:
    return F.concat(run_id.cast("string"), F.lit(":"), item_id)


def impact_tickets(triaged: DataFrame) -> DataFrame:
    """Bug and feature-request tickets: review text, impact statement and severity."""
    rows = triaged.where((F.col("disposition") == "ticket") & F.col("ticket_type").isin("bug", "feature_request"))
    body = F.concat(
        review_text(F.col("channel"), F.col("url"), F.col("text")),
        F.lit("\n\n"), F.coalesce(F.col("impact"), F.lit("")),
        F.lit("\n\n Bug severity: "), js_number(F.coalesce(F.col("severity"), F.lit(0.0))),
        media_suffix(F.col("channel"), F.col("media_urls")),
    )
    return rows.select("run_id", "item_id", "ticket_type", "title", body.alias("body"), "tag_id")


def feedback_tickets(triaged: DataFrame) -> DataFrame:
    """Feedback tickets: summary, sentiment label and score; tweets add text and media links."""
    rows = triaged.where((F.col("disposition") == "ticket") & (F.col("ticket_type") == "feedback"))
    tweet_prefix = F.when(
        F.col("channel") == "twitter", F.concat(F.lit("Tweet: "), F.coalesce(F.col("text"), F.lit("")))
    ).otherwise("")
    body = F.concat(
        tweet_prefix,
        F.lit("Review Summary: "), F.coalesce(F.col("summary"), F.lit("")),
        F.lit("\n\n Feedback Sentiment: "), F.coalesce(F.col("sentiment_type"), F.lit("")),
        F.lit("\n\n Sentiment Score: "), js_number(F.coalesce(F.col("sentiment_score"), F.lit(0.0))),
        media_suffix(F.col("channel"), F.col("media_urls")),
    )
    return rows.select(
        "run_id", "item_id", "title", body.alias("body"), "tag_id",
        F.coalesce(F.col("sentiment_type"), F.lit("")).alias("sentiment_type"),
        F.coalesce(F.col("sentiment_score"), F.lit(0.0)).alias("sentiment_score"),
    )


def attach_run_defaults(tickets: DataFrame, runs: DataFrame) -> DataFrame:
    """Every ticket gets its run's default owner (as a list) and product part."""
    defaults = runs.select(
        "run_id",
        F.when(F.col("owner_id").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array(F.col("owner_id"))).alias("owned_by"),
        F.col("part_id").alias("applies_to_part"),
    )
    return tickets.join(defaults, "run_id", "left")


def ticket_payloads(triaged: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows a ticket sink writes: key, title, body, tags and run defaults."""
    impact = impact_tickets(triaged).select("run_id", "item_id", "title", "body", "tag_id")
    feedback = feedback_tickets(triaged).select("run_id", "item_id", "title", "body", "tag_id")
    tickets = attach_run_defaults(impact.unionByName(feedback), runs)
    return tickets.select(
        ticket_key(F.col("run_id"), F.col("item_id")).alias("ticket_key"),
        "run_id", "item_id", "title", "body",
        F.lit("ticket").alias("type"),
        F.array(F.struct(F.col("tag_id").alias("id"))).alias("tags"),
        F.coalesce(F.col("owned_by"), F.array().cast("array<string>")).alias("owned_by"),
        "applies_to_part",
    )


def run_log_entries(triaged: DataFrame, runs: DataFrame, ttl_minutes: int = NOTICE_TTL_MINUTES) -> DataFrame:
    """One short-lived notice per ticket, uncategorised item or duplicate.

    ``expires_at`` is the run's command time plus the time to live, never the
    wall clock, so a rerun writes identical rows.
    """
    d = F.col("disposition")
    body = (
        F.when(d == "ticket", F.concat(
            F.lit("Created ticket: <"), ticket_key(F.col("run_id"), F.col("item_id")),
            F.lit("> and it is categorized as "), F.coalesce(F.col("category"), F.lit("")),
        ))
        .when(d == "uncategorized", F.concat(
            F.lit("Review doesn't fit into any category for "), F.coalesce(F.col("item_id"), F.lit("")),
            F.lit(". Skipping ticket creation."),
        ))
        .when(d == "duplicate", F.concat(
            F.lit("Similar issue already flagged for "), F.coalesce(F.col("item_id"), F.lit("")),
            F.lit(". Skipping ticket creation."),
        ))
    )
    meta = runs.select("run_id", "object_id", "run_ts")
    return (
        triaged.where(d.isin("ticket", "uncategorized", "duplicate"))
        .select("run_id", "item_id", body.alias("body"))
        .join(meta, "run_id", "left")
        .select(
            "run_id", "item_id", "object_id", "body",
            (F.col("run_ts") + F.make_dt_interval(mins=F.lit(ttl_minutes))).alias("expires_at"),
        )
    )
