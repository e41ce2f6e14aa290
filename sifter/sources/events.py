"""Run events: one row per run with its settings, tags and validity.

Every delivery of a trigger event is one row of ``trigger_events``. The same
run can be delivered more than once (redeliveries, late retries); all copies
carry the same content, so a run is reduced to one row by an aggregation on
``run_id`` (partial aggregation on the map side, no window).
Credentials (``context.secrets`` and the keyrings) are never selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.functions.text import trim_ws

# Function name of the trigger event -> channel of the run.
CHANNEL_OF_FUNCTION = {
    "process_playstore_reviews": "playstore",
    "process_appstore_reviews": "appstore",
    "process_twitter_tweets": "twitter",
}
DEFAULT_ROW_LIMIT = 10


def channel_of(function_name) -> "F.Column":
    expr = None
    for fn, ch in CHANNEL_OF_FUNCTION.items():
        expr = (F.when(function_name == fn, ch) if expr is None else expr.when(function_name == fn, ch))
    return expr


def deliveries(events: DataFrame) -> DataFrame:
    """Every delivery with its flat, non-secret fields."""
    return events.select(
        "run_id", "received_at", "event_id",
        F.col("payload.timestamp").alias("run_ts"),
        F.col("payload.parameters").alias("parameters"),
        F.col("execution_metadata.function_name").alias("function_name"),
        F.col("context.extension_id").alias("object_id"),
        F.col("input_data.global_values").alias("settings"),
        F.col("input_data.resources.tags").alias("tags"),
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """One event per run_id: the earliest delivery, with only non-secret fields."""
    copies = deliveries(events)
    fields = F.struct(*[c for c in copies.columns if c not in ("run_id", "received_at")])
    first = copies.groupBy("run_id").agg(F.min_by(fields, "received_at").alias("e"), F.min("received_at").alias("received_at"))
    return first.select("run_id", "received_at", "e.*")


def parse_row_limit(parameters) -> tuple:
    """(row_limit, limit_ok) from the raw command argument.

    NULL means no limit; blank means the default of 10; otherwise the integer
    of the leading decimal digits ('12abc' is 12). No leading digit, or a
    value below 1, is not a valid limit.
    """
    p = trim_ws(parameters)
    digits = F.regexp_extract(p, r"^([0-9]+)", 1)
    # A number too large for a bigint is a limit that no run reaches.
    value = F.when(digits != "", F.coalesce(digits.try_cast("bigint"), F.lit(2**63 - 1)))
    row_limit = F.when(p.isNull(), F.lit(None).cast("bigint")).when(p == "", F.lit(DEFAULT_ROW_LIMIT).cast("bigint")).otherwise(value)
    ok = p.isNull() | (p == "") | (value.isNotNull() & (value >= 1))
    return row_limit, ok


RUN_COLUMNS = (
    "run_id", "channel", "target", "app_name", "model", "row_limit", "owner_id", "part_id",
    "object_id", "run_ts", "valid", "error",
)


def _run_fields(first: DataFrame) -> DataFrame:
    """Channel, target, settings, row limit and validity of first deliveries."""
    channel = channel_of(F.col("function_name"))
    settings = F.col("settings")
    raw_target = (
        F.when(channel == "playstore", F.try_element_at(settings, F.lit("app_id")))
        .when(channel == "appstore", F.try_element_at(settings, F.lit("appstore_id")))
        .when(channel == "twitter", F.try_element_at(settings, F.lit("hashtag")))
    )
    trimmed = trim_ws(raw_target)
    target = F.when(channel == "twitter", F.regexp_replace(trimmed, "^#", "")).otherwise(trimmed)
    row_limit, limit_ok = parse_row_limit(F.col("parameters"))
    error = F.when(~limit_ok, "invalid_limit").when(target.isNull() | (target == ""), "missing_target")
    return first.select(
        "run_id",
        "function_name",
        "parameters",
        channel.alias("channel"),
        target.alias("target"),
        F.try_element_at(settings, F.lit("app_name")).alias("app_name"),
        F.try_element_at(settings, F.lit("llm_model_to_use")).alias("model"),
        F.when(error.isNull(), row_limit).alias("row_limit"),
        F.try_element_at(settings, F.lit("default_owner_id")).alias("owner_id"),
        F.try_element_at(settings, F.lit("default_part_id")).alias("part_id"),
        "object_id",
        "run_ts",
        error.isNull().alias("valid"),
        error.alias("error"),
    )


def runs_from_first(first: DataFrame) -> DataFrame:
    """``read_runs`` over already collapsed first deliveries."""
    return _run_fields(first).where(F.col("channel").isNotNull()).select(*RUN_COLUMNS)


def read_runs(events: DataFrame) -> DataFrame:
    """One row per run of a known channel, with target, settings and validity.

    ``row_limit`` is NULL for "no limit" and for invalid runs; ``error`` is
    ``invalid_limit`` or ``missing_target``; ``valid`` is true exactly when
    ``error`` is NULL. No cap is applied to the limit.
    """
    return runs_from_first(first_deliveries(events))


def valid_runs(runs: DataFrame, channel: str | None = None) -> DataFrame:
    out = runs.where(F.col("valid"))
    return out.where(F.col("channel") == channel) if channel else out


def run_tags(events: DataFrame) -> DataFrame:
    """One row per (run, tag name): the run's category names and their tag ids."""
    return tags_from_first(first_deliveries(events))


def tags_from_first(first: DataFrame) -> DataFrame:
    """``run_tags`` over already collapsed first deliveries."""
    first = first.where(channel_of(F.col("function_name")).isNotNull())
    return first.select("run_id", F.explode("tags").alias("category", "tag")).select(
        "run_id", "category", F.col("tag.id").alias("tag_id")
    )


def dedup_trigger_events(events: DataFrame) -> DataFrame:
    """Collapse redeliveries: first and last arrival and the delivery count per run."""
    return events.groupBy("run_id").agg(
        F.min_by("event_id", "received_at").alias("event_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def invalid_run_quarantine(events: DataFrame) -> DataFrame:
    """Runs that cannot be processed, with the reason, instead of dropping them silently.

    Unknown function names (NULL included) give ``unknown_function``; runs of a
    known channel give their ``error``. Valid runs never appear.
    """
    fields = _run_fields(first_deliveries(events))
    return fields.where(F.col("channel").isNull() | ~F.col("valid")).select(
        "run_id",
        "function_name",
        "parameters",
        F.when(F.col("channel").isNull(), F.lit("unknown_function")).otherwise(F.col("error")).alias("reason"),
    )
