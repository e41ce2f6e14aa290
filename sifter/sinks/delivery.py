"""Tickets handed to a tracker through a function that you supply, with every outcome on record."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.sinks.tables import TICKET_COLUMNS, read_or_empty

OUTCOME_SCHEMA = "run_id BIGINT, item_id STRING, attempt INT, delivered BOOLEAN, error STRING"
REFUSED = "refused"

#: (a ticket's fields by name, which attempt it is) -> whether the tracker accepted it.
DeliverFn = Callable[[dict, int], bool]


def deliver_tickets(tickets: DataFrame, deliver: DeliverFn, outcomes: str) -> DataFrame:
    """Hand every ticket that wasn't accepted before to ``deliver``; return this start's outcomes.

    ``outcomes`` names the table that keeps the outcome of each attempt from start
    to start. A ticket that is refused, or for which ``deliver`` raises an error,
    stops no other and is handed over again by the next start. A task that is lost between a
    delivery and its record repeats it, so trackers should know a ticket by its
    ``ticket_key``.
    """
    spark = tickets.sparkSession
    earlier = read_or_empty(spark, outcomes, OUTCOME_SCHEMA).groupBy("run_id", "item_id").agg(
        F.max("attempt").alias("_attempts"), F.bool_or("delivered").alias("_delivered"))
    due = tickets.select(*TICKET_COLUMNS).join(earlier, ["run_id", "item_id"], "left").where(~F.coalesce("_delivered", F.lit(False))).select(
        *TICKET_COLUMNS, (F.coalesce("_attempts", F.lit(0)) + 1).alias("attempt"))

    def hand_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ticket in batch.to_dict("records"):
                attempt = ticket.pop("attempt")
                try:
                    accepted = bool(deliver(dict(ticket), attempt))
                    error = None if accepted else REFUSED
                except Exception as exc:  # concerns this ticket alone
                    accepted, error = False, f"{type(exc).__name__}: {exc}"
                rows.append((ticket["run_id"], ticket["item_id"], attempt, accepted, error))
            yield pd.DataFrame(rows, columns=["run_id", "item_id", "attempt", "delivered", "error"])

    start = f"{outcomes}/start={uuid.uuid4().hex}"
    due.mapInPandas(hand_over, OUTCOME_SCHEMA).write.parquet(start)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(start)


def accepted_only(triaged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``triaged`` without ticketed items whose ticket wasn't accepted, so that no notice speaks of them."""
    accepted = outcomes.where("delivered").select("run_id", "item_id", F.lit(True).alias("_accepted"))
    known = triaged.join(accepted, ["run_id", "item_id"], "left")
    return known.where((F.col("disposition") != "ticket") | F.col("_accepted")).drop("_accepted")
