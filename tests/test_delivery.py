"""Tickets handed to a tracker that refuses some. Tickets are made up."""

import os

from sifter.sinks.delivery import accepted_only, deliver_tickets
from sifter.sinks.tables import TICKET_SCHEMA


def test_failed_tickets_stop_no_other_and_come_again(spark, tmp_path):
    rows = [(f"1:{i}", 1, str(i), "t", "b", "ticket", [("tag",)], ["me"], None) for i in range(30)]
    tickets, log = spark.createDataFrame(rows, TICKET_SCHEMA), str(tmp_path / "log")
    os.mkdir(log)

    def tracker(ticket, attempt):
        open(f"{log}/{ticket['item_id']}-{attempt}", "x").close()  # fails if handed over twice
        if ticket["item_id"].endswith("7"):
            raise ConnectionError("down")
        return not (ticket["item_id"].endswith("3") and attempt == 1) and ticket["body"] == "b" and ticket["owned_by"][0] == "me"

    outcomes = str(tmp_path / "outcomes")
    first = {r.item_id: r for r in deliver_tickets(tickets, tracker, outcomes).collect()}
    assert len(first) == 30 and {i for i, r in first.items() if not r.delivered} == {"3", "13", "23", "7", "17", "27"}
    assert (first["3"].error, first["7"].error, first["1"].error) == ("refused", "ConnectionError: down", None)
    second = {r.item_id: (r.attempt, r.delivered) for r in deliver_tickets(tickets, tracker, outcomes).collect()}
    assert second == {**{i: (2, True) for i in ("3", "13", "23")}, **{i: (2, False) for i in ("7", "17", "27")}}
    assert len(deliver_tickets(tickets, tracker, outcomes).collect()) == 3
    items = spark.createDataFrame([(1, "3", "ticket"), (1, "7", "ticket"), (1, "7x", "duplicate")], "run_id long, item_id string, disposition string")
    assert {r.item_id for r in accepted_only(items, spark.read.parquet(outcomes)).collect()} == {"3", "7x"}
