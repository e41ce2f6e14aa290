"""End-to-end triage job: triage once, then write every output from that one table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.operators.aggregates import category_counts, overall_sentiment, rejection_counts, summarised_categories
from sifter.operators.digests import digests, run_report_sections
from sifter.operators.tickets import run_log_entries, ticket_payloads
from sifter.plans.triage import CHANNELS, TRIAGE_COLUMNS, Triage, TriageInputs
from sifter.session import shuffles_removed
from sifter.sinks.tables import (
    REPORT_SCHEMA,
    read_run_log,
    read_run_report,
    replace_notices,
    write_partitioned_by_run,
    write_table,
    write_tickets,
)
from sifter.sources.events import invalid_run_quarantine
from sifter.sources.pages import page_fetch_failures


@dataclass
class TriageOutputs:
    """The tables of a triage job under ``out``.

    Log and report are opened when asked for, since that lists a folder for each run.
    """

    out: str
    triaged: DataFrame
    tickets: DataFrame
    quarantine: DataFrame
    failed_pages: DataFrame

    @property
    def run_log(self) -> DataFrame:
        return read_run_log(self.triaged.sparkSession, f"{self.out}/run_log")

    @property
    def run_report(self) -> DataFrame:
        return read_run_report(self.triaged.sparkSession, f"{self.out}/run_report")


def report_sections(detailed: DataFrame, runs: DataFrame, replies: DataFrame) -> DataFrame:
    return run_report_sections(
        runs, overall_sentiment(detailed, runs), rejection_counts(detailed, runs),
        category_counts(detailed, runs), digests(summarised_categories(detailed, runs), replies),
    )


def run_triage_job(inputs: TriageInputs, out: str, channels=CHANNELS, scorer=None) -> TriageOutputs:
    """Triage the runs of ``channels`` and write tickets, notices, reports and rejects under ``out``.

    The triaged table is materialised once; every output is derived from it.
    Tickets are merged (a rerun adds none); logs and reports overwrite only
    the partitions of the runs written.
    """
    return write_outputs(Triage(inputs, channels=channels, scorer=scorer), out)


def write_outputs(job: Triage, out: str) -> TriageOutputs:
    """Write what `run_triage_job` writes, for a job that may have been started.

    All results are read from what was written, so shuffle files go as soon as a step is done.
    """
    with shuffles_removed(job.inputs.events.sparkSession):
        return _write_outputs(job, out)


def _write_outputs(job: Triage, out: str) -> TriageOutputs:
    inputs, channels, detailed, runs = job.inputs, job.channels, job.materialized, job.runs
    tickets = write_tickets(ticket_payloads(detailed, runs), f"{out}/tickets", existing=inputs.ticket_store)
    replace_notices(run_log_entries(detailed, runs), f"{out}/run_log", runs)
    write_partitioned_by_run(report_sections(detailed, runs, inputs.replies), f"{out}/run_report", REPORT_SCHEMA)
    quarantine = invalid_run_quarantine(inputs.events)
    quarantine = quarantine.join(job.all_runs.select("run_id"), "run_id", "left_semi") if set(channels) != set(CHANNELS) else quarantine
    quarantine = write_table(quarantine, f"{out}/quarantine")
    failed = page_fetch_failures(inputs.playstore_pages, inputs.appstore_pages, inputs.tweet_pages, job.all_runs)
    failed = write_table(failed.where(F.col("channel").isin(*channels)), f"{out}/failed_pages")
    triaged = detailed.select("run_id", "channel", *TRIAGE_COLUMNS[1:])
    return TriageOutputs(out, triaged, tickets, quarantine, failed)
