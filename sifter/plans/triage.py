"""The triage pipeline over landed events, pages and replayed model replies.

Stage order, for every channel alike::

    runs -> pages -> feedback -> per-run limit -> replies joined once
         -> gate 1 (moderation) -> gate 2 (machine-written) -> tag lookup
         -> gate 3 (category) -> duplicate rule -> routing -> disposition

The replies of each item are pivoted into one row by a single aggregation
keyed on ``(run_id, item_id)``, the key the feedback rows are already
distributed on after the scan, so the join of items and replies is the only
shuffle on the item path besides the limit. Run-level tables (runs, tags) are
one row per run and are joined by key; adaptive execution broadcasts them when
their measured size is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators.gates import (
    apply_first_gates,
    attach_tags,
    disposition,
    mark_exact_duplicates,
    mark_judged_duplicates,
    mark_similar_duplicates,
    parse_replies,
    route,
)
from sifter.operators.limits import limit_per_run
from sifter.operators.normalize import FEEDBACK_COLUMNS, channel_feedback, feedback_union
from sifter.operators.replies import AI_THRESHOLD
from sifter.session import store
from sifter.sources.events import CHANNEL_OF_FUNCTION, first_deliveries, runs_from_first, tags_from_first, valid_runs
from sifter.sources.replies import item_replies_wide
from sifter.sources.tables import read_table

CHANNELS = ("playstore", "appstore", "twitter")
FUNCTION_OF_CHANNEL = {ch: fn for fn, ch in CHANNEL_OF_FUNCTION.items()}
PAGE_TABLE = {"playstore": "playstore_pages", "appstore": "appstore_pages", "twitter": "tweet_pages"}
TRIAGE_COLUMNS = ["run_id", "item_id", "seq", "disposition", "category", "tag_id", "ticket_type"]


@dataclass
class TriageInputs:
    """The landed tables one triage job reads."""

    events: DataFrame
    playstore_pages: DataFrame
    appstore_pages: DataFrame
    tweet_pages: DataFrame
    replies: DataFrame
    ticket_store: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "TriageInputs":
        return cls(
            events=read_table(spark, root, "trigger_events"),
            playstore_pages=read_table(spark, root, "playstore_pages"),
            appstore_pages=read_table(spark, root, "appstore_pages"),
            tweet_pages=read_table(spark, root, "tweet_pages"),
            replies=read_table(spark, root, "model_replies"),
            ticket_store=read_table(spark, root, "ticket_store"),
        )

    def pages(self, channel: str) -> DataFrame:
        return getattr(self, PAGE_TABLE[channel])


class ReplayScorer:
    """Scores items from the log of recorded model replies (latest answered attempt)."""

    duplicate_rule = "judged"

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def score(self, kept: DataFrame) -> DataFrame:
        # Only the job's own runs, so that a small job aggregates a small part of the log.
        wide = item_replies_wide(self.replies.join(kept.select("run_id").distinct(), "run_id", "left_semi"))
        return parse_replies(kept.join(wide, ["run_id", "item_id"], "left"))


class Triage:
    """Lazily built stages of one triage job over ``inputs``.

    ``channels`` restricts the job to some channels; runs of other channels
    (and events of unknown functions) are ignored. ``scorer`` supplies the
    scoring columns (replayed replies by default, or trained native models);
    ``deliveries`` holds one delivery per run where that is known already; the
    scorer's ``duplicate_rule`` is ``judged`` (model verdict) or ``similar``.
    """

    def __init__(self, inputs: TriageInputs, channels=CHANNELS, ai_threshold: float = AI_THRESHOLD,
                 runs: DataFrame | None = None, scorer=None, deliveries: DataFrame | None = None):
        self.inputs = inputs
        self.channels = tuple(channels)
        self.ai_threshold = ai_threshold
        self._runs = runs
        self._deliveries = deliveries
        self.scorer = scorer if scorer is not None else ReplayScorer(inputs.replies)

    def with_replies(self, replies: DataFrame) -> Triage:
        """A job that scores the items of this one by ``replies``, without reading the pages again."""
        job = Triage(replace(self.inputs, replies=replies), self.channels, self.ai_threshold, self._runs, deliveries=self._deliveries)
        job.first_deliveries, job.kept = self.first_deliveries, self.kept
        return job

    @cached_property
    def first_deliveries(self) -> DataFrame:
        """One event per run (the first delivery), materialised: every later stage
        reads runs and tags from it instead of re-aggregating the event log."""
        first = (first_deliveries(self.inputs.events) if self._deliveries is None else self._deliveries).where(
            F.col("function_name").isin(*[FUNCTION_OF_CHANNEL[c] for c in self.channels])
        )
        return store(first)

    @cached_property
    def all_runs(self) -> DataFrame:
        runs = self._runs if self._runs is not None else runs_from_first(self.first_deliveries)
        return runs.where(F.col("channel").isin(*self.channels))

    @cached_property
    def runs(self) -> DataFrame:
        return valid_runs(self.all_runs)

    @cached_property
    def tags(self) -> DataFrame:
        return tags_from_first(self.first_deliveries).join(self.runs.select("run_id"), "run_id", "left_semi")

    @cached_property
    def feedback(self) -> DataFrame:
        """All items of the runs, stored, since the limit looks at their keys before it takes the items."""
        return store(self._feedback(), "feedback")

    def _feedback(self) -> DataFrame:
        if set(self.channels) == set(CHANNELS):
            i = self.inputs
            return feedback_union(i.playstore_pages, i.appstore_pages, i.tweet_pages, self.runs)
        parts = [channel_feedback(c, self.inputs.pages(c), self.runs).select(*FEEDBACK_COLUMNS) for c in self.channels]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def kept(self) -> DataFrame:
        """Items kept by the per-run limit, materialised as the job's feedback table."""
        return store(limit_per_run(self.feedback, self.runs))

    @cached_property
    def scored(self) -> DataFrame:
        """Kept items with scoring columns, gates 1-3 and the tag lookup, materialised.

        The duplicate rule aggregates over this table and joins the result back
        to it; materialising it means the reply log is joined and parsed once
        rather than once per branch.
        """
        return store(attach_tags(apply_first_gates(self.scorer.score(self.kept), self.ai_threshold), self.tags))

    @cached_property
    def detailed(self) -> DataFrame:
        """Every kept item with its disposition and all enrichment columns."""
        rule = getattr(self.scorer, "duplicate_rule", "judged")
        d = {"similar": mark_similar_duplicates, "exact": mark_exact_duplicates}.get(rule, mark_judged_duplicates)(
            self.scored
        )
        d = d.withColumn("disposition", disposition())
        d = d.withColumn("route", F.when(F.col("categorised") & ~F.col("is_duplicate"), route()))
        d = d.withColumn("category", F.when(F.col("reached_category"), F.col("raw_category")))
        d = d.withColumn("ticket_type", F.when(F.col("disposition") == "ticket", F.col("raw_category")))
        is_bug = F.col("ticket_type") == "bug"
        d = d.withColumn("impact", F.when(is_bug, F.col("bug_impact")).otherwise(F.col("feature_impact")))
        d = d.withColumn("severity", F.when(is_bug, F.col("bug_severity")).otherwise(F.col("feature_severity")))
        return d

    @cached_property
    def materialized(self) -> DataFrame:
        """``detailed`` computed once, for jobs that fan out into several outputs."""
        return store(self.detailed)
