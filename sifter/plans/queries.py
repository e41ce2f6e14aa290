"""Named jobs over one folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables (``<root>/<table>.parquet``) and returns a DataFrame. Jobs that write
tables put them in a fresh folder under the session's shared checkpoint
root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators import aggregates as agg
from sifter.operators import dedup
from sifter.operators import digests as dig
from sifter.operators import releases as rel
from sifter.operators.open_tickets import repeats_of_open_tickets
from sifter.operators import replies as rep
from sifter.operators.agreement import scorer_agreement as _agreement
from sifter.operators.limits import most_recent_reviews as _most_recent
from sifter.operators.limits import top_engagement_tweets as _top_tweets
from sifter.operators.limits import top_rated_reviews as _top_rated
from sifter.operators.normalize import feedback_union as _feedback_union
from sifter.operators.normalize import normalize_reviews as _normalize_reviews
from sifter.operators.normalize import normalize_tweets as _normalize_tweets
from sifter.operators.tickets import attach_run_defaults as _attach_defaults
from sifter.operators.tickets import feedback_tickets as _feedback_tickets
from sifter.operators.tickets import impact_tickets as _impact_tickets
from sifter.operators.tickets import run_log_entries as _run_log_entries
from sifter.operators.tickets import ticket_payloads
from sifter.operators.phrases import knowledge_gap_phrases as _knowledge_gap_phrases
from sifter.operators.severity import SeverityModel, held_out
from sifter.plans.jobs import report_sections, run_triage_job
from sifter.plans.triage import PAGE_TABLE, Triage, TriageInputs
from sifter.session import scratch_path, store
from sifter.sinks.tables import write_run_log as _write_run_log
from sifter.sinks.tables import write_run_report as _write_run_report
from sifter.sinks.tables import write_table, write_tickets
from sifter.sources import events as ev
from sifter.sources import pages as pg
from sifter.sources.replies import latest_replies as _latest_replies
from sifter.sources.tables import read_table


def _events(spark, root):
    return read_table(spark, root, "trigger_events")


def _runs(spark, root):
    return ev.read_runs(_events(spark, root))


def _triage(spark, root, channels=("playstore", "appstore", "twitter")) -> Triage:
    return Triage(TriageInputs.from_folder(spark, root), channels=channels)


# --- runs and events -------------------------------------------------------

def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return _runs(spark, root)


def run_tags(spark: SparkSession, root: str) -> DataFrame:
    return ev.run_tags(_events(spark, root))


def dedup_trigger_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.dedup_trigger_events(_events(spark, root))


def invalid_run_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return write_table(ev.invalid_run_quarantine(_events(spark, root)), scratch_path(spark, "quarantine"))


# --- scans and feedback ----------------------------------------------------

def scan_playstore(spark: SparkSession, root: str) -> DataFrame:
    return pg.scan_playstore(read_table(spark, root, "playstore_pages"), _runs(spark, root))


def scan_appstore(spark: SparkSession, root: str) -> DataFrame:
    return pg.scan_appstore(read_table(spark, root, "appstore_pages"), _runs(spark, root))


def scan_tweets(spark: SparkSession, root: str) -> DataFrame:
    return pg.scan_tweets(read_table(spark, root, "tweet_pages"), _runs(spark, root))


def page_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    failed = pg.page_fetch_failures(
        read_table(spark, root, "playstore_pages"), read_table(spark, root, "appstore_pages"),
        read_table(spark, root, "tweet_pages"), _runs(spark, root),
    )
    return write_table(failed, scratch_path(spark, "failed_pages"))


def normalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _normalize_reviews(read_table(spark, root, "playstore_pages"), read_table(spark, root, "appstore_pages"),
                              _runs(spark, root))


def normalize_tweets(spark: SparkSession, root: str) -> DataFrame:
    return _normalize_tweets(read_table(spark, root, "tweet_pages"), _runs(spark, root))


def _feedback(spark, root):
    return _feedback_union(read_table(spark, root, "playstore_pages"), read_table(spark, root, "appstore_pages"),
                           read_table(spark, root, "tweet_pages"), _runs(spark, root))


def feedback_union(spark: SparkSession, root: str) -> DataFrame:
    return write_table(_feedback(spark, root), scratch_path(spark, "feedback"))


def limit_per_run(spark: SparkSession, root: str) -> DataFrame:
    return _triage(spark, root).kept


def top_rated_reviews(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return _top_rated(scan_playstore(spark, root), n)


def most_recent_reviews(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return _most_recent(scan_appstore(spark, root), n)


def top_engagement_tweets(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return _top_tweets(scan_tweets(spark, root), n)


# --- replies ---------------------------------------------------------------

def _replies(spark, root):
    return read_table(spark, root, "model_replies")


def latest_replies(spark: SparkSession, root: str) -> DataFrame:
    return _latest_replies(_replies(spark, root))


def moderation_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return rep.moderation_verdicts(_feedback(spark, root), _replies(spark, root))


def ai_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return rep.ai_probabilities(_feedback(spark, root), _replies(spark, root))


def category_replies(spark: SparkSession, root: str) -> DataFrame:
    return rep.category_replies(_feedback(spark, root), _replies(spark, root))


def duplicate_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return rep.duplicate_verdicts(_feedback(spark, root), _replies(spark, root))


def impact_replies(spark: SparkSession, root: str) -> DataFrame:
    return rep.impact_replies(_replies(spark, root))


def sentiment_replies(spark: SparkSession, root: str) -> DataFrame:
    return rep.sentiment_replies(_replies(spark, root))


def reply_error_report(spark: SparkSession, root: str) -> DataFrame:
    return rep.reply_error_report(_replies(spark, root))


def reply_cost_report(spark: SparkSession, root: str) -> DataFrame:
    return rep.reply_cost_report(_replies(spark, root))


def reply_usage_by_model(spark: SparkSession, root: str) -> DataFrame:
    return rep.reply_usage_by_model(_replies(spark, root))


# --- gates and duplicates --------------------------------------------------

def gate_moderation(spark: SparkSession, root: str) -> DataFrame:
    return _triage(spark, root).scored.select("run_id", "item_id", "rejection")


def gate_ai_text(spark: SparkSession, root: str) -> DataFrame:
    s = _triage(spark, root).scored
    return s.where(F.col("rejection").isNull()).select(
        "run_id", "item_id", "ai_prob", F.col("ai_rejected").alias("rejected")
    )


def attach_tags(spark: SparkSession, root: str) -> DataFrame:
    s = _triage(spark, root).scored
    return s.where(F.col("reached_category")).select(
        "run_id", "item_id", F.col("raw_category").alias("category"), "summary", "tag_id"
    )


def gate_category(spark: SparkSession, root: str) -> DataFrame:
    s = _triage(spark, root).scored
    return s.where(F.col("reached_category")).select("run_id", "item_id", (~F.col("categorised")).alias("uncategorized"))


def _categorised(spark, root):
    return dedup.categorised_items(_triage(spark, root).scored)


def known_summaries(spark: SparkSession, root: str, lookback: int = 100) -> DataFrame:
    return dedup.known_summaries(_categorised(spark, root), lookback)


def duplicates_exact(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicates_exact(_categorised(spark, root))


def duplicates_similar(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    return dedup.duplicates_similar(_categorised(spark, root), threshold)


def duplicates_minhash(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicates_minhash(_categorised(spark, root))


def duplicate_group_roots(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_group_roots(duplicates_similar(spark, root))


def duplicates_judged(spark: SparkSession, root: str) -> DataFrame:
    d = _triage(spark, root).detailed
    return d.where(F.col("categorised")).select("run_id", "item_id", "is_duplicate")


def route_category(spark: SparkSession, root: str) -> DataFrame:
    d = _triage(spark, root).detailed
    return d.where(F.col("categorised") & ~F.col("is_duplicate")).select(
        "run_id", "item_id", F.col("raw_category").alias("category"), "route"
    )


# --- tickets and notices ---------------------------------------------------

def attach_run_defaults(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    tickets = t.detailed.where(F.col("disposition") == "ticket").select("run_id", "item_id")
    return _attach_defaults(tickets, t.runs).select("run_id", "item_id", "owned_by", "applies_to_part")


def impact_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _impact_tickets(_triage(spark, root).detailed)


def feedback_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _feedback_tickets(_triage(spark, root).detailed)


def run_log_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return _run_log_entries(t.detailed, t.runs)


def write_tickets_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Tickets appended by one run of the job to a ticket table that starts empty
    beside the tracker's existing tickets."""
    t = _triage(spark, root)
    return write_tickets(ticket_payloads(t.detailed, t.runs), scratch_path(spark, "tickets"),
                         existing=read_table(spark, root, "ticket_store"))


def ticket_dedup_across_runs(spark: SparkSession, root: str) -> DataFrame:
    """The tickets that one run of the job appends, flagged where an open ticket says the same."""
    t = _triage(spark, root)
    items = t.materialized
    written = write_tickets(ticket_payloads(items, t.runs), scratch_path(spark, "tickets"), existing=read_table(spark, root, "ticket_store"))
    tickets = (
        written.select("run_id", "item_id")
        .join(items.select("run_id", "item_id", F.col("ticket_type").alias("category"), "summary"), ["run_id", "item_id"])
        .join(t.runs.select("run_id", "app_name", "run_ts"), "run_id")
    )
    return repeats_of_open_tickets(tickets, read_table(spark, root, "earlier_tickets"))


def write_run_log(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    # Stored, as the write also looks for runs without notices.
    entries = store(_run_log_entries(t.detailed, t.runs), "notices")
    return _write_run_log(entries, scratch_path(spark, "run_log"), t.runs).select(
        "run_id", "item_id", "object_id", "body", "expires_at"
    )


def write_run_report(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    sections = report_sections(t.detailed, t.runs, t.inputs.replies)
    return _write_run_report(sections, scratch_path(spark, "run_report")).select("run_id", "position", "section", "body")


# --- per-run aggregates and reports ----------------------------------------

def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return agg.rejection_counts(t.detailed, t.runs)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return agg.category_counts(t.detailed, t.runs)


def summary_lists(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return agg.summary_lists(t.detailed, t.runs)


def overall_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return agg.overall_sentiment(t.detailed, t.runs)


def run_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return agg.run_stats(t.detailed, t.runs)


def disposition_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return agg.disposition_counts(t.detailed, t.runs)


def triage_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return agg.triage_funnel(t.feedback, t.detailed, t.runs)


def target_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    detailed = t.materialized
    stats = agg.run_stats(detailed, t.runs)
    return agg.target_daily_summary(stats, agg.feedback_score_sums(detailed), t.runs)


def _digest(spark, root, category):
    t = _triage(spark, root)
    return dig.digest_for(agg.summarised_categories(t.detailed, t.runs), t.inputs.replies, category)


def digest_top_feature(spark: SparkSession, root: str) -> DataFrame:
    return _digest(spark, root, "feature_request")


def digest_top_bug(spark: SparkSession, root: str) -> DataFrame:
    return _digest(spark, root, "bug")


def digest_top_feedback(spark: SparkSession, root: str) -> DataFrame:
    return _digest(spark, root, "feedback")


def digest_knowledge_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _digest(spark, root, "question")


def top_groups_native(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return dig.top_groups_native(t.detailed, t.runs, rep.sentiment_replies(t.inputs.replies))


def knowledge_gap_terms(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = _triage(spark, root)
    return dig.knowledge_gap_terms(t.detailed, t.runs, k)


def knowledge_gap_phrases(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return _knowledge_gap_phrases(t.detailed, t.runs)


def run_report_sections(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root)
    return report_sections(t.detailed, t.runs, t.inputs.replies)


# --- whole triage jobs -----------------------------------------------------

def _triage_job(spark, root, channels):
    inputs = TriageInputs.from_folder(spark, root)
    return run_triage_job(inputs, scratch_path(spark, "triage"), channels=channels)


def triage_playstore_run(spark: SparkSession, root: str) -> DataFrame:
    return _triage_job(spark, root, ("playstore",)).triaged.drop("channel")


def triage_appstore_run(spark: SparkSession, root: str) -> DataFrame:
    return _triage_job(spark, root, ("appstore",)).triaged.drop("channel")


def triage_tweet_run(spark: SparkSession, root: str) -> DataFrame:
    return _triage_job(spark, root, ("twitter",)).triaged.drop("channel")


def triage_all_channels(spark: SparkSession, root: str) -> DataFrame:
    return _triage_job(spark, root, ("playstore", "appstore", "twitter")).triaged


# --- trained and rule-based scorers ----------------------------------------

def _labelled(spark, root):
    return read_table(spark, root, "labelled_reviews")


def _label_feedback(spark, root, label_fn, name):
    """Label every feedback item with a trained model and write the labels (a step of each scorer job)."""
    return write_table(label_fn(_feedback(spark, root).select("run_id", "item_id", "text")).drop("text"),
                       scratch_path(spark, name))


def _reported_problems(spark, root):
    """Feedback that the hosted model calls a bug or a feature request, with its category."""
    feedback = _feedback(spark, root)
    categories = rep.category_replies(feedback, _replies(spark, root)).where(F.col("category").isin("bug", "feature_request"))
    return feedback.select("run_id", "item_id", "text").join(categories.select("run_id", "item_id", "category"), ["run_id", "item_id"])


def severity_from_replies(spark: SparkSession, root: str) -> DataFrame:
    """Severity of each bug and feature request, learnt from the recorded answers.

    recorded is the hosted model's own severity, if it gave one. Answers with
    held_out weren't learnt from, so they show the error.
    """
    answered = rep.given_severities(_replies(spark, root)).withColumnRenamed("severity", "recorded")
    items = store(_reported_problems(spark, root).join(answered, ["run_id", "item_id", "category"], "left"), "problems")
    model = SeverityModel.fit(items.where(~held_out()).select("text", "category", F.col("recorded").alias("severity")))
    return model.severity(items).select("run_id", "item_id", "category", "severity", "recorded", held_out().alias("held_out"))


def release_bug_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _triage(spark, root, ("playstore", "appstore"))
    return rel.release_bug_rates(t.detailed, t.runs, t.inputs.playstore_pages, t.inputs.appstore_pages)


# --- streaming -------------------------------------------------------------

def _landed_glob(root: str, name: str) -> str:
    """A file-stream path for a landed table: a glob, so a single file or a folder of parts both work."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _landed_pages(root: str) -> dict[str, str]:
    return {channel: _landed_glob(root, table) for channel, table in PAGE_TABLE.items()}
