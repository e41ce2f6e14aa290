"""The plain-SQL statement of each job's result that the tests compare it with."""

from sifter.plans import expected_sql as x

EXPECTED_SQL = {
    "read_runs": x.RUNS_SQL,
    "invalid_run_quarantine": x.INVALID_RUNS_SQL,
    "feedback_union": x.FEEDBACK_SQL,
    "limit_per_run": x.KEPT_SQL,
    "latest_replies": x.LATEST_REPLIES_SQL,
    "reply_usage_by_model": x.REPLY_USAGE_SQL,
    "triage_all_channels": x.TRIAGED_ITEMS_SQL,
    "disposition_counts": x.DISPOSITION_COUNTS_SQL,
    "category_counts": x.CATEGORY_COUNTS_SQL,
    "overall_sentiment": x.OVERALL_SENTIMENT_SQL,
    "run_tags": x.RUN_TAGS_SQL,
    "dedup_trigger_events": x.DEDUP_EVENTS_SQL,
    "scan_playstore": x.SCAN_PLAYSTORE_SQL,
    "scan_appstore": x.SCAN_APPSTORE_SQL,
    "scan_tweets": x.SCAN_TWEETS_SQL,
    "normalize_reviews": x.NORMALIZE_REVIEWS_SQL,
    "normalize_tweets": x.NORMALIZE_TWEETS_SQL,
    "gate_moderation": x.GATE_MODERATION_SQL,
    "gate_ai_text": x.GATE_AI_SQL,
    "attach_tags": x.ATTACH_TAGS_SQL,
    "gate_category": x.GATE_CATEGORY_SQL,
    "duplicates_judged": x.DUPLICATES_JUDGED_SQL,
    "duplicates_exact": x.DUPLICATES_EXACT_SQL,
    "route_category": x.ROUTE_CATEGORY_SQL,
    "rejection_counts": x.REJECTION_COUNTS_SQL,
    "triage_funnel": x.TRIAGE_FUNNEL_SQL,
    "summary_lists": x.SUMMARY_LISTS_SQL,
    "run_log_entries": x.RUN_LOG_SQL,
    "top_rated_reviews": x.TOP_RATED_SQL,
    "page_fetch_failures": x.PAGE_FAILURES_SQL,
    "impact_tickets": x.IMPACT_TICKETS_SQL,
    "feedback_tickets": x.FEEDBACK_TICKETS_SQL,
    "moderation_verdicts": x.MODERATION_VERDICTS_SQL,
    "ai_probabilities": x.AI_PROBABILITIES_SQL,
    "category_replies": x.CATEGORY_REPLIES_SQL,
    "duplicate_verdicts": x.DUPLICATE_VERDICTS_SQL,
    "attach_run_defaults": x.ATTACH_RUN_DEFAULTS_SQL,
    "run_stats": x.RUN_STATS_SQL,
    "most_recent_reviews": x.MOST_RECENT_SQL,
    "top_engagement_tweets": x.TOP_ENGAGEMENT_SQL,
}
