"""Declared schemas of the landed input tables.

Reading with a declared schema skips schema inference, fixes the nested field
types the jobs rely on, and lets Parquet prune nested columns that a job never
touches (credentials in particular are never read by the run scan).
"""

TRIGGER_EVENTS = (
    "run_id BIGINT, event_id STRING, received_at TIMESTAMP, "
    "payload STRUCT<id: STRING, type: STRING, timestamp: TIMESTAMP, parameters: STRING, source_id: STRING>, "
    "context STRUCT<dev_oid: STRING, automation_id: STRING, source_id: STRING, extension_id: STRING, "
    "extension_version_id: STRING, service_account_id: STRING, "
    "secrets: STRUCT<service_account_token: STRING>>, "
    "execution_metadata STRUCT<request_id: STRING, function_name: STRING, event_type: STRING, api_endpoint: STRING>, "
    "input_data STRUCT<global_values: MAP<STRING, STRING>, event_sources: MAP<STRING, STRING>, "
    "keyrings: MAP<STRING, STRING>, resources: STRUCT<keyrings: MAP<STRING, STRING>, "
    "tags: MAP<STRING, STRUCT<id: STRING>>>>"
)

PLAYSTORE_PAGES = (
    "run_id BIGINT, target STRING, fetched_at TIMESTAMP, next_token STRING, "
    "data ARRAY<STRUCT<id: STRING, userName: STRING, date: TIMESTAMP, score: INT, url: STRING, title: STRING, "
    "text: STRING, thumbsUp: INT, version: STRING, replyText: STRING>>"
)

APPSTORE_PAGES = (
    "run_id BIGINT, target STRING, country STRING, page INT, fetched_at TIMESTAMP, status INT, message STRING, "
    "data ARRAY<STRUCT<id: STRING, url: STRING, title: STRING, text: STRING, userName: STRING, rating: INT, "
    "version: STRING, updated: TIMESTAMP>>"
)

TWEET_PAGES = (
    "run_id BIGINT, target STRING, fetched_at TIMESTAMP, "
    "results ARRAY<STRUCT<tweet_id: STRING, creation_date: TIMESTAMP, text: STRING, "
    "user: STRUCT<username: STRING, name: STRING, follower_count: BIGINT>, media_url: ARRAY<STRING>, "
    "favorite_count: BIGINT, retweet_count: BIGINT, reply_count: BIGINT, language: STRING>>"
)

MODEL_REPLIES = (
    "run_id BIGINT, item_id STRING, task STRING, model STRING, attempt INT, reply STRING, error STRING, "
    "replied_at TIMESTAMP"
)

LABELLED_REVIEWS = (
    "sample_id BIGINT, channel STRING, text STRING, is_spam INT, is_nsfw INT, is_ai INT, category STRING, "
    "sentiment INT, labeler STRING, labelled_at TIMESTAMP"
)

TICKET_STORE = (
    "ticket_id BIGINT, run_id BIGINT, item_id STRING, type STRING, title STRING, body STRING, "
    "created_at TIMESTAMP"
)

EARLIER_TICKETS = (
    "ticket_id BIGINT, run_id BIGINT, app_name STRING, category STRING, summary STRING, opened_at TIMESTAMP, closed_at TIMESTAMP"
)

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Canonical feedback rows: one per (run_id, item_id), whatever the channel.
FEEDBACK = (
    "run_id BIGINT, channel STRING, item_id STRING, seq BIGINT, url STRING, title STRING, text STRING, "
    "author STRING, media_urls ARRAY<STRING>"
)

TABLE_SCHEMAS = {
    "trigger_events": TRIGGER_EVENTS,
    "playstore_pages": PLAYSTORE_PAGES,
    "appstore_pages": APPSTORE_PAGES,
    "tweet_pages": TWEET_PAGES,
    "model_replies": MODEL_REPLIES,
    "labelled_reviews": LABELLED_REVIEWS,
    "ticket_store": TICKET_STORE,
    "earlier_tickets": EARLIER_TICKETS,
    "documents": DOCUMENTS,
}
