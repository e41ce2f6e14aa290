"""The triage rules restated as plain SQL (DuckDB dialect) over the landed tables.

These statements are an independent second formulation of what the Spark
jobs compute, written row-at-a-time with windows and ``QUALIFY`` rather than
with the Spark plan's aggregations and joins. Tests run both over the same
tables and compare the results. Views are named like the tables
(``trigger_events``, ``playstore_pages``, ...).
"""

# Runs, tags, items and replies, as common table expressions.
TRIAGE_CTES = r"""
first_delivery AS (
  SELECT run_id, event_id, payload.timestamp AS run_ts, payload.parameters AS parameters,
         execution_metadata.function_name AS function_name, context.extension_id AS object_id,
         input_data.global_values AS settings, input_data.resources.tags AS tags
  FROM trigger_events
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at, event_id) = 1
),
run_fields AS (
  SELECT *,
    CASE function_name WHEN 'process_playstore_reviews' THEN 'playstore'
      WHEN 'process_appstore_reviews' THEN 'appstore' WHEN 'process_twitter_tweets' THEN 'twitter' END AS channel,
    regexp_replace(parameters, '^\s+|\s+$', '', 'g') AS p
  FROM first_delivery
),
run_target AS (
  SELECT *,
    regexp_replace(CASE channel WHEN 'playstore' THEN map_extract_value(settings, 'app_id')
      WHEN 'appstore' THEN map_extract_value(settings, 'appstore_id')
      WHEN 'twitter' THEN map_extract_value(settings, 'hashtag') END, '^\s+|\s+$', '', 'g') AS t0,
    TRY_CAST(NULLIF(regexp_extract(p, '^([0-9]+)', 1), '') AS BIGINT) AS digits
  FROM run_fields
),
run_checked AS (
  SELECT *,
    CASE WHEN channel = 'twitter' THEN regexp_replace(t0, '^#', '') ELSE t0 END AS target,
    CASE WHEN p IS NULL THEN NULL WHEN p = '' THEN 10 ELSE digits END AS lim,
    (p IS NULL OR p = '' OR coalesce(digits >= 1, false)) AS limit_ok
  FROM run_target
),
runs_all AS (
  SELECT run_id, function_name, parameters, channel, target,
    map_extract_value(settings, 'app_name') AS app_name,
    map_extract_value(settings, 'llm_model_to_use') AS model,
    map_extract_value(settings, 'default_owner_id') AS owner_id,
    map_extract_value(settings, 'default_part_id') AS part_id,
    object_id, run_ts, tags,
    CASE WHEN NOT limit_ok THEN 'invalid_limit' WHEN target IS NULL OR target = '' THEN 'missing_target' END AS error,
    lim
  FROM run_checked
),
runs AS (
  SELECT run_id, channel, target, app_name, model,
    CASE WHEN error IS NULL THEN lim END AS row_limit, owner_id, part_id, object_id, run_ts,
    error IS NULL AS valid, error, tags
  FROM runs_all WHERE channel IS NOT NULL
),
valid_runs AS (SELECT * FROM runs WHERE valid),
run_tag AS (
  SELECT run_id, unnest(map_keys(tags)) AS category, unnest(map_values(tags)).id AS tag_id FROM runs
),
play_items AS (
  SELECT run_id, r.id AS item_id,
    (epoch_us(fetched_at) - 1767225600000000) * 65536 + pos AS seq, r.url AS url, r.title AS title,
    r.text AS text, r.userName AS author
  FROM (
    SELECT pg.run_id, pg.fetched_at, unnest(pg.data) AS r, unnest(generate_series(0, len(pg.data) - 1)) AS pos
    FROM playstore_pages pg JOIN valid_runs v ON pg.run_id = v.run_id AND v.channel = 'playstore' AND pg.target = v.target
  ) WHERE r.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY seq, url, title, text, author) = 1
),
app_items AS (
  SELECT run_id, r.id AS item_id, CAST(page AS BIGINT) * 4294967296 + pos AS seq, r.url AS url, r.title AS title,
    r.text AS text, r.userName AS author
  FROM (
    SELECT pg.run_id, pg.page, unnest(pg.data) AS r, unnest(generate_series(0, len(pg.data) - 1)) AS pos
    FROM appstore_pages pg JOIN valid_runs v ON pg.run_id = v.run_id AND v.channel = 'appstore' AND pg.target = v.target
    WHERE pg.status = 200 AND pg.country = 'in'
  ) WHERE r.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY seq, url, title, text, author) = 1
),
tweet_items AS (
  SELECT run_id, t.tweet_id AS item_id,
    (epoch_us(fetched_at) - 1767225600000000) * 65536 + pos AS seq, t.text AS text, t.user.username AS username,
    t.media_url AS media_url
  FROM (
    SELECT pg.run_id, pg.fetched_at, unnest(pg.results) AS t, unnest(generate_series(0, len(pg.results) - 1)) AS pos
    FROM tweet_pages pg JOIN valid_runs v ON pg.run_id = v.run_id AND v.channel = 'twitter' AND pg.target = v.target
  ) WHERE t.tweet_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY seq, text, username) = 1
),
feedback AS (
  SELECT run_id, 'playstore' AS channel, item_id, seq, url,
    CASE WHEN title IS NOT NULL AND title <> '' THEN title
      ELSE 'Ticket created from Playstore review ' || coalesce(url, '') END AS title, text, author,
    CAST([] AS VARCHAR[]) AS media_urls
  FROM play_items
  UNION ALL
  SELECT run_id, 'appstore', item_id, seq, url,
    CASE WHEN title IS NOT NULL AND title <> '' THEN title
      ELSE 'Ticket created from Appstore review ' || coalesce(url, '') END, text, author, CAST([] AS VARCHAR[])
  FROM app_items
  UNION ALL
  SELECT ti.run_id, 'twitter', item_id, seq, 'https://twitter.com/htTweets/status/' || item_id,
    'Tweet from ' || coalesce(username, '') || ' using the hashtag ' || coalesce(v.target, ''), text, username,
    coalesce(list_filter(media_url, lambda x: x IS NOT NULL), CAST([] AS VARCHAR[]))
  FROM tweet_items ti JOIN valid_runs v ON ti.run_id = v.run_id
),
kept AS (
  SELECT f.* FROM feedback f JOIN valid_runs v USING (run_id)
  QUALIFY v.row_limit IS NULL
    OR row_number() OVER (PARTITION BY f.run_id ORDER BY f.seq, f.item_id) <= v.row_limit
),
latest AS (
  SELECT run_id, item_id, task,
    arg_max(reply, attempt) FILTER (WHERE reply IS NOT NULL) AS reply,
    arg_max(error, attempt) AS last_error,
    count(DISTINCT attempt) AS attempts
  FROM model_replies GROUP BY ALL
),
latest_json AS (
  SELECT *, CASE WHEN json_valid(span) AND json_type(span) = 'OBJECT' THEN span END AS j
  FROM (SELECT *, NULLIF(regexp_extract(reply, '\{.*\}', 0, 's'), '') AS span FROM latest)
),
item_reply AS (
  SELECT run_id, item_id,
    max(j) FILTER (WHERE task = 'moderation') AS mod_j,
    max(j) FILTER (WHERE task = 'ai_detect') AS ai_j,
    max(j) FILTER (WHERE task = 'categorize') AS cat_j,
    max(j) FILTER (WHERE task = 'duplicate') AS dup_j,
    max(j) FILTER (WHERE task = 'bug_impact') AS bug_j,
    max(j) FILTER (WHERE task = 'feature_impact') AS feat_j,
    max(j) FILTER (WHERE task = 'sentiment') AS sent_j
  FROM latest_json WHERE item_id IS NOT NULL GROUP BY ALL
),
parsed AS (
  SELECT k.*,
    CASE WHEN json_type(mod_j, '$.category') = 'VARCHAR' THEN json_extract_string(mod_j, '$.category') END AS moderation,
    CASE WHEN json_type(ai_j, '$.documents[0].class_probabilities.ai') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(json_extract(ai_j, '$.documents[0].class_probabilities.ai') AS DOUBLE) END AS ai_prob,
    CASE WHEN json_type(cat_j, '$.category') = 'VARCHAR' THEN json_extract_string(cat_j, '$.category') END AS raw_category,
    CASE WHEN json_type(cat_j, '$.summary') = 'VARCHAR' THEN json_extract_string(cat_j, '$.summary') END AS summary,
    CASE json_type(dup_j, '$.answer')
      WHEN 'BOOLEAN' THEN CAST(json_extract(dup_j, '$.answer') AS BOOLEAN)
      WHEN 'VARCHAR' THEN json_extract_string(dup_j, '$.answer') = '1'
      WHEN 'BIGINT' THEN CAST(json_extract(dup_j, '$.answer') AS DOUBLE) = 1
      WHEN 'UBIGINT' THEN CAST(json_extract(dup_j, '$.answer') AS DOUBLE) = 1
      WHEN 'DOUBLE' THEN CAST(json_extract(dup_j, '$.answer') AS DOUBLE) = 1
      ELSE false END AS says_duplicate,
    CASE WHEN json_type(sent_j, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(sent_j, '$.score') AS DOUBLE)
      WHEN json_type(sent_j, '$.score') = 'VARCHAR'
        AND regexp_full_match(trim(json_extract_string(sent_j, '$.score')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN CAST(trim(json_extract_string(sent_j, '$.score')) AS DOUBLE) END AS sentiment_score,
    coalesce(CASE WHEN json_type(sent_j, '$.type') = 'VARCHAR' THEN json_extract_string(sent_j, '$.type') END, '')
      AS sentiment_type,
    coalesce(CASE WHEN json_type(bug_j, '$.impact') = 'VARCHAR' THEN json_extract_string(bug_j, '$.impact') END, '')
      AS bug_impact,
    coalesce(CASE WHEN json_type(feat_j, '$.impact') = 'VARCHAR' THEN json_extract_string(feat_j, '$.impact') END, '')
      AS feature_impact,
    coalesce(least(greatest(CASE WHEN json_type(bug_j, '$.severity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(json_extract(bug_j, '$.severity') AS DOUBLE)
      WHEN json_type(bug_j, '$.severity') = 'VARCHAR'
        AND regexp_full_match(trim(json_extract_string(bug_j, '$.severity')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN CAST(trim(json_extract_string(bug_j, '$.severity')) AS DOUBLE) END, 0), 10), 0) AS bug_severity,
    coalesce(least(greatest(CASE WHEN json_type(feat_j, '$.severity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(json_extract(feat_j, '$.severity') AS DOUBLE)
      WHEN json_type(feat_j, '$.severity') = 'VARCHAR'
        AND regexp_full_match(trim(json_extract_string(feat_j, '$.severity')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN CAST(trim(json_extract_string(feat_j, '$.severity')) AS DOUBLE) END, 0), 10), 0) AS feature_severity
  FROM kept k LEFT JOIN item_reply r USING (run_id, item_id)
),
gated AS (
  SELECT p.*,
    CASE WHEN moderation IN ('spam', 'nsfw') THEN moderation END AS rejection,
    (moderation IS NULL OR moderation NOT IN ('spam', 'nsfw'))
      AND coalesce(ai_prob > 0.8 AND NOT isnan(ai_prob), false) AS ai_rejected,
    t.tag_id AS matched_tag
  FROM parsed p LEFT JOIN run_tag t ON t.run_id = p.run_id AND t.category = p.raw_category
),
categorised AS (
  SELECT *, rejection IS NULL AND NOT ai_rejected AS reached,
    rejection IS NULL AND NOT ai_rejected AND matched_tag IS NOT NULL AS is_categorised
  FROM gated
),
judged AS (
  SELECT *,
    is_categorised AND says_duplicate AND EXISTS (
      SELECT 1 FROM categorised e
      WHERE e.run_id = c.run_id AND e.raw_category = c.raw_category AND e.is_categorised AND e.summary IS NOT NULL
        AND (e.seq < c.seq OR (e.seq = c.seq AND e.item_id < c.item_id))
    ) AS is_duplicate
  FROM categorised c
),
triaged AS (
  SELECT *,
    CASE WHEN rejection IS NOT NULL THEN rejection WHEN ai_rejected THEN 'ai_generated'
      WHEN NOT is_categorised THEN 'uncategorized' WHEN is_duplicate THEN 'duplicate'
      WHEN raw_category NOT IN ('bug', 'feature_request', 'feedback') THEN 'no_ticket' ELSE 'ticket' END AS disposition,
    CASE WHEN reached THEN raw_category END AS category,
    CASE WHEN reached THEN matched_tag END AS tag_id
  FROM judged
)
"""

TRIAGED_ITEMS_SQL = "WITH " + TRIAGE_CTES + r"""
SELECT run_id, channel, item_id, seq, disposition, category, tag_id,
  CASE WHEN disposition = 'ticket' THEN raw_category END AS ticket_type
FROM triaged
"""

RUNS_SQL = "WITH " + TRIAGE_CTES + r"""
SELECT run_id, channel, target, app_name, model, row_limit, owner_id, part_id, object_id, run_ts, valid, error
FROM runs
"""

INVALID_RUNS_SQL = "WITH " + TRIAGE_CTES + r"""
SELECT run_id, function_name, parameters, CASE WHEN channel IS NULL THEN 'unknown_function' ELSE error END AS reason
FROM runs_all WHERE channel IS NULL OR error IS NOT NULL
"""

FEEDBACK_SQL = "WITH " + TRIAGE_CTES + "SELECT * FROM feedback"

KEPT_SQL = "WITH " + TRIAGE_CTES + "SELECT * FROM kept"

LATEST_REPLIES_SQL = r"""
SELECT run_id, item_id, task,
  arg_max(reply, attempt) FILTER (WHERE reply IS NOT NULL) AS reply,
  CASE WHEN count(reply) = 0 THEN arg_max_null(error, attempt) END AS error,
  count(DISTINCT attempt) AS attempts
FROM model_replies GROUP BY ALL
"""

DISPOSITION_COUNTS_SQL = "WITH " + TRIAGE_CTES + r""",
d(disposition) AS (VALUES ('spam'), ('nsfw'), ('ai_generated'), ('uncategorized'), ('duplicate'), ('no_ticket'), ('ticket'))
SELECT v.run_id, d.disposition, count(t.item_id) AS n
FROM valid_runs v CROSS JOIN d LEFT JOIN triaged t ON t.run_id = v.run_id AND t.disposition = d.disposition
GROUP BY ALL
"""

CATEGORY_COUNTS_SQL = "WITH " + TRIAGE_CTES + r"""
SELECT v.run_id,
  count(t.item_id) FILTER (WHERE t.raw_category = 'feedback') AS feedback,
  count(t.item_id) FILTER (WHERE t.raw_category = 'bug') AS bug,
  count(t.item_id) FILTER (WHERE t.raw_category = 'feature_request') AS feature_request,
  count(t.item_id) FILTER (WHERE t.raw_category = 'question') AS question
FROM valid_runs v LEFT JOIN triaged t ON t.run_id = v.run_id AND t.is_categorised AND t.summary IS NOT NULL
GROUP BY ALL
"""

OVERALL_SENTIMENT_SQL = "WITH " + TRIAGE_CTES + r""",
per_run AS (
  SELECT v.run_id,
    sum(coalesce(t.sentiment_score, 0)) FILTER (WHERE t.disposition = 'ticket' AND t.raw_category = 'feedback') AS s,
    count(t.item_id) FILTER (WHERE t.disposition = 'ticket' AND t.raw_category = 'feedback') AS n_scored,
    count(t.item_id) FILTER (WHERE t.is_categorised AND t.summary IS NOT NULL AND t.raw_category = 'feedback') AS fb
  FROM valid_runs v LEFT JOIN triaged t ON t.run_id = v.run_id GROUP BY ALL
)
SELECT run_id, CASE WHEN fb > 0 THEN coalesce(s, 0) / fb END AS overall,
  CASE WHEN n_scored > 0 THEN s / n_scored END AS avg_scored, n_scored
FROM per_run
"""

REPLY_USAGE_SQL = r"""
WITH calls AS (
  SELECT run_id, item_id, task, attempt, max(model) AS model, max(CASE WHEN reply IS NOT NULL THEN 1 ELSE 0 END) AS answered
  FROM model_replies GROUP BY ALL
),
keys AS (
  SELECT model, task, run_id, item_id, count(*) AS n_calls, sum(1 - answered) AS n_failed, max(answered) AS key_answered
  FROM calls GROUP BY ALL
)
SELECT model, task, sum(n_calls) AS calls, count(*) AS keys, sum(n_failed) AS failed_calls,
  count(*) FILTER (WHERE key_answered = 0) AS unanswered_keys, count(*) FILTER (WHERE n_calls > 1) AS retried_keys
FROM keys GROUP BY ALL
"""


def _with(select: str) -> str:
    """The triage CTEs followed by ``select`` (which may add CTEs of its own after a comma)."""
    return "WITH " + TRIAGE_CTES + select


RUN_TAGS_SQL = _with("SELECT run_id, category, tag_id FROM run_tag")

DEDUP_EVENTS_SQL = r"""
SELECT run_id, arg_min(event_id, received_at) AS event_id, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at, count(*) AS deliveries
FROM trigger_events GROUP BY run_id
"""

SCAN_PLAYSTORE_SQL = _with(r"""
SELECT run_id, r.id AS item_id, (epoch_us(fetched_at) - 1767225600000000) * 65536 + pos AS seq,
  r.url AS url, r.title AS title, r.text AS text, r.userName AS author, r.score AS rating, r.date AS posted_at,
  CAST(r.thumbsUp AS BIGINT) AS engagement
FROM (
  SELECT pg.run_id, pg.fetched_at, unnest(pg.data) AS r, unnest(generate_series(0, len(pg.data) - 1)) AS pos
  FROM playstore_pages pg JOIN valid_runs v ON pg.run_id = v.run_id AND v.channel = 'playstore' AND pg.target = v.target
) WHERE r.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY seq, url, title, text, author) = 1
""")

SCAN_APPSTORE_SQL = _with(r"""
SELECT run_id, r.id AS item_id, CAST(page AS BIGINT) * 4294967296 + pos AS seq, page, r.url AS url, r.title AS title,
  r.text AS text, r.userName AS author, r.rating AS rating, r.updated AS posted_at
FROM (
  SELECT pg.run_id, pg.page, unnest(pg.data) AS r, unnest(generate_series(0, len(pg.data) - 1)) AS pos
  FROM appstore_pages pg JOIN valid_runs v ON pg.run_id = v.run_id AND v.channel = 'appstore' AND pg.target = v.target
  WHERE pg.status = 200 AND pg.country = 'in'
) WHERE r.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY seq, url, title, text, author) = 1
""")

SCAN_TWEETS_SQL = _with(r"""
SELECT run_id, t.tweet_id AS item_id, (epoch_us(fetched_at) - 1767225600000000) * 65536 + pos AS seq,
  t.text AS text, t.user.username AS username, t.media_url AS media_url, t.creation_date AS posted_at,
  t.favorite_count AS favorite_count, t.retweet_count AS retweet_count, t.reply_count AS reply_count
FROM (
  SELECT pg.run_id, pg.fetched_at, unnest(pg.results) AS t, unnest(generate_series(0, len(pg.results) - 1)) AS pos
  FROM tweet_pages pg JOIN valid_runs v ON pg.run_id = v.run_id AND v.channel = 'twitter' AND pg.target = v.target
) WHERE t.tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, item_id ORDER BY seq, text, username) = 1
""")

NORMALIZE_REVIEWS_SQL = _with("SELECT * FROM feedback WHERE channel IN ('playstore', 'appstore')")
NORMALIZE_TWEETS_SQL = _with("SELECT * FROM feedback WHERE channel = 'twitter'")

GATE_MODERATION_SQL = _with("SELECT run_id, item_id, rejection FROM triaged")
GATE_AI_SQL = _with("SELECT run_id, item_id, ai_prob, ai_rejected AS rejected FROM triaged WHERE rejection IS NULL")
ATTACH_TAGS_SQL = _with(
    "SELECT run_id, item_id, raw_category AS category, summary, matched_tag AS tag_id FROM triaged WHERE reached"
)
GATE_CATEGORY_SQL = _with("SELECT run_id, item_id, NOT is_categorised AS uncategorized FROM triaged WHERE reached")
DUPLICATES_JUDGED_SQL = _with("SELECT run_id, item_id, is_duplicate FROM triaged WHERE is_categorised")
ROUTE_CATEGORY_SQL = _with(r"""
SELECT run_id, item_id, raw_category AS category,
  CASE WHEN raw_category IN ('bug', 'feature_request') THEN 'impact' WHEN raw_category = 'feedback' THEN 'sentiment'
    ELSE 'none' END AS route
FROM triaged WHERE is_categorised AND NOT is_duplicate
""")
DUPLICATES_EXACT_SQL = _with(r"""
SELECT c.run_id, c.item_id,
  (SELECT e.item_id FROM triaged e
   WHERE e.run_id = c.run_id AND e.raw_category = c.raw_category AND e.is_categorised AND e.summary = c.summary
     AND (e.seq < c.seq OR (e.seq = c.seq AND e.item_id < c.item_id))
   ORDER BY e.seq, e.item_id LIMIT 1) AS duplicate_of
FROM triaged c WHERE c.is_categorised
""")

REJECTION_COUNTS_SQL = _with(r"""
SELECT v.run_id,
  count(t.item_id) FILTER (WHERE t.disposition = 'spam') AS spam,
  count(t.item_id) FILTER (WHERE t.disposition = 'nsfw') AS nsfw,
  count(t.item_id) FILTER (WHERE t.disposition = 'duplicate') AS duplicate,
  count(t.item_id) FILTER (WHERE t.disposition = 'ai_generated') AS ai_generated
FROM valid_runs v LEFT JOIN triaged t ON t.run_id = v.run_id GROUP BY ALL
""")

TRIAGE_FUNNEL_SQL = _with(r"""
SELECT v.run_id,
  (SELECT count(*) FROM feedback f WHERE f.run_id = v.run_id) AS fetched,
  count(t.item_id) AS kept,
  count(t.item_id) FILTER (WHERE t.rejection IS NULL) AS after_moderation,
  count(t.item_id) FILTER (WHERE t.reached) AS after_ai,
  count(t.item_id) FILTER (WHERE t.is_categorised) AS after_category,
  count(t.item_id) FILTER (WHERE t.is_categorised AND NOT t.is_duplicate) AS after_duplicates,
  count(t.item_id) FILTER (WHERE t.disposition = 'ticket') AS tickets
FROM valid_runs v LEFT JOIN triaged t ON t.run_id = v.run_id GROUP BY ALL
""")

SUMMARY_LISTS_SQL = _with(r"""
SELECT run_id, raw_category AS category,
  CASE WHEN raw_category = 'question' THEN string_agg(summary, E'\n' ORDER BY seq, item_id)
    ELSE string_agg(summary, E'\n\n' ORDER BY seq, item_id) END AS summaries,
  count(*) AS n
FROM triaged WHERE is_categorised AND summary IS NOT NULL
  AND raw_category IN ('feedback', 'bug', 'feature_request', 'question')
GROUP BY run_id, raw_category
""")

RUN_LOG_SQL = _with(r"""
SELECT t.run_id, t.item_id, v.object_id,
  CASE t.disposition
    WHEN 'ticket' THEN 'Created ticket: <' || CAST(t.run_id AS VARCHAR) || ':' || t.item_id
      || '> and it is categorized as ' || t.category
    WHEN 'uncategorized' THEN 'Review doesn''t fit into any category for ' || t.item_id || '. Skipping ticket creation.'
    ELSE 'Similar issue already flagged for ' || t.item_id || '. Skipping ticket creation.' END AS body,
  v.run_ts + INTERVAL 1 MINUTE AS expires_at
FROM triaged t JOIN valid_runs v ON v.run_id = t.run_id
WHERE t.disposition IN ('ticket', 'uncategorized', 'duplicate')
""")

SUMMARIZE_FIRST_WORDS_SQL = _with(r"""
SELECT run_id, item_id,
  array_to_string(list_slice(regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+'), 1, 20), ' ') AS summary,
  CAST(len(list_slice(regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+'), 1, 20)) AS INTEGER) AS n_words
FROM feedback
""")

TOP_RATED_SQL = SCAN_PLAYSTORE_SQL.replace("WITH ", "WITH scanned AS (WITH ", 1) + r""")
SELECT run_id, CAST(rank AS INTEGER) AS rank, item_id, rating, engagement FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rating DESC NULLS LAST, engagement DESC NULLS LAST,
    seq, item_id) AS rank FROM scanned
) WHERE rank <= 10
"""

PAGE_FAILURES_SQL = _with(r""", failures AS (
SELECT 'playstore' AS channel, p.run_id, CAST(NULL AS INTEGER) AS page,
  CASE WHEN v.run_id IS NULL THEN 'invalid_run' WHEN p.target IS NULL OR p.target <> v.target THEN 'target_mismatch'
    WHEN p.data IS NULL THEN 'missing_response'
    WHEN NOT coalesce(list_bool_or(list_transform(p.data, lambda e: e.id IS NOT NULL)), false) THEN 'empty_page'
  END AS reason
FROM playstore_pages p LEFT JOIN (SELECT * FROM valid_runs WHERE channel = 'playstore') v ON v.run_id = p.run_id
UNION ALL
SELECT 'appstore', p.run_id, p.page,
  CASE WHEN v.run_id IS NULL THEN 'invalid_run' WHEN p.target IS NULL OR p.target <> v.target THEN 'target_mismatch'
    WHEN p.country <> 'in' THEN 'other_country' WHEN p.status <> 200 THEN 'status_' || CAST(p.status AS VARCHAR)
    WHEN p.data IS NULL THEN 'missing_response'
    WHEN NOT coalesce(list_bool_or(list_transform(p.data, lambda e: e.id IS NOT NULL)), false) THEN 'empty_page'
  END
FROM appstore_pages p LEFT JOIN (SELECT * FROM valid_runs WHERE channel = 'appstore') v ON v.run_id = p.run_id
UNION ALL
SELECT 'twitter', p.run_id, CAST(NULL AS INTEGER),
  CASE WHEN v.run_id IS NULL THEN 'invalid_run' WHEN p.target IS NULL OR p.target <> v.target THEN 'target_mismatch'
    WHEN p.results IS NULL THEN 'missing_response'
    WHEN NOT coalesce(list_bool_or(list_transform(p.results, lambda e: e.tweet_id IS NOT NULL)), false) THEN 'empty_page'
  END
FROM tweet_pages p LEFT JOIN (SELECT * FROM valid_runs WHERE channel = 'twitter') v ON v.run_id = p.run_id
)
SELECT channel, run_id, page, reason FROM failures WHERE reason IS NOT NULL
""")

# Shortest decimal form without a trailing '.0', as tickets print numbers.
_NUM = "CASE WHEN {x} = floor({x}) AND abs({x}) < 1e21 THEN CAST(CAST({x} AS HUGEINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END"
_PROVENANCE = (
    "CASE channel WHEN 'playstore' THEN 'Ticket created from Playstore review ' WHEN 'appstore' "
    "THEN 'Ticket created from App review ' ELSE 'Ticket created from Twitter tweet review ' END || coalesce(url, '')"
)
_MEDIA = (
    "CASE WHEN channel = 'twitter' AND len(coalesce(media_urls, [])) > 0 "
    "THEN E'\\n\\nlinked image ' || array_to_string(media_urls, ',') ELSE '' END"
)

IMPACT_TICKETS_SQL = _with(r"""
SELECT run_id, item_id, raw_category AS ticket_type, title,
  """ + _PROVENANCE + r""" || E'\n\n' || coalesce(text, '') || E'\n\n'
    || CASE WHEN raw_category = 'bug' THEN bug_impact ELSE feature_impact END || E'\n\n Bug severity: '
    || """ + _NUM.format(x="CASE WHEN raw_category = 'bug' THEN bug_severity ELSE feature_severity END") + r"""
    || """ + _MEDIA + r""" AS body,
  tag_id
FROM triaged WHERE disposition = 'ticket' AND raw_category IN ('bug', 'feature_request')
""")

FEEDBACK_TICKETS_SQL = _with(r"""
SELECT run_id, item_id, title,
  CASE WHEN channel = 'twitter' THEN 'Tweet: ' || coalesce(text, '') ELSE '' END
    || 'Review Summary: ' || coalesce(summary, '') || E'\n\n Feedback Sentiment: ' || sentiment_type
    || E'\n\n Sentiment Score: ' || """ + _NUM.format(x="coalesce(sentiment_score, 0)") + r"""
    || """ + _MEDIA + r""" AS body,
  tag_id, sentiment_type, coalesce(sentiment_score, 0) AS sentiment_score
FROM triaged WHERE disposition = 'ticket' AND raw_category = 'feedback'
""")

_FEEDBACK_REPLIES = " FROM feedback f LEFT JOIN item_reply r USING (run_id, item_id)"
_MOD = "CASE WHEN json_type(mod_j, '$.category') = 'VARCHAR' THEN json_extract_string(mod_j, '$.category') END"
_AI = ("CASE WHEN json_type(ai_j, '$.documents[0].class_probabilities.ai') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
       "THEN CAST(json_extract(ai_j, '$.documents[0].class_probabilities.ai') AS DOUBLE) END")

MODERATION_VERDICTS_SQL = _with(
    "SELECT f.run_id, f.item_id, " + _MOD + " AS moderation, "
    "CASE WHEN json_type(mod_j, '$.reason') = 'VARCHAR' THEN json_extract_string(mod_j, '$.reason') END AS moderation_reason, "
    "coalesce(" + _MOD + " IN ('spam', 'nsfw'), false) AS rejected" + _FEEDBACK_REPLIES
)
AI_PROBABILITIES_SQL = _with(
    "SELECT f.run_id, f.item_id, " + _AI + " AS ai_prob, coalesce(" + _AI + " > 0.8 AND NOT isnan(" + _AI
    + "), false) AS rejected" + _FEEDBACK_REPLIES
)
CATEGORY_REPLIES_SQL = _with(
    "SELECT f.run_id, f.item_id, "
    "CASE WHEN json_type(cat_j, '$.category') = 'VARCHAR' THEN json_extract_string(cat_j, '$.category') END AS category, "
    "CASE WHEN json_type(cat_j, '$.summary') = 'VARCHAR' THEN json_extract_string(cat_j, '$.summary') END AS summary, "
    "CASE WHEN json_type(cat_j, '$.reason') = 'VARCHAR' THEN json_extract_string(cat_j, '$.reason') END AS reason"
    + _FEEDBACK_REPLIES
)
DUPLICATE_VERDICTS_SQL = _with(r"""
SELECT f.run_id, f.item_id,
  CASE json_type(dup_j, '$.answer')
    WHEN 'BOOLEAN' THEN CAST(json_extract(dup_j, '$.answer') AS BOOLEAN)
    WHEN 'VARCHAR' THEN json_extract_string(dup_j, '$.answer') = '1'
    WHEN 'BIGINT' THEN CAST(json_extract(dup_j, '$.answer') AS DOUBLE) = 1
    WHEN 'UBIGINT' THEN CAST(json_extract(dup_j, '$.answer') AS DOUBLE) = 1
    WHEN 'DOUBLE' THEN CAST(json_extract(dup_j, '$.answer') AS DOUBLE) = 1
    ELSE false END AS says_duplicate""" + _FEEDBACK_REPLIES)

ATTACH_RUN_DEFAULTS_SQL = _with(r"""
SELECT t.run_id, t.item_id, CASE WHEN v.owner_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE [v.owner_id] END AS owned_by,
  v.part_id AS applies_to_part
FROM triaged t JOIN valid_runs v ON v.run_id = t.run_id WHERE t.disposition = 'ticket'
""")

RUN_STATS_SQL = _with(r"""
SELECT v.run_id, v.channel, v.target,
  count(t.item_id) AS n_items,
  count(t.item_id) FILTER (WHERE t.disposition = 'ticket') AS n_tickets,
  count(t.item_id) FILTER (WHERE t.disposition = 'uncategorized') AS n_uncategorized,
  count(t.item_id) FILTER (WHERE t.disposition = 'no_ticket') AS n_no_ticket,
  count(t.item_id) FILTER (WHERE t.disposition = 'spam') AS spam,
  count(t.item_id) FILTER (WHERE t.disposition = 'nsfw') AS nsfw,
  count(t.item_id) FILTER (WHERE t.disposition = 'duplicate') AS duplicate,
  count(t.item_id) FILTER (WHERE t.disposition = 'ai_generated') AS ai_generated,
  count(t.item_id) FILTER (WHERE t.is_categorised AND t.summary IS NOT NULL AND t.raw_category = 'feedback') AS feedback,
  count(t.item_id) FILTER (WHERE t.is_categorised AND t.summary IS NOT NULL AND t.raw_category = 'bug') AS bug,
  count(t.item_id) FILTER (WHERE t.is_categorised AND t.summary IS NOT NULL AND t.raw_category = 'feature_request')
    AS feature_request,
  count(t.item_id) FILTER (WHERE t.is_categorised AND t.summary IS NOT NULL AND t.raw_category = 'question') AS question,
  CASE WHEN count(t.item_id) FILTER (WHERE t.is_categorised AND t.summary IS NOT NULL AND t.raw_category = 'feedback') > 0
    THEN coalesce(sum(coalesce(t.sentiment_score, 0)) FILTER (WHERE t.disposition = 'ticket' AND t.raw_category = 'feedback'), 0)
      / count(t.item_id) FILTER (WHERE t.is_categorised AND t.summary IS NOT NULL AND t.raw_category = 'feedback') END
    AS overall
FROM valid_runs v LEFT JOIN triaged t ON t.run_id = v.run_id
GROUP BY v.run_id, v.channel, v.target
""")

MOST_RECENT_SQL = SCAN_APPSTORE_SQL.replace("WITH ", "WITH scanned AS (WITH ", 1) + r""")
SELECT run_id, CAST(rank AS INTEGER) AS rank, item_id, posted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY posted_at DESC NULLS LAST, seq, item_id) AS rank FROM scanned
) WHERE rank <= 10
"""

TOP_ENGAGEMENT_SQL = SCAN_TWEETS_SQL.replace("WITH ", "WITH scanned AS (WITH ", 1) + r""")
SELECT run_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, coalesce(favorite_count, 0) + coalesce(retweet_count, 0) AS score,
    row_number() OVER (PARTITION BY run_id ORDER BY coalesce(favorite_count, 0) + coalesce(retweet_count, 0) DESC,
      seq, item_id) AS rank
  FROM scanned
) WHERE rank <= 10
"""
