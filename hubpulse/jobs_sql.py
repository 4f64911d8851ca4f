"""Reference SQL (DuckDB dialect) for the jobs in ``hubpulse.jobs``.

Each constant is a standalone query over the stored tables registered as
views under their names (``raw_events``, ``refined_events``, ...).  The
statements restate what a job returns in plain set-based SQL, so tests can
compare the Spark plans with an independent engine.  Timestamps are handled
as instants (TIMESTAMPTZ) and converted to UTC explicitly, so results do not
depend on the engine's time zone.
"""

from __future__ import annotations

# Run parameters, as in hubpulse.jobs.
_AS_OF_PLUS_DAY = "TIMESTAMPTZ '2026-07-14 00:00:00+00'"
_EPOCH = "TIMESTAMPTZ '2011-02-12 00:00:00+00'"

# Flattened bronze rows (all raw_events rows) with their quality reason.
_FLAT = rf"""
parsed AS (
  SELECT r.*,
         CASE WHEN regexp_matches(r.created_at,
                '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$')
              THEN try_cast(r.created_at AS TIMESTAMPTZ) END AS ts,
         CASE WHEN json_valid(r.payload) THEN r.payload END AS pj
  FROM raw_events r
),
flat AS (
  SELECT id AS event_id, type AS event_type, ts AS created_at,
         CAST(timezone('UTC', ts) AS DATE) AS event_date,
         CAST(hour(timezone('UTC', ts)) AS INTEGER) AS event_hour,
         actor.id AS actor_id, actor.login AS actor_login,
         coalesce(suffix(actor.login, '[bot]') OR suffix(lower(actor.login), '-bot'), false) AS is_bot,
         repo.id AS repo_id, repo.name AS repo_name, org.id AS org_id, org.login AS org_login,
         pj ->> '$.action' AS action,
         CASE WHEN regexp_matches(pj ->> '$.size', '^[+-]?[0-9]+$')
              THEN try_cast(pj ->> '$.size' AS INTEGER) END AS push_size,
         payload, _ingest_file, _ingest_ts
  FROM parsed
),
tagged AS (
  SELECT *,
         CASE WHEN event_id IS NULL THEN 'null_event_id'
              WHEN created_at IS NULL OR created_at < {_EPOCH} OR created_at > {_AS_OF_PLUS_DAY}
                THEN 'bad_timestamp'
              WHEN repo_id IS NULL THEN 'null_repo_id' END AS dq_reason
  FROM flat
),
bronze_tagged AS (SELECT * FROM tagged WHERE suffix(_ingest_file, '.json.gz')),
firsts AS (
  SELECT * EXCLUDE (dq_reason, rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY _ingest_ts NULLS FIRST, _ingest_file NULLS FIRST, event_type NULLS FIRST,
               created_at NULLS FIRST, event_date NULLS FIRST, event_hour NULLS FIRST,
               actor_id NULLS FIRST, actor_login NULLS FIRST, is_bot NULLS FIRST,
               repo_id NULLS FIRST, repo_name NULLS FIRST, org_id NULLS FIRST,
               org_login NULLS FIRST, action NULLS FIRST, push_size NULLS FIRST,
               payload NULLS FIRST) AS rn
    FROM bronze_tagged WHERE dq_reason IS NULL)
  WHERE rn = 1
),
inserted AS (
  SELECT f.* FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM refined_events s WHERE s.event_id = f.event_id)
),
new_silver AS (
  SELECT event_id, event_type, created_at, event_date, event_hour, actor_id, actor_login, is_bot,
         repo_id, repo_name, org_id, org_login, action, push_size, payload, _ingest_file, _ingest_ts
  FROM refined_events
  UNION ALL
  SELECT * FROM inserted
)"""


def _gold(source: str) -> str:
    """Gold CTEs over a silver relation named ``source``."""
    return f"""
ev AS (SELECT * FROM {source}),
daily AS (
  SELECT repo_id, event_date, CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key,
         count(*) AS events_total,
         count(*) FILTER (WHERE event_type = 'WatchEvent') AS stars,
         count(*) FILTER (WHERE event_type = 'ForkEvent') AS forks,
         count(*) FILTER (WHERE event_type = 'PushEvent') AS pushes,
         CAST(coalesce(sum(push_size) FILTER (WHERE event_type = 'PushEvent'), 0) AS BIGINT) AS commits_pushed,
         count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'opened') AS prs_opened,
         count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'merged') AS prs_merged,
         count(*) FILTER (WHERE event_type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
         count(*) FILTER (WHERE event_type = 'ReleaseEvent') AS releases,
         count(DISTINCT actor_id) AS unique_actors,
         count(DISTINCT actor_id) FILTER (WHERE is_bot = false) AS unique_human_actors
  FROM ev WHERE repo_id IS NOT NULL
  GROUP BY repo_id, event_date
),
repo_latest AS (
  SELECT repo_id, repo_name, created_at AS observed_at FROM ev WHERE repo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, event_id DESC) = 1
),
repo_lang AS (
  SELECT repo_id, lang AS language FROM (
    SELECT repo_id, created_at, event_id,
           CASE WHEN json_valid(payload) THEN payload ->> '$.pull_request.base.repo.language' END AS lang
    FROM ev WHERE event_type = 'PullRequestEvent' AND repo_id IS NOT NULL)
  WHERE lang IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, event_id DESC) = 1
),
trends AS (
  SELECT event_date, CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key, language,
         count(DISTINCT repo_id) AS active_repos, count(*) AS events,
         count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share_of_events
  FROM ev JOIN repo_lang USING (repo_id) JOIN repo_latest USING (repo_id)
  WHERE repo_latest.repo_name IS NOT NULL
  GROUP BY event_date, language
),
actors AS (
  SELECT actor_id, actor_login, is_bot,
         min(event_date) OVER (PARTITION BY actor_id) AS first_seen_date,
         max(event_date) OVER (PARTITION BY actor_id) AS last_seen_date
  FROM ev WHERE actor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY created_at DESC, event_id DESC) = 1
),
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
         dayname(d) AS day_name
  FROM range(DATE '2026-05-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_SILVER = _gold("refined_events")
_NEW_SILVER = _gold("new_silver")
_SILVER_COLS = ("event_id, event_type, created_at, event_date, event_hour, actor_id, actor_login, "
                "is_bot, repo_id, repo_name, org_id, org_login, action, push_size, payload, "
                "_ingest_file, _ingest_ts")

SILVER_FLATTEN_SQL = _with(_FLAT) + f"SELECT {_SILVER_COLS} FROM flat"

BOT_CLASSIFICATION_SQL = """
SELECT login, coalesce(suffix(login, '[bot]') OR suffix(lower(login), '-bot'), false) AS is_bot
FROM (SELECT DISTINCT actor.login AS login FROM raw_events)
"""

PAYLOAD_FIELD_EXTRACT_SQL = """
WITH p AS (SELECT id, type, CASE WHEN json_valid(payload) THEN payload END AS pj FROM raw_events)
SELECT id, type, pj ->> '$.action' AS action,
       CASE WHEN regexp_matches(pj ->> '$.size', '^[+-]?[0-9]+$')
            THEN try_cast(pj ->> '$.size' AS INTEGER) END AS push_size,
       pj ->> '$.pull_request.base.repo.language' AS language
FROM p
"""

QUALITY_TAGGING_SQL = _with(_FLAT) + \
    "SELECT event_id, created_at, repo_id, _ingest_file, _ingest_ts, dq_reason FROM tagged"

DEDUP_FIRST_ARRIVAL_SQL = _with(_FLAT) + "SELECT event_id, _ingest_file, _ingest_ts FROM firsts"

MERGE_INSERT_ONLY_SQL = _with(_FLAT) + f"SELECT {_SILVER_COLS} FROM inserted"

SILVER_REFINE_SQL = _with(_FLAT) + f"SELECT {_SILVER_COLS} FROM new_silver"

LATE_EVENT_DATES_SQL = _with(_FLAT) + \
    "SELECT event_date, count(*) AS new_rows FROM inserted GROUP BY event_date"

SILVER_DATE_RANGE_SCAN_SQL = f"""
SELECT {_SILVER_COLS} FROM refined_events
WHERE event_date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28'
"""

ENTRY_STAR_MOMENTUM_SQL = _with(_FLAT, _gold("firsts")) + """
, weeks AS (
  SELECT repo_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         count(*) FILTER (WHERE event_type = 'WatchEvent') AS stars_wk
  FROM ev WHERE repo_id IS NOT NULL GROUP BY ALL),
lagged AS (SELECT *, lag(stars_wk) OVER (PARTITION BY repo_id ORDER BY week_start) AS stars_prev_wk FROM weeks)
SELECT l.repo_id, n.repo_name, l.week_start, l.stars_wk, l.stars_prev_wk,
       l.stars_wk - coalesce(l.stars_prev_wk, 0) AS star_delta
FROM lagged l JOIN repo_latest n USING (repo_id)
WHERE l.stars_wk > 0 AND n.repo_name IS NOT NULL
ORDER BY star_delta DESC, repo_id, week_start LIMIT 20
"""


def _momentum(event_type: str, m: str, singular: str) -> str:
    return _with(_SILVER) + f"""
, weeks AS (
  SELECT repo_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         count(*) FILTER (WHERE event_type = '{event_type}') AS {m}_wk
  FROM ev WHERE repo_id IS NOT NULL GROUP BY ALL),
lagged AS (SELECT *, lag({m}_wk) OVER (PARTITION BY repo_id ORDER BY week_start) AS {m}_prev_wk FROM weeks)
SELECT l.repo_id, n.repo_name, l.week_start, l.{m}_wk, l.{m}_prev_wk,
       l.{m}_wk - coalesce(l.{m}_prev_wk, 0) AS {singular}_delta
FROM lagged l JOIN repo_latest n USING (repo_id)
WHERE l.{m}_wk > 0 AND n.repo_name IS NOT NULL
ORDER BY {singular}_delta DESC, repo_id, week_start LIMIT 20
"""


WEEKLY_STAR_MOMENTUM_SQL = _momentum("WatchEvent", "stars", "star")
WEEKLY_FORK_MOMENTUM_SQL = _momentum("ForkEvent", "forks", "fork")

ARCHIVE_HOUR_COVERAGE_SQL = """
WITH hours AS (
  SELECT h AS hour_start,
         strftime(timezone('UTC', h), '%Y-%m-%d') || '-' || CAST(hour(timezone('UTC', h)) AS VARCHAR)
           || '.json.gz' AS file_name
  FROM range(TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-07-13 00:00:00+00',
             INTERVAL 1 HOUR) t(h)
),
counts AS (
  SELECT h.file_name, count(r._ingest_file) AS records
  FROM hours h LEFT JOIN raw_events r ON suffix(r._ingest_file, '/' || h.file_name)
  GROUP BY h.file_name
)
SELECT h.hour_start, h.file_name,
       CASE WHEN EXISTS (SELECT 1 FROM landed_files l WHERE suffix(l.file_path, '/' || h.file_name))
            THEN 'landed' ELSE 'missing' END AS status,
       c.records
FROM hours h JOIN counts c USING (file_name)
"""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS d
      FROM refined_events)
"""

AUDIT_DATE_LOOKUP_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date, dayname(d) AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DATE '2026-06-06' AS d)
WHERE d BETWEEN (SELECT min(event_date) FROM refined_events) AND (SELECT max(event_date) FROM refined_events)
"""

DIM_ACTOR_SQL = _with(_SILVER) + \
    "SELECT actor_id, actor_login, is_bot, first_seen_date, last_seen_date FROM actors"

DIM_EVENT_TYPE_SQL = "SELECT DISTINCT event_type FROM refined_events WHERE event_type IS NOT NULL"

REPO_LATEST_STATE_SQL = _with(_SILVER) + """
SELECT l.repo_id, l.repo_name,
       CASE WHEN l.repo_name IS NULL THEN NULL
            WHEN strpos(l.repo_name, '/') = 0 THEN l.repo_name
            ELSE split_part(l.repo_name, '/', 1) END AS owner,
       l.observed_at, f.first_seen_ts, g.language
FROM repo_latest l
JOIN (SELECT repo_id, min(created_at) AS first_seen_ts FROM ev GROUP BY repo_id) f USING (repo_id)
LEFT JOIN repo_lang g USING (repo_id)
"""

FACT_EVENTS_SQL = """
SELECT event_id, CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key, event_type,
       actor_id, repo_id, event_hour, action, event_date
FROM refined_events
"""

FACT_REPO_DAILY_METRICS_SQL = _with(_SILVER) + "SELECT * FROM daily"

FACT_LANGUAGE_TRENDS_SQL = _with(_SILVER) + "SELECT * FROM trends"

LANGUAGE_SHARE_REPORT_SQL = _with(_SILVER) + """
SELECT event_date, language, active_repos, events,
       CAST(round(CAST(CAST(share_of_events * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS pct_of_day
FROM trends ORDER BY event_date, events DESC, language
"""

LANGUAGE_SHARE_TOTALS_SQL = _with(_SILVER) + """
SELECT event_date, count(*) AS languages, CAST(sum(events) AS BIGINT) AS events,
       sum(share_of_events) AS share_sum
FROM trends GROUP BY event_date
"""

NEW_VS_RETURNING_CONTRIBUTORS_SQL = _with(_SILVER) + """
, pairs AS (SELECT DISTINCT repo_id, actor_id FROM ev WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL)
SELECT p.repo_id,
       count(*) FILTER (WHERE date_trunc('month', a.first_seen_date) = DATE '2026-06-01') AS new_contributors,
       count(*) FILTER (WHERE date_trunc('month', a.first_seen_date) < DATE '2026-06-01') AS returning_contributors
FROM pairs p JOIN actors a USING (actor_id)
WHERE a.is_bot = false
GROUP BY p.repo_id
ORDER BY new_contributors + returning_contributors DESC, repo_id LIMIT 20
"""

ACTIVITY_BY_WEEKDAY_HOUR_SQL = _with(_SILVER) + """
SELECT c.day_name, e.event_hour, e.event_type, count(*) AS events
FROM ev e JOIN calendar c ON c.date_key = CAST(strftime(e.event_date, '%Y%m%d') AS INTEGER)
GROUP BY ALL
ORDER BY events DESC, day_name, event_hour, event_type NULLS FIRST LIMIT 20
"""

RISING_STARS_SQL = _with(_SILVER) + """
, last AS (SELECT max(event_date) AS d FROM daily),
per_repo AS (
  SELECT repo_id,
         CAST(sum(stars) FILTER (WHERE event_date >= (SELECT d FROM last) - INTERVAL 7 DAY) AS BIGINT) AS stars_7d,
         CAST(sum(stars) AS BIGINT) AS stars_total
  FROM daily GROUP BY repo_id)
SELECT p.repo_id, n.repo_name, p.stars_7d, p.stars_total,
       CAST(round(CAST(CAST(p.stars_7d / p.stars_total AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) AS growth_rate
FROM per_repo p JOIN repo_latest n USING (repo_id)
WHERE p.stars_7d IS NOT NULL AND p.stars_total >= 20 AND n.repo_name IS NOT NULL
ORDER BY stars_7d DESC, repo_id LIMIT 20
"""

CONTRIBUTOR_RETENTION_SQL = _with(_SILVER) + """
, humans AS (SELECT actor_id, CAST(date_trunc('month', first_seen_date) AS DATE) AS cohort_month
             FROM actors WHERE is_bot = false),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM humans GROUP BY cohort_month),
active AS (SELECT DISTINCT actor_id, CAST(date_trunc('month', event_date) AS DATE) AS active_month
           FROM ev WHERE actor_id IS NOT NULL)
SELECT h.cohort_month, a.active_month, count(*) AS actors, s.cohort_size,
       count(*) / s.cohort_size AS retention
FROM active a JOIN humans h USING (actor_id) JOIN sizes s USING (cohort_month)
GROUP BY h.cohort_month, a.active_month, s.cohort_size
"""

BUS_FACTOR_SQL = _with(_SILVER) + """
, per_actor AS (
  SELECT e.repo_id, e.actor_id, count(*) AS pushes
  FROM ev e JOIN actors a USING (actor_id)
  WHERE e.event_type = 'PushEvent' AND e.actor_id IS NOT NULL AND a.is_bot = false
  GROUP BY e.repo_id, e.actor_id),
ranked AS (
  SELECT *, sum(pushes) OVER (PARTITION BY repo_id) AS total,
         sum(pushes) OVER (PARTITION BY repo_id ORDER BY pushes DESC, actor_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         row_number() OVER (PARTITION BY repo_id ORDER BY pushes DESC, actor_id) AS k
  FROM per_actor)
SELECT repo_id, CAST(max(total) AS BIGINT) AS human_pushes, count(*) AS contributors,
       CAST(min(k) FILTER (WHERE 2 * running >= total) AS BIGINT) AS bus_factor,
       max(pushes) / max(total) AS top_share
FROM ranked GROUP BY repo_id
"""

TOPIC_TRENDS_SQL = _with(_SILVER) + """
, topics AS (
  SELECT repo_id, t FROM (
    SELECT repo_id, created_at, event_id,
           CASE WHEN json_valid(payload)
                 AND json_type(payload, '$.pull_request.base.repo.topics') = 'ARRAY'
                THEN CAST(json_extract(payload, '$.pull_request.base.repo.topics') AS VARCHAR[]) END AS t
    FROM ev WHERE event_type = 'PullRequestEvent' AND repo_id IS NOT NULL)
  WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, event_id DESC) = 1),
repo_topic AS (SELECT DISTINCT repo_id, unnest(t) AS topic FROM topics),
repo_day AS (SELECT repo_id, event_date, count(*) AS n FROM ev GROUP BY ALL)
SELECT d.event_date, r.topic, count(*) AS active_repos, CAST(sum(d.n) AS BIGINT) AS events
FROM repo_day d JOIN repo_topic r USING (repo_id)
WHERE r.topic IS NOT NULL
GROUP BY d.event_date, r.topic
"""

EVENT_TYPE_MIX_BY_WEEK_SQL = """
SELECT week_start, event_type, events, events / sum(events) OVER (PARTITION BY week_start) AS share
FROM (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, event_type, count(*) AS events
      FROM refined_events GROUP BY 1, 2)
"""

TIME_TO_CLOSE_SQL = """
WITH items AS (
  SELECT repo_id, kind, try_cast(n AS BIGINT) AS number, action, created_at FROM (
    SELECT *, CASE event_type WHEN 'IssuesEvent' THEN 'issue' ELSE 'pull_request' END AS kind,
           CASE WHEN json_valid(payload) THEN
             CASE event_type WHEN 'IssuesEvent' THEN payload ->> '$.issue.number' ELSE payload ->> '$.number' END
           END AS n
    FROM refined_events WHERE event_type IN ('PullRequestEvent', 'IssuesEvent'))
  WHERE regexp_full_match(n, '[+-]?[0-9]+')
),
opened AS (
  SELECT repo_id, kind, number, min(created_at) AS opened_at FROM items WHERE action = 'opened' GROUP BY ALL
),
timed AS (
  SELECT o.*, (SELECT min(i.created_at) FROM items i
               WHERE i.repo_id = o.repo_id AND i.kind = o.kind AND i.number = o.number
                 AND i.action IN ('closed', 'merged') AND i.created_at >= o.opened_at) AS closed_at
  FROM opened o
)
SELECT repo_id, kind, count(*) AS opened, count(closed_at) AS closed,
       median((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0) AS median_hours
FROM timed GROUP BY repo_id, kind
"""

STARGAZER_CONVERSION_SQL = _with(_SILVER) + """
, gazers AS (
  SELECT repo_id, actor_id, min(created_at) AS starred_at
  FROM ev WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL
    AND actor_id IN (SELECT actor_id FROM actors WHERE NOT is_bot)
  GROUP BY ALL
),
flagged AS (
  SELECT *, EXISTS (SELECT 1 FROM ev e WHERE e.repo_id = g.repo_id AND e.actor_id = g.actor_id
                      AND e.created_at > g.starred_at
                      AND (e.event_type = 'PushEvent' OR (e.event_type = 'PullRequestEvent' AND e.action = 'opened'))
                   ) AS converted
  FROM gazers g
)
SELECT repo_id, count(*) AS stargazers, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM flagged GROUP BY repo_id
"""

LANGUAGE_MIGRATION_SQL = _with(_SILVER) + """
, used AS (
  SELECT e.actor_id, CAST(date_trunc('month', e.event_date) AS DATE) AS month, language, count(*) AS n
  FROM ev e JOIN repo_lang USING (repo_id) JOIN repo_latest r USING (repo_id)
  WHERE r.repo_name IS NOT NULL
    AND e.actor_id IN (SELECT actor_id FROM actors WHERE NOT is_bot)
  GROUP BY ALL
),
main AS (
  SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY actor_id, month ORDER BY n DESC, language) = 1
),
moves AS (
  SELECT b.month, a.language AS from_language, b.language AS to_language, count(*) AS actors
  FROM main a JOIN main b ON a.actor_id = b.actor_id AND b.month = a.month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT *, actors / sum(actors) OVER (PARTITION BY month, from_language) AS share FROM moves
"""

REPO_VERSION_ACTIVITY_SQL = """
WITH placed AS (
  SELECT e.*, v.repo_sk, v.repo_name AS version_name
  FROM (SELECT *, row_number() OVER () AS row_no FROM refined_events) e
  LEFT JOIN repo_versions v ON v.repo_id = e.repo_id AND v.effective_from <= e.created_at
    AND (v.effective_to IS NULL OR e.created_at < v.effective_to)
  QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY v.effective_from DESC, v.repo_sk DESC) = 1
)
SELECT repo_id, repo_sk, version_name AS repo_name, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'WatchEvent') AS stars,
       count(DISTINCT actor_id) FILTER (WHERE NOT is_bot) AS human_actors,
       min(created_at) AS first_event, max(created_at) AS last_event
FROM placed GROUP BY repo_id, repo_sk, version_name
"""

QUARANTINE_REPLAY_AUDIT_SQL = _with(_FLAT) + """
SELECT CAST(date_diff('day', DATE '1970-01-01', CAST(timezone('UTC', _ingest_ts) AS DATE)) AS BIGINT) AS _batch_id,
       dq_reason, count(*) AS stored_rows, count(*) AS rejected_rows, true AS one_copy
FROM bronze_tagged WHERE dq_reason IS NOT NULL GROUP BY ALL
"""

AUDIT_ROWS_PER_FILE_SQL = """
SELECT _ingest_file, count(*) AS c FROM raw_events
WHERE suffix(_ingest_file, '.json.gz') GROUP BY _ingest_file ORDER BY _ingest_file
"""

AUDIT_TABLE_COUNTS_SQL = _with(_FLAT, _NEW_SILVER) + """
SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze_tagged
UNION ALL SELECT 'silver', count(*) FROM new_silver
UNION ALL SELECT 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'fact_events', count(*) FROM new_silver
UNION ALL SELECT 'fact_repo_daily_metrics', count(*) FROM daily
UNION ALL SELECT 'fact_language_trends', count(*) FROM trends
"""

AUDIT_QUARANTINE_REASONS_SQL = _with(_FLAT) + """
SELECT dq_reason, count(*) AS c FROM bronze_tagged WHERE dq_reason IS NOT NULL GROUP BY dq_reason
"""

AUDIT_MISSING_EVENTS_SQL = _with(_FLAT) + """
SELECT r.id, r.created_at, r._ingest_file, count(*) AS copies
FROM raw_events r
WHERE suffix(r._ingest_file, '.json.gz')
  AND NOT EXISTS (SELECT 1 FROM new_silver s WHERE s.event_id = r.id)
GROUP BY r.id, r.created_at, r._ingest_file
"""

AUDIT_MISSING_COUNT_SQL = _with(_FLAT) + """
SELECT count(*) AS still_missing
FROM raw_events r
WHERE suffix(r._ingest_file, '.json.gz') AND r.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM new_silver s WHERE s.event_id = r.id)
"""

AUDIT_ACTOR_BOTS_SQL = _with(_SILVER) + """
SELECT count(*) AS actors, count(*) FILTER (WHERE is_bot) AS bots FROM actors
"""

AUDIT_EVENT_TYPES_SQL = """
SELECT DISTINCT event_type FROM refined_events WHERE event_type IS NOT NULL ORDER BY event_type
"""

AUDIT_PR_LANGUAGE_SQL = """
SELECT count(*) AS pr_events,
       count(CASE WHEN json_valid(payload) THEN payload ->> '$.pull_request.base.repo.language' END) AS with_lang
FROM refined_events WHERE event_type = 'PullRequestEvent'
"""

AUDIT_PAYLOAD_SAMPLE_SQL = """
SELECT event_id, substring(payload, 1, 600) AS payload_head
FROM refined_events WHERE event_type = 'PullRequestEvent'
ORDER BY event_id LIMIT 2
"""

AUDIT_BUSIEST_REPO_DAYS_SQL = _with(_SILVER) + """
SELECT repo_id, event_date, events_total, stars, forks, pushes, prs_opened, unique_human_actors
FROM daily ORDER BY events_total DESC, repo_id, event_date LIMIT 10
"""

AUDIT_METRIC_TOTALS_SQL = _with(_SILVER) + """
SELECT CAST(coalesce(sum(events_total), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars, CAST(coalesce(sum(forks), 0) AS BIGINT) AS forks,
       CAST(coalesce(sum(pushes), 0) AS BIGINT) AS pushes,
       CAST(coalesce(sum(prs_opened), 0) AS BIGINT) AS prs_opened,
       CAST(coalesce(sum(prs_merged), 0) AS BIGINT) AS prs_merged,
       CAST(coalesce(sum(issues_opened), 0) AS BIGINT) AS issues_opened,
       CAST(coalesce(sum(releases), 0) AS BIGINT) AS releases
FROM daily
"""

AUDIT_STARRED_REPO_DAYS_SQL = _with(_SILVER) + """
SELECT repo_id, event_date, stars, forks, prs_opened, events_total
FROM daily WHERE stars > 0 ORDER BY stars DESC, repo_id, event_date LIMIT 10
"""

AUDIT_ACTION_MIX_SQL = """
SELECT event_type, action, count(*) AS c FROM refined_events
WHERE event_type IN ('IssuesEvent', 'PullRequestEvent')
GROUP BY ALL ORDER BY event_type, c DESC, action NULLS FIRST
"""

LAYER_RECONCILIATION_SQL = _with(_FLAT) + """
, counts AS (
  SELECT (SELECT count(*) FROM bronze_tagged) AS bronze_rows,
         (SELECT count(*) FROM bronze_tagged WHERE dq_reason IS NOT NULL) AS quarantined_rows,
         (SELECT count(*) FROM inserted) AS inserted_rows
)
SELECT bronze_rows, quarantined_rows, inserted_rows,
       bronze_rows - quarantined_rows - inserted_rows AS dropped_rows, true AS balanced
FROM counts
"""

# Fact table after rebuilding 2026-06-22 .. 2026-06-28 from silver.
DATE_RANGE_OVERWRITE_SQL = _with(_SILVER) + """
SELECT * FROM repo_daily_prior WHERE event_date NOT BETWEEN DATE '2026-06-22' AND DATE '2026-06-28'
UNION ALL
SELECT * FROM daily WHERE event_date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28'
"""

LATE_DATA_FACT_REFRESH_SQL = _with(_FLAT, _NEW_SILVER) + """
, touched AS (SELECT DISTINCT event_date FROM inserted)
SELECT * FROM repo_daily_prior WHERE event_date NOT IN (SELECT event_date FROM touched)
UNION ALL
SELECT * FROM daily WHERE event_date IN (SELECT event_date FROM touched)
"""

CLUSTER_BY_REPO_SQL = "SELECT * FROM repo_daily_prior"

TABLE_SCHEMA_ENFORCEMENT_SQL = f"SELECT {_SILVER_COLS} FROM refined_events"


# A restarted refine ends with the same silver as an uninterrupted one.
SILVER_RESTART_SQL = SILVER_REFINE_SQL

ARCHIVE_RANGE_SCAN_SQL = """
WITH names AS (
  SELECT strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz' AS file_name
  FROM range(TIMESTAMP '2026-07-07 00:00:00', TIMESTAMP '2026-07-09 00:00:00', INTERVAL 1 HOUR) t(h)
)
SELECT r.id, r.type, r.created_at, r.payload,
       regexp_replace(r._ingest_file, '^file:/data/landing/', '') AS source_file
FROM raw_events r JOIN names n ON suffix(r._ingest_file, '/' || n.file_name)
"""


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job whose result SQL can state."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
