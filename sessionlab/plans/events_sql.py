"""Reference SQL for the event-table jobs, for DuckDB over ``events``."""

from __future__ import annotations

_SESSIONS = """
WITH hits AS (
    SELECT user_id, epoch_us(ts) // 1000000 AS epoch_ts FROM events WHERE ts IS NOT NULL
),
gaps AS (
    SELECT *, epoch_ts - lag(epoch_ts) OVER (PARTITION BY user_id ORDER BY epoch_ts) AS d FROM hits
),
labelled AS (
    SELECT *, sum(CASE WHEN d IS NULL OR d >= 900 THEN 1 ELSE 0 END) OVER (
               PARTITION BY user_id ORDER BY epoch_ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS user_session_id
    FROM gaps
),
sessions AS (
    SELECT user_id, user_session_id, min(epoch_ts) AS beg_time, max(epoch_ts) AS end_time,
           max(epoch_ts) - min(epoch_ts) AS ses_len, count(*) AS hits
    FROM labelled GROUP BY user_id, user_session_id
)"""

EVENTS_SESSIONIZE_BY_USER_SQL = _SESSIONS + """
SELECT user_id, user_session_id, beg_time, end_time, ses_len, hits FROM sessions"""

EVENTS_TOP_USERS_BY_TIME_SQL = _SESSIONS + """,
totals AS (SELECT user_id, sum(ses_len)::BIGINT AS total_ses_len FROM sessions GROUP BY user_id)
SELECT user_id, total_ses_len,
       row_number() OVER (ORDER BY total_ses_len DESC, user_id NULLS FIRST)::INTEGER AS rank
FROM totals ORDER BY rank LIMIT 10"""
