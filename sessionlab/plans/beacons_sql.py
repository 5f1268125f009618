"""Reference SQL for the beacon jobs, for DuckDB over ``beacon_hits``."""

from __future__ import annotations

_UNIQUE = """
unique_beacons AS (
    SELECT * FROM beacon_hits QUALIFY row_number() OVER (PARTITION BY hit_id) = 1
)"""

_VISITOR_HITS = _UNIQUE + """,
hits AS (
    SELECT *, epoch_us(ts) // 1000000 AS epoch_ts, split_part(page_url, '?', 1) AS url
    FROM unique_beacons WHERE visitor_id IS NOT NULL
)"""


def _sessions(keys: str) -> str:
    return f""",
gaps AS (
    SELECT *, epoch_ts - lag(epoch_ts) OVER (PARTITION BY {keys} ORDER BY epoch_ts) AS d FROM hits
),
labelled AS (
    SELECT *, sum(CASE WHEN d IS NULL OR d >= 900 THEN 1 ELSE 0 END) OVER (
               PARTITION BY {keys} ORDER BY epoch_ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS user_session_id
    FROM gaps
),
sessions AS (
    SELECT {keys}, user_session_id, min(epoch_ts) AS beg_time, max(epoch_ts) AS end_time,
           max(epoch_ts) - min(epoch_ts) AS ses_len, count(*) AS hits,
           count(DISTINCT url) AS distinct_urls, count(DISTINCT client_ip) AS ip_count
    FROM labelled GROUP BY {keys}, user_session_id
)"""


BEACON_DEDUP_SQL = "WITH" + _UNIQUE + "\nSELECT * FROM unique_beacons"

BEACON_LATE_ARRIVALS_SQL = "WITH" + _UNIQUE + """
SELECT hit_id, visitor_id, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) // 1000000 AS delay_s
FROM unique_beacons WHERE (epoch_us(received_at) - epoch_us(ts)) // 1000000 > 3600"""

VISITOR_SESSION_REPORT_SQL = "WITH" + _VISITOR_HITS + _sessions("visitor_id") + """
SELECT visitor_id, user_session_id, beg_time, end_time, ses_len, hits, distinct_urls, ip_count
FROM sessions"""

TOP_VISITORS_BY_TIME_SQL = "WITH" + _VISITOR_HITS + _sessions("visitor_id") + """,
totals AS (SELECT visitor_id, sum(ses_len)::BIGINT AS total_ses_len FROM sessions GROUP BY visitor_id)
SELECT visitor_id, total_ses_len,
       row_number() OVER (ORDER BY total_ses_len DESC, visitor_id)::INTEGER AS rank
FROM totals ORDER BY rank LIMIT 10"""

SESSIONIZE_BY_VISITOR_ID_SQL = "WITH" + _VISITOR_HITS + _sessions("visitor_id") + """
SELECT hit_id, visitor_id, client_ip, epoch_ts, user_session_id FROM labelled"""

SESSIONIZE_BY_VISITOR_AGENT_SQL = "WITH" + _VISITOR_HITS + _sessions("visitor_id, user_agent") + """
SELECT visitor_id, user_agent, user_session_id, beg_time, end_time, ses_len, hits FROM sessions"""

VISITOR_IP_CHANGES_SQL = "WITH" + _VISITOR_HITS + _sessions("visitor_id") + """
SELECT visitor_id, ips, sessions, split_sessions
FROM (SELECT visitor_id, count(DISTINCT client_ip) AS ips FROM hits GROUP BY visitor_id) i
JOIN (SELECT visitor_id, count(*) AS sessions, sum(CASE WHEN ip_count > 1 THEN 1 ELSE 0 END)::BIGINT
             AS split_sessions
      FROM sessions GROUP BY visitor_id) s USING (visitor_id)
WHERE ips > 1"""

VISITOR_SESSIONS_SQL = "WITH" + _VISITOR_HITS + _sessions("visitor_id") + """
SELECT visitor_id, user_session_id, beg_time, end_time, ses_len, hits FROM sessions"""
