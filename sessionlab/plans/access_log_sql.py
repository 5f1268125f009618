"""Reference SQL for the access-log jobs, for DuckDB over the same tables.

Each constant is one self-contained query over views named after the tables
(``lb_log_lines``).  They state the results in the plainest way (one window
per client over all its hits) and serve as brute-force checks of the Spark
jobs in ``access_log``, which compute the same results at scale.
"""

from __future__ import annotations

from sessionlab.functions.grammar import LOG_FIELDS, LOG_LINE_PATTERN

_NAMES = ", ".join(f"'{f}'" for f in LOG_FIELDS)

# Lines matching the grammar, split into the 17 fields (struct f).
VALID_LINES_CTE = f"""
valid AS (
    SELECT log_file, line_no, delivered_at, value,
           regexp_extract(value, '{LOG_LINE_PATTERN}', [{_NAMES}]) AS f
    FROM lb_log_lines
    WHERE regexp_matches(value, '{LOG_LINE_PATTERN}')
)"""

# Accepted hits, earliest delivery of each line, with instant, second and url.
HITS_CTE = VALID_LINES_CTE + """,
timed AS (
    SELECT *, try_strptime(f.time, '%Y-%m-%dT%H:%M:%S.%fZ') AS event_time FROM valid
),
hits AS (
    SELECT log_file, line_no, delivered_at, f.time AS time, f.client_ip AS client_ip,
           f.client_port AS client_port, f.ua AS ua, f.request AS request, event_time,
           epoch_us(event_time) // 1000000 AS epoch_ts,
           CASE WHEN len(string_split(f.request, ' ')) >= 2
                THEN split_part(string_split(f.request, ' ')[2], '?', 1) END AS url
    FROM timed
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_file, line_no ORDER BY delivered_at) = 1
)"""


def _sessions_cte(keys: str = "client_ip", gap: int = 900, source: str = "hits") -> str:
    return f""",
gaps AS (
    SELECT *, epoch_ts - lag(epoch_ts) OVER (PARTITION BY {keys} ORDER BY epoch_ts) AS d
    FROM {source}
),
labelled AS (
    SELECT *, sum(CASE WHEN d IS NULL OR d >= {gap} THEN 1 ELSE 0 END) OVER (
               PARTITION BY {keys} ORDER BY epoch_ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS user_session_id
    FROM gaps
),
sessions AS (
    SELECT {keys}, user_session_id, min(epoch_ts) AS beg_time, max(epoch_ts) AS end_time,
           max(epoch_ts) - min(epoch_ts) AS ses_len, count(*) AS hits,
           count(DISTINCT url) AS distinct_urls,
           count(DISTINCT CASE WHEN NOT (lower(url) LIKE '%.jpg' OR lower(url) LIKE '%.css'
                                         OR lower(url) LIKE '%.js' OR lower(url) LIKE '%.png')
                               THEN url END) AS distinct_pages
    FROM labelled
    GROUP BY {keys}, user_session_id
)"""


SESSIONS_CTE = HITS_CTE + _sessions_cte()


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.lstrip() + "\n" + body


LOG_FILTER_VALID_SQL = _with(VALID_LINES_CTE, "SELECT log_file, delivered_at, line_no, value FROM valid")

LOG_PARSE_SQL = _with(
    VALID_LINES_CTE,
    "SELECT log_file, line_no, delivered_at, " + ", ".join(f"f.{c} AS {c}" for c in LOG_FIELDS)
    + " FROM valid",
)

LOG_REJECTS_SQL = f"""
SELECT log_file, line_no, delivered_at, value,
       CASE WHEN NOT coalesce(regexp_matches(value, '{LOG_LINE_PATTERN}'), false) THEN 'grammar'
            ELSE 'time' END AS reason
FROM lb_log_lines
WHERE NOT coalesce(regexp_matches(value, '{LOG_LINE_PATTERN}'), false)
   OR try_strptime(regexp_extract(value, '{LOG_LINE_PATTERN}', 1), '%Y-%m-%dT%H:%M:%S.%fZ') IS NULL
"""

LOG_DEDUP_REDELIVERED_SQL = """
SELECT log_file, delivered_at, line_no, value FROM lb_log_lines
QUALIFY row_number() OVER (PARTITION BY log_file, line_no ORDER BY delivered_at) = 1
"""

LOG_INGEST_SQL = _with(
    HITS_CTE.replace(
        "SELECT log_file, line_no, delivered_at, f.time AS time,",
        "SELECT log_file, line_no, delivered_at, "
        + ", ".join(f"f.{c} AS f_{c}" for c in LOG_FIELDS) + ", f.time AS time,",
    ),
    "SELECT log_file, line_no, delivered_at, "
    + ", ".join(f"f_{c} AS {c}" for c in LOG_FIELDS)
    + ", event_time::TIMESTAMPTZ AS event_time FROM hits",
)

LATE_LINES_SQL = _with(HITS_CTE, """
SELECT log_file, line_no, event_time::TIMESTAMPTZ AS event_time, delivered_at,
       (epoch_us(delivered_at) - epoch_us(event_time)) // 1000000 AS lateness_s
FROM hits
WHERE (epoch_us(delivered_at) - epoch_us(event_time)) // 1000000 > 3600
""")

REDELIVERED_FILES_SQL = """
SELECT log_file, count(DISTINCT delivered_at) AS deliveries, min(delivered_at) AS first_delivered,
       max(delivered_at) AS last_delivered, count(DISTINCT line_no) AS lines
FROM lb_log_lines GROUP BY log_file HAVING count(DISTINCT delivered_at) > 1
"""

LOG_FILE_SUMMARY_SQL = f"""
WITH one AS (
    SELECT log_file, line_no,
           CASE WHEN regexp_matches(value, '{LOG_LINE_PATTERN}')
                THEN try_strptime(regexp_extract(value, '{LOG_LINE_PATTERN}', 1),
                                  '%Y-%m-%dT%H:%M:%S.%fZ') END AS t
    FROM lb_log_lines
    QUALIFY row_number() OVER (PARTITION BY log_file, line_no ORDER BY delivered_at) = 1
),
files AS (
    SELECT log_file, count(*) AS lines, count(t) AS accepted, min(t) AS first_time, max(t) AS last_time
    FROM one GROUP BY log_file
),
deliv AS (
    SELECT log_file, min(delivered_at) AS first_delivered, count(DISTINCT delivered_at) AS deliveries
    FROM lb_log_lines GROUP BY log_file
)
SELECT f.log_file, lines, accepted, lines - accepted AS rejected,
       first_time::TIMESTAMPTZ AS first_time, last_time::TIMESTAMPTZ AS last_time,
       first_delivered, deliveries
FROM files f JOIN deliv d USING (log_file)
"""

# Per-hit order: instant, then log_file, then line_no.
_ORDERED_CTE = HITS_CTE + """,
ordered AS (
    SELECT *,
        lag(time) OVER w AS previous_ts,
        lag(epoch_ts) OVER w AS epoch_prev_ts
    FROM hits
    WINDOW w AS (PARTITION BY client_ip ORDER BY event_time, log_file, line_no)
)"""

PREVIOUS_HIT_SQL = _with(_ORDERED_CTE, "SELECT log_file, line_no, client_ip, time, previous_ts FROM ordered")

HIT_GAP_SQL = _with(_ORDERED_CTE, """
SELECT log_file, line_no, client_ip, epoch_ts, epoch_prev_ts, epoch_ts - epoch_prev_ts AS diff_ses
FROM ordered""")

SESSION_START_FLAG_SQL = _with(_ORDERED_CTE, """
SELECT log_file, line_no, client_ip,
       CASE WHEN epoch_prev_ts IS NULL OR epoch_ts - epoch_prev_ts >= 900 THEN 1 ELSE 0 END::INTEGER
           AS session
FROM ordered""")

ORDERED_HITS_SQL = _with(_ORDERED_CTE, """
SELECT log_file, line_no, time, client_ip, previous_ts, epoch_ts, epoch_prev_ts,
       epoch_ts - epoch_prev_ts AS diff_ses,
       CASE WHEN epoch_prev_ts IS NULL OR epoch_ts - epoch_prev_ts >= 900 THEN 1 ELSE 0 END::INTEGER
           AS session,
       url
FROM ordered
ORDER BY client_ip, event_time, log_file, line_no""")

SESSIONIZE_SQL = _with(HITS_CTE + _sessions_cte(), """
SELECT log_file, line_no, client_ip, epoch_ts, url, user_session_id FROM labelled""")

RETURNING_SESSION_HITS_SQL = _with(HITS_CTE + _sessions_cte(), """
SELECT log_file, line_no, client_ip, epoch_ts, user_session_id FROM labelled
WHERE user_session_id >= 2""")

HIT_SESSION_BOUNDS_SQL = _with(HITS_CTE + _sessions_cte(), """
SELECT log_file, line_no, client_ip, user_session_id,
       (min(event_time) OVER s)::TIMESTAMPTZ AS beg_session,
       (max(event_time) OVER s)::TIMESTAMPTZ AS end_session
FROM labelled
WINDOW s AS (PARTITION BY client_ip, user_session_id)""")

SESSION_BOUNDS_SQL = _with(SESSIONS_CTE, "SELECT client_ip, user_session_id, end_time, beg_time FROM sessions")

SESSION_LENGTH_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, end_time, beg_time, ses_len FROM sessions""")

SESSION_HIT_COUNTS_SQL = _with(SESSIONS_CTE, "SELECT client_ip, user_session_id, hits FROM sessions")

SESSION_DISTINCT_URLS_EXACT_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, distinct_urls FROM sessions""")

SESSION_DISTINCT_PAGES_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, distinct_pages FROM sessions""")

AVG_SESSION_LENGTH_SQL = _with(SESSIONS_CTE, """
SELECT avg(ses_len)::DOUBLE AS avg_ses_len, count(*) AS sessions FROM sessions""")

AVG_SESSION_LENGTH_BY_CLIENT_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, avg(ses_len)::DOUBLE AS avg_ses_len FROM sessions GROUP BY client_ip""")

TOTAL_SESSION_TIME_BY_CLIENT_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, sum(ses_len)::BIGINT AS total_ses_len FROM sessions GROUP BY client_ip""")

CLIENT_SESSION_SUMMARY_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, count(*) AS sessions, sum(hits)::BIGINT AS hits, sum(ses_len)::BIGINT AS total_ses_len,
       sum(ses_len)::DOUBLE / count(*) AS avg_ses_len, max(ses_len) AS max_ses_len
FROM sessions GROUP BY client_ip""")

TOP_SESSIONS_BY_URLS_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, distinct_urls,
       row_number() OVER (ORDER BY distinct_urls DESC, client_ip, user_session_id)::INTEGER AS rank
FROM sessions ORDER BY rank LIMIT 10""")

TOP_SESSIONS_BY_LENGTH_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, end_time, beg_time, ses_len,
       row_number() OVER (ORDER BY ses_len DESC, client_ip, user_session_id)::INTEGER AS rank
FROM sessions ORDER BY rank LIMIT 10""")

TOP_CLIENTS_BY_TIME_SQL = _with(SESSIONS_CTE, """,
totals AS (SELECT client_ip, sum(ses_len)::BIGINT AS total_ses_len FROM sessions GROUP BY client_ip)
SELECT client_ip, total_ses_len,
       row_number() OVER (ORDER BY total_ses_len DESC, client_ip)::INTEGER AS rank
FROM totals ORDER BY rank LIMIT 10""")

REPORT_PREVIEW_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, end_time, beg_time, ses_len FROM sessions
ORDER BY client_ip, user_session_id LIMIT 100""")

DAILY_SESSION_SUMMARY_SQL = _with(SESSIONS_CTE, """
SELECT (DATE '1970-01-01' + (beg_time // 86400)::INTEGER) AS day, count(*) AS sessions,
       count(DISTINCT client_ip) AS clients, sum(hits)::BIGINT AS hits, avg(ses_len)::DOUBLE AS avg_ses_len
FROM sessions GROUP BY 1""")

SESSIONS_SPANNING_MIDNIGHT_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, beg_time, end_time, hits FROM sessions
WHERE beg_time // 86400 <> end_time // 86400""")

RETURNING_CLIENTS_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, count(*) AS sessions, min(CASE WHEN user_session_id = 2 THEN beg_time END) AS first_return
FROM sessions GROUP BY client_ip HAVING count(*) >= 2""")

NAT_SPLIT_EFFECT_SQL = _with(
    HITS_CTE + _sessions_cte().replace("sessions AS", "ip_sessions AS").replace("labelled", "ip_labelled")
    .replace("gaps", "ip_gaps")
    + _sessions_cte("client_ip, client_port").replace("sessions AS", "port_sessions AS")
    .replace("labelled", "port_labelled").replace("gaps", "port_gaps"),
    """
SELECT a.client_ip, a.sessions_ip, b.sessions_ip_port, b.ports
FROM (SELECT client_ip, count(*) AS sessions_ip FROM ip_sessions GROUP BY client_ip) a
JOIN (SELECT client_ip, count(*) AS sessions_ip_port, count(DISTINCT client_port) AS ports
      FROM port_sessions GROUP BY client_ip) b USING (client_ip)""")

SESSIONIZE_BY_IP_PORT_SQL = _with(HITS_CTE + _sessions_cte("client_ip, client_port"), """
SELECT client_ip, client_port, user_session_id, beg_time, end_time, ses_len, hits FROM sessions""")

SESSIONIZE_BY_IP_PORT_AGENT_SQL = _with(
    HITS_CTE + """,
agent_hits AS (
    SELECT *, CASE WHEN ua LIKE '%Edg/%' THEN 'Edge' WHEN ua LIKE '%Chrome/%' THEN 'Chrome'
                   WHEN ua LIKE '%Firefox/%' THEN 'Firefox' WHEN ua LIKE '%Safari/%' THEN 'Safari'
                   ELSE 'Other' END AS ua_family
    FROM hits
)""" + _sessions_cte("client_ip, client_port, ua_family", source="agent_hits"),
    """
SELECT client_ip, client_port, ua_family, user_session_id, beg_time, end_time, ses_len, hits
FROM sessions""")

SESSIONIZE_CUSTOM_GAP_SQL = _with(HITS_CTE + _sessions_cte(gap=1800), """
SELECT client_ip, user_session_id, beg_time, end_time, ses_len, hits FROM sessions""")

SESSION_REPORT_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, user_session_id, beg_time, end_time, ses_len, hits, distinct_urls FROM sessions""")

CLIENT_TOTALS_SQL = _with(SESSIONS_CTE, """
SELECT client_ip, sum(ses_len)::BIGINT AS total_ses_len, count(*) AS sessions FROM sessions GROUP BY client_ip""")

SESSION_LENGTH_DISTRIBUTION_SQL = _with(SESSIONS_CTE, """,
classed AS (
    SELECT CASE WHEN ses_len >= 3600 THEN 3600 WHEN ses_len >= 1800 THEN 1800 WHEN ses_len >= 900 THEN 900
                WHEN ses_len >= 300 THEN 300 WHEN ses_len >= 60 THEN 60 WHEN ses_len >= 10 THEN 10
                WHEN ses_len >= 1 THEN 1 ELSE 0 END::BIGINT AS min_len, hits
    FROM sessions
)
SELECT min_len, count(*) AS sessions, sum(hits)::BIGINT AS hits,
       count(*)::DOUBLE / (SELECT count(*) FROM sessions) AS share
FROM classed GROUP BY min_len ORDER BY min_len""")

SESSION_ENTRY_PAGES_SQL = _with(HITS_CTE + _sessions_cte(), """,
firsts AS (
    SELECT client_ip, user_session_id,
           arg_min_null(url, (event_time, log_file, line_no)) AS url, count(*) AS hits
    FROM labelled GROUP BY client_ip, user_session_id
),
pages AS (
    SELECT url, count(*) AS sessions, sum(CASE WHEN hits = 1 THEN 1 ELSE 0 END)::BIGINT AS bounces
    FROM firsts WHERE url IS NOT NULL GROUP BY url
)
SELECT url, sessions, bounces, row_number() OVER (ORDER BY sessions DESC, url)::INTEGER AS rank
FROM pages ORDER BY rank LIMIT 10""")

SESSION_EXIT_PAGES_SQL = _with(HITS_CTE + _sessions_cte(), """,
lasts AS (
    SELECT client_ip, user_session_id, arg_max_null(url, (event_time, log_file, line_no)) AS url
    FROM labelled GROUP BY client_ip, user_session_id
),
pages AS (SELECT url, count(*) AS sessions FROM lasts WHERE url IS NOT NULL GROUP BY url)
SELECT url, sessions, row_number() OVER (ORDER BY sessions DESC, url)::INTEGER AS rank
FROM pages ORDER BY rank LIMIT 10""")

HOURLY_ACTIVE_CLIENTS_SQL = _with(SESSIONS_CTE, """,
spans AS (
    SELECT client_ip, beg_time // 3600 AS first_hour,
           unnest(range(beg_time // 3600, end_time // 3600 + 1)) AS h
    FROM sessions
)
SELECT make_timestamptz(h * 3600 * 1000000) AS hour, count(DISTINCT client_ip) AS clients,
       count(*) AS open_sessions, sum(CASE WHEN h = first_hour THEN 1 ELSE 0 END)::BIGINT AS started
FROM spans GROUP BY h""")

CLIENT_AGENT_MIX_SQL = _with(SESSIONS_CTE, """
SELECT m.client_ip, m.hits, s.sessions, m.ports, m.ua_families
FROM (SELECT client_ip, count(*) AS hits, count(DISTINCT client_port) AS ports,
             count(DISTINCT CASE WHEN ua LIKE '%Edg/%' THEN 'Edge' WHEN ua LIKE '%Chrome/%' THEN 'Chrome'
                                 WHEN ua LIKE '%Firefox/%' THEN 'Firefox' WHEN ua LIKE '%Safari/%' THEN 'Safari'
                                 ELSE 'Other' END) AS ua_families
      FROM hits GROUP BY client_ip) m
JOIN (SELECT client_ip, count(*) AS sessions FROM sessions GROUP BY client_ip) s USING (client_ip)""")

PAGE_TRANSITIONS_SQL = _with(HITS_CTE + _sessions_cte(), """,
pages AS (
    SELECT *, lag(url) OVER (PARTITION BY client_ip, user_session_id ORDER BY event_time, log_file, line_no) AS from_url
    FROM labelled WHERE url IS NOT NULL AND NOT regexp_matches(lower(url), '[.](jpg|css|js|png)$')
)
SELECT from_url, url AS to_url, count(*) AS steps, count(DISTINCT (client_ip, user_session_id)) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM pages WHERE from_url IS NOT NULL GROUP BY from_url, url""")

SESSION_REPORTS_SQL = _with(SESSIONS_CTE, """,
clients AS (SELECT client_ip, avg(ses_len) AS mean, sum(ses_len) AS total FROM sessions GROUP BY client_ip),
rows AS (
    SELECT 'top_urls' AS report, row_number() OVER (ORDER BY distinct_urls DESC, client_ip, user_session_id) AS rank,
           client_ip, user_session_id, beg_time, end_time, distinct_urls AS value FROM sessions
    UNION ALL SELECT 'top_lengths', row_number() OVER (ORDER BY ses_len DESC, client_ip, user_session_id),
           client_ip, user_session_id, beg_time, end_time, ses_len FROM sessions
    UNION ALL SELECT 'top_clients', row_number() OVER (ORDER BY total DESC, client_ip), client_ip, NULL, NULL, NULL, total FROM clients
    UNION ALL SELECT 'lengths', NULL, client_ip, user_session_id, beg_time, end_time, ses_len FROM sessions
    UNION ALL SELECT 'client_means', NULL, client_ip, NULL, NULL, NULL, mean FROM clients
    UNION ALL SELECT 'mean_length', NULL, NULL, NULL, NULL, NULL, avg(ses_len) FROM sessions
)
SELECT report, rank::INTEGER AS rank, client_ip, user_session_id, beg_time, end_time, value::DOUBLE AS value
FROM rows WHERE rank IS NULL OR rank <= 10""")
