"""Reference SQL for the jobs over visits, visitors and backends, for DuckDB over the same tables."""

from __future__ import annotations

from sessionlab.plans.access_log_sql import HITS_CTE, _sessions_cte, _with

SESSION_PATHS_SQL = _with(HITS_CTE + _sessions_cte(), """,
firsts AS (
    SELECT client_ip, user_session_id, url, min((event_time, log_file, line_no)) AS first
    FROM labelled GROUP BY ALL
),
paths AS (
    SELECT coalesce(list(url ORDER BY first) FILTER (WHERE url IS NOT NULL), []) AS path
    FROM firsts GROUP BY client_ip, user_session_id
),
counted AS (SELECT path, count(*) AS sessions FROM paths GROUP BY path)
SELECT path, sessions, sum(sessions) OVER (PARTITION BY path[1:3])::BIGINT AS opening_sessions FROM counted""")

# Every hit against every beacon of its address.
LOG_VISITOR_SESSIONS_SQL = _with(HITS_CTE + """,
near AS (
    SELECT h.log_file, h.line_no, b.visitor_id
    FROM hits h JOIN beacon_hits b ON b.client_ip = h.client_ip AND b.visitor_id IS NOT NULL
         AND abs(epoch_us(b.ts::TIMESTAMP) - epoch_us(h.event_time)) < 900000000
    QUALIFY row_number() OVER (PARTITION BY h.log_file, h.line_no
        ORDER BY abs(epoch_us(b.ts::TIMESTAMP) - epoch_us(h.event_time)), b.ts, b.hit_id) = 1
),
named AS (
    SELECT h.*, coalesce('visitor:' || n.visitor_id, 'address:' || h.client_ip) AS visitor
    FROM hits h LEFT JOIN near n USING (log_file, line_no)
)""" + _sessions_cte("visitor", source="named"), """,
addresses AS (SELECT visitor, user_session_id, count(DISTINCT client_ip) AS ips FROM labelled GROUP BY ALL)
SELECT visitor, user_session_id, beg_time, end_time, ses_len, hits, ips FROM sessions JOIN addresses USING (visitor, user_session_id)""")

CHECKOUT_FUNNEL_SQL = _with(HITS_CTE + _sessions_cte(), """,
placed AS (
    SELECT client_ip, user_session_id, url,
           row_number() OVER (PARTITION BY client_ip, user_session_id ORDER BY event_time, log_file, line_no) AS place
    FROM labelled
),
one AS (SELECT client_ip, user_session_id, min(place) AS p FROM placed WHERE contains(lower(url), '/shop/product/') GROUP BY ALL),
two AS (SELECT s.client_ip, s.user_session_id, min(place) AS p FROM placed s JOIN one USING (client_ip, user_session_id)
        WHERE place > p AND contains(lower(url), '/shop/cart') GROUP BY ALL),
three AS (SELECT s.client_ip, s.user_session_id, min(place) AS p FROM placed s JOIN two USING (client_ip, user_session_id)
          WHERE place > p AND contains(lower(url), '/checkout') GROUP BY ALL),
days AS (
    SELECT make_date((beg_time // 86400)::INTEGER) AS day, count(*) AS s0, count(one.p) AS s1, count(two.p) AS s2, count(three.p) AS s3
    FROM sessions LEFT JOIN one USING (client_ip, user_session_id) LEFT JOIN two USING (client_ip, user_session_id)
         LEFT JOIN three USING (client_ip, user_session_id)
    GROUP BY 1
)
SELECT day, 1::INTEGER AS step, '/shop/product/' AS page, s1 AS sessions, s1 / s0 AS share FROM days
UNION ALL SELECT day, 2, '/shop/cart', s2, CASE WHEN s1 > 0 THEN s2 / s1 END FROM days
UNION ALL SELECT day, 3, '/checkout', s3, CASE WHEN s2 > 0 THEN s3 / s2 END FROM days""")

BACKEND_HEALTH_SQL = """
WITH parts AS (
    SELECT log_file, line_no, delivered_at,
           regexp_extract(value, '^(\\S+) (\\S+) \\S+:\\S+ (-|\\S+:\\S+) (\\S+) (\\S+) (\\S+) (\\S+) \\S+ \\S+ \\S+ "[^"]*" "[^"]*" \\S+ \\S+$',
                          ['time', 'elb', 'backend', 'a', 'b', 'c', 'status']) AS f
    FROM lb_log_lines
),
requests AS (
    SELECT f.elb AS elb, f.backend AS backend, f.status AS status, try_strptime(f.time, '%Y-%m-%dT%H:%M:%S.%fZ') AS t,
           CASE WHEN regexp_full_match(f.a, '[0-9]+(\\.[0-9]+)?') AND regexp_full_match(f.b, '[0-9]+(\\.[0-9]+)?')
                     AND regexp_full_match(f.c, '[0-9]+(\\.[0-9]+)?') THEN f.a::DOUBLE + f.b::DOUBLE + f.c::DOUBLE END AS latency
    FROM parts WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_file, line_no ORDER BY delivered_at) = 1
),
ranked AS (
    SELECT *, date_trunc('hour', t) AS hour,
           row_number() OVER (PARTITION BY elb, backend, date_trunc('hour', t) ORDER BY latency NULLS LAST) AS place,
           count(latency) OVER (PARTITION BY elb, backend, date_trunc('hour', t)) AS timed
    FROM requests
)
SELECT elb, backend, hour, count(*) AS requests, count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]')) AS failed,
       min(latency) FILTER (WHERE place * 100 >= timed * 50) AS p50, min(latency) FILTER (WHERE place * 100 >= timed * 95) AS p95,
       min(latency) FILTER (WHERE place * 100 >= timed * 99) AS p99
FROM ranked GROUP BY elb, backend, hour"""

# Persons by walking the links from every visitor.
VISITOR_IDENTITIES_SQL = """
WITH RECURSIVE places AS (
    SELECT DISTINCT visitor_id, client_ip, user_agent FROM beacon_hits WHERE visitor_id IS NOT NULL AND user_agent IS NOT NULL
),
links AS (SELECT DISTINCT a.visitor_id AS a, b.visitor_id AS b FROM places a JOIN places b USING (client_ip, user_agent)),
reached(visitor_id, other) AS (
    SELECT DISTINCT visitor_id, visitor_id FROM beacon_hits WHERE visitor_id IS NOT NULL
    UNION SELECT r.visitor_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT visitor_id, min(other) AS person_id, count(*) AS visitor_ids FROM reached GROUP BY visitor_id"""

DISTINCT_COUNTS_SQL = _with(HITS_CTE, """,
dated AS (SELECT make_date((epoch_ts // 86400)::INTEGER) AS day, client_ip, url FROM hits),
days AS (SELECT DISTINCT day FROM dated)
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT client_ip) AS clients, count(DISTINCT url) AS urls
FROM days a JOIN days b ON a.day <= b.day JOIN dated d ON d.day BETWEEN a.day AND b.day GROUP BY 1, 2""")
