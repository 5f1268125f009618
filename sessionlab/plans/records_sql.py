"""Reference SQL for the split-record jobs, for DuckDB over ``lb_records`` and ``pages``."""

from __future__ import annotations

from sessionlab.functions.grammar import LOG_FIELDS
from sessionlab.functions.numbers import PLAIN_DECIMAL, PLAIN_INTEGER
from sessionlab.operators.ingest import DOUBLE_FIELDS, INT_FIELDS, LONG_FIELDS

_INSTANT = "try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%fZ')"
_URL = ("CASE WHEN len(string_split(request, ' ')) >= 2 "
        "THEN split_part(string_split(request, ' ')[2], '?', 1) END")


def _typed(c: str) -> str:
    if c == "time":
        return f"{_INSTANT.format(c=c)}::TIMESTAMPTZ AS time"
    if c in INT_FIELDS:
        return f"CASE WHEN regexp_matches({c}, '{PLAIN_INTEGER}') THEN try_cast({c} AS INTEGER) END AS {c}"
    if c in DOUBLE_FIELDS:
        return f"CASE WHEN regexp_matches({c}, '{PLAIN_DECIMAL}') THEN try_cast({c} AS DOUBLE) END AS {c}"
    if c in LONG_FIELDS:
        return f"CASE WHEN regexp_matches({c}, '{PLAIN_INTEGER}') THEN try_cast({c} AS BIGINT) END AS {c}"
    return c


_TYPED_COLUMNS = ", ".join(_typed(c) for c in LOG_FIELDS)

LOG_TYPED_VIEW_SQL = f"SELECT {_TYPED_COLUMNS} FROM lb_records"

RECORDS_INGEST_SQL = (f"SELECT {_TYPED_COLUMNS} FROM lb_records "
                      f"WHERE {_INSTANT.format(c='time')} IS NOT NULL")

EPOCH_SECONDS_SQL = f"""
SELECT time, epoch_us({_INSTANT.format(c='time')}) // 1000000 AS epoch_ts FROM lb_records"""

REQUEST_URL_SQL = f"SELECT request, {_URL} AS url FROM lb_records"

STATIC_ASSET_FLAG_SQL = f"""
SELECT url, (lower(url) LIKE '%.jpg' OR lower(url) LIKE '%.css' OR lower(url) LIKE '%.js'
             OR lower(url) LIKE '%.png') AS is_static
FROM (SELECT DISTINCT {_URL} AS url FROM lb_records) WHERE url IS NOT NULL"""

UA_FAMILY_SQL = """
SELECT ua, CASE WHEN ua LIKE '%Edg/%' THEN 'Edge' WHEN ua LIKE '%Chrome/%' THEN 'Chrome'
                WHEN ua LIKE '%Firefox/%' THEN 'Firefox' WHEN ua LIKE '%Safari/%' THEN 'Safari'
                ELSE 'Other' END AS ua_family
FROM (SELECT DISTINCT ua FROM lb_records WHERE ua IS NOT NULL)"""

PAGE_URL_WITHOUT_QUERY_SQL = "SELECT page_id, split_part(url, '?', 1) AS url_base FROM pages"

_MOBILE_SESSIONS = f"""
WITH hits AS (
    SELECT client_ip, epoch_us({_INSTANT.format(c='time')}) // 1000000 AS epoch_ts, {_URL} AS url
    FROM lb_records WHERE {_INSTANT.format(c='time')} IS NOT NULL
),
gaps AS (
    SELECT *, epoch_ts - lag(epoch_ts) OVER (PARTITION BY client_ip ORDER BY epoch_ts) AS d FROM hits
),
labelled AS (
    SELECT *, sum(CASE WHEN d IS NULL OR d >= 900 THEN 1 ELSE 0 END) OVER (
               PARTITION BY client_ip ORDER BY epoch_ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS user_session_id
    FROM gaps
),
sessions AS (
    SELECT client_ip, user_session_id, min(epoch_ts) AS beg_time, max(epoch_ts) AS end_time,
           max(epoch_ts) - min(epoch_ts) AS ses_len, count(*) AS hits, count(DISTINCT url) AS distinct_urls
    FROM labelled GROUP BY client_ip, user_session_id
)"""

MOBILE_SESSION_REPORT_SQL = _MOBILE_SESSIONS + """
SELECT client_ip, user_session_id, beg_time, end_time, ses_len, hits, distinct_urls FROM sessions"""

MOBILE_TOP_CLIENTS_BY_TIME_SQL = _MOBILE_SESSIONS + """,
totals AS (SELECT client_ip, sum(ses_len)::BIGINT AS total_ses_len FROM sessions GROUP BY client_ip)
SELECT client_ip, total_ses_len,
       row_number() OVER (ORDER BY total_ses_len DESC, client_ip NULLS FIRST)::INTEGER AS rank
FROM totals ORDER BY rank LIMIT 10"""
