"""Each access-log job against its DuckDB reference query on the sf0.01 tables."""

from __future__ import annotations

import pytest

from sessionlab.plans import access_log as jobs
from sessionlab.plans import access_log_sql as sql
from tests.compare import assert_same_rows, register_tables

CASES = [
    ("log_filter_valid", sql.LOG_FILTER_VALID_SQL),
    ("log_parse", sql.LOG_PARSE_SQL),
    ("log_rejects", sql.LOG_REJECTS_SQL),
    ("log_dedup_redelivered", sql.LOG_DEDUP_REDELIVERED_SQL),
    ("log_ingest", sql.LOG_INGEST_SQL),
    ("late_lines", sql.LATE_LINES_SQL),
    ("redelivered_files", sql.REDELIVERED_FILES_SQL),
    ("log_file_summary", sql.LOG_FILE_SUMMARY_SQL),
    ("previous_hit", sql.PREVIOUS_HIT_SQL),
    ("hit_gap", sql.HIT_GAP_SQL),
    ("session_start_flag", sql.SESSION_START_FLAG_SQL),
    ("sessionize", sql.SESSIONIZE_SQL),
    ("returning_session_hits", sql.RETURNING_SESSION_HITS_SQL),
    ("hit_session_bounds", sql.HIT_SESSION_BOUNDS_SQL),
    ("session_bounds", sql.SESSION_BOUNDS_SQL),
    ("session_length", sql.SESSION_LENGTH_SQL),
    ("session_hit_counts", sql.SESSION_HIT_COUNTS_SQL),
    ("session_distinct_urls_exact", sql.SESSION_DISTINCT_URLS_EXACT_SQL),
    ("session_distinct_pages", sql.SESSION_DISTINCT_PAGES_SQL),
    ("avg_session_length", sql.AVG_SESSION_LENGTH_SQL),
    ("avg_session_length_by_client", sql.AVG_SESSION_LENGTH_BY_CLIENT_SQL),
    ("total_session_time_by_client", sql.TOTAL_SESSION_TIME_BY_CLIENT_SQL),
    ("client_session_summary", sql.CLIENT_SESSION_SUMMARY_SQL),
    ("top_sessions_by_urls", sql.TOP_SESSIONS_BY_URLS_SQL),
    ("top_sessions_by_length", sql.TOP_SESSIONS_BY_LENGTH_SQL),
    ("top_clients_by_time", sql.TOP_CLIENTS_BY_TIME_SQL),
    ("report_preview", sql.REPORT_PREVIEW_SQL),
    ("daily_session_summary", sql.DAILY_SESSION_SUMMARY_SQL),
    ("sessions_spanning_midnight", sql.SESSIONS_SPANNING_MIDNIGHT_SQL),
    ("nat_split_effect", sql.NAT_SPLIT_EFFECT_SQL),
    ("returning_clients", sql.RETURNING_CLIENTS_SQL),
    ("sessionize_by_ip_port", sql.SESSIONIZE_BY_IP_PORT_SQL),
    ("sessionize_by_ip_port_agent", sql.SESSIONIZE_BY_IP_PORT_AGENT_SQL),
    ("sessionize_custom_gap", sql.SESSIONIZE_CUSTOM_GAP_SQL),
    ("session_report", sql.SESSION_REPORT_SQL),
    ("session_reports", sql.SESSION_REPORTS_SQL),
    ("page_transitions", sql.PAGE_TRANSITIONS_SQL),
    ("session_length_distribution", sql.SESSION_LENGTH_DISTRIBUTION_SQL),
    ("session_entry_pages", sql.SESSION_ENTRY_PAGES_SQL),
    ("session_exit_pages", sql.SESSION_EXIT_PAGES_SQL),
    ("hourly_active_clients", sql.HOURLY_ACTIVE_CLIENTS_SQL),
    ("client_agent_mix", sql.CLIENT_AGENT_MIX_SQL),
]

ORDERED = {"ordered_hits"}


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference(spark, duck, data_root, tables, name, query):
    folder = f"{data_root}/{tables}"
    register_tables(duck, folder, ["lb_log_lines"])
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck, query, ordered=name in ORDERED)


def test_ordered_hits_order(spark, duck, sf001):
    register_tables(duck, sf001, ["lb_log_lines"])
    assert_same_rows(jobs.ordered_hits(spark, sf001), duck, sql.ORDERED_HITS_SQL, ordered=True)
