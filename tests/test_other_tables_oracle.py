"""Jobs over split records, beacons, events and pages against their DuckDB reference queries."""

from __future__ import annotations

import pytest

from sessionlab.plans import beacons, beacons_sql, events, events_sql, records, records_sql
from tests.compare import assert_same_rows, register_tables

TABLES = ["lb_records", "beacon_hits", "events", "pages"]

CASES = [
    (records, "log_typed_view", records_sql.LOG_TYPED_VIEW_SQL),
    (records, "records_ingest", records_sql.RECORDS_INGEST_SQL),
    (records, "epoch_seconds", records_sql.EPOCH_SECONDS_SQL),
    (records, "request_url", records_sql.REQUEST_URL_SQL),
    (records, "static_asset_flag", records_sql.STATIC_ASSET_FLAG_SQL),
    (records, "ua_family", records_sql.UA_FAMILY_SQL),
    (records, "page_url_without_query", records_sql.PAGE_URL_WITHOUT_QUERY_SQL),
    (records, "mobile_session_report", records_sql.MOBILE_SESSION_REPORT_SQL),
    (records, "mobile_top_clients_by_time", records_sql.MOBILE_TOP_CLIENTS_BY_TIME_SQL),
    (beacons, "beacon_dedup", beacons_sql.BEACON_DEDUP_SQL),
    (beacons, "beacon_late_arrivals", beacons_sql.BEACON_LATE_ARRIVALS_SQL),
    (beacons, "visitor_session_report", beacons_sql.VISITOR_SESSION_REPORT_SQL),
    (beacons, "top_visitors_by_time", beacons_sql.TOP_VISITORS_BY_TIME_SQL),
    (beacons, "sessionize_by_visitor_id", beacons_sql.SESSIONIZE_BY_VISITOR_ID_SQL),
    (beacons, "sessionize_by_visitor_agent", beacons_sql.SESSIONIZE_BY_VISITOR_AGENT_SQL),
    (beacons, "visitor_ip_changes", beacons_sql.VISITOR_IP_CHANGES_SQL),
    (events, "events_sessionize_by_user", events_sql.EVENTS_SESSIONIZE_BY_USER_SQL),
    (events, "events_top_users_by_time", events_sql.EVENTS_TOP_USERS_BY_TIME_SQL),
]


@pytest.mark.parametrize("module,name,query", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference(spark, duck, data_root, tables, module, name, query):
    folder = f"{data_root}/{tables}"
    register_tables(duck, folder, TABLES)
    df = getattr(module, name)(spark, folder)
    assert_same_rows(df, duck, query)
