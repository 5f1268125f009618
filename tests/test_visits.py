"""Paths, funnels, patterns, visitors, backends, forecasts and recommendations.

Log lines, cookies and addresses in these tests are made up.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from sessionlab.operators.nearest import nearest_in_time
from sessionlab.plans import forecasts, monitoring, visits, visits_sql as sql
from tests.compare import assert_same_rows, register_tables, rows_of_duck

T0 = 1_767_225_600  # 2026-01-01T00:00:00Z


@pytest.mark.parametrize("job,query", [
    (visits.session_paths, sql.SESSION_PATHS_SQL), (visits.log_visitor_sessions, sql.LOG_VISITOR_SESSIONS_SQL),
    (visits.checkout_funnel, sql.CHECKOUT_FUNNEL_SQL), (monitoring.backend_health, sql.BACKEND_HEALTH_SQL),
    (visits.visitor_identities, sql.VISITOR_IDENTITIES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference(spark, duck, data_root, tables, job, query):
    register_tables(duck, f"{data_root}/{tables}", ["lb_log_lines", "beacon_hits"])
    assert_same_rows(job(spark, f"{data_root}/{tables}"), duck, query)


def test_distinct_counts_are_close_and_come_from_summaries(spark, duck, sf001, tmp_path):
    register_tables(duck, sf001, ["lb_log_lines"])
    want = {(a, b): (c, u) for a, b, c, u in rows_of_duck(duck, sql.DISTINCT_COUNTS_SQL)}
    found = {(r.first_day, r.last_day): (r.clients, r.urls) for r in monitoring.distinct_counts_by_date_range(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for key in want for a, b in zip(found[key], want[key]))
    hits = spark.createDataFrame([("a", T0, None), ("a", T0 + 86_400, None), ("b", T0 + 86_400, ""), ("c", T0 + 3 * 86_400, "/")],
                                 "client_ip string, epoch_ts long, url string")
    days = monitoring.summarise_days(hits, f"{tmp_path}/days")
    first = dt.date(2026, 1, 1)
    counts = [tuple(monitoring.distinct_in_range(days, first, first + dt.timedelta(d)).first()) for d in range(4)]
    assert counts == [(1, 0), (2, 1), (2, 1), (3, 2)]
    assert tuple(monitoring.distinct_in_range(days, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first()) == (0, 0)


def test_nearest_in_time_with_ties_and_limits(spark):
    chance = random.Random(4)
    at = [chance.randrange(0, 4_000_000_000, 50_000_000) for _ in range(400)]
    rows = [(i, chance.choice(["x", "y", None]), t) for i, t in enumerate(at)]
    events = [(chance.choice(["x", "y", None]), chance.randrange(0, 4_000_000_000, 50_000_000), f"v{i}", i) for i in range(60)]
    left = spark.createDataFrame(rows, "id int, k string, us long").select("id", "k", F.timestamp_micros("us").alias("t"))
    right = spark.createDataFrame(events, "k string, us long, v string, tie int").select("k", F.timestamp_micros("us").alias("t"), "v", "tie")
    found = {r.id: r.v for r in nearest_in_time(left, right, ["k"], "t", "v", F.col("tie"), 100).collect()}
    want = {}
    for i, k, t in rows:
        near = [(abs(e - t), e, tie, v) for key, e, v, tie in events if k is not None and key == k and abs(e - t) < 100_000_000]
        want[i] = min(near)[3] if near else None
    assert found == want


def visits_of(spark, sessions, start=T0):
    """Visits of made-up sessions, given as lists of URLs, one client each."""
    rows = [(f"c{i}", 1, start + i + j, "f", j, url) for i, urls in enumerate(sessions) for j, url in enumerate(urls)]
    df = spark.createDataFrame(rows, "client_ip string, user_session_id long, epoch_ts long, log_file string, line_no long, url string")
    return df.withColumn("event_time", F.timestamp_seconds("epoch_ts"))


def test_a_very_long_path_is_kept_whole(spark):
    long = [f"/p{i}" for i in range(100_000)]
    found = visits.count_paths(visits_of(spark, [long, long[:3], [None], [None, None]])).collect()
    assert sorted((len(r.path), r.sessions, r.opening_sessions) for r in found) == [(0, 2, 2), (3, 1, 2), (100_000, 1, 2)]
    assert max(found, key=lambda r: len(r.path)).path == long


def test_patterns_equal_all_subsequences(spark):
    chance = random.Random(8)
    sessions = [[chance.choice(["/a", "/b", "/c", "/A", "", None, "/x.css"]) for _ in range(chance.randrange(1, 8))] for _ in range(120)]
    counts = {}
    for urls in sessions:
        pages = [u for u in urls if u is not None and not u.endswith(".css")]
        for pattern in {p for n in range(2, len(pages) + 1) for p in itertools.combinations(pages, n)}:
            counts[pattern] = counts.get(pattern, 0) + 1
    found = visits.frequent_patterns(visits_of(spark, sessions), 0.1, 10)
    assert {tuple(r.pattern): (r.sessions, r.share) for r in found.collect()} == {p: (n, n / 120) for p, n in counts.items() if n >= 12}
    assert visits.frequent_patterns(visits_of(spark, sessions[:5])).count() == 0


def test_persons_over_a_long_chain(spark):
    rows = [(f"v{i:03}", f"10.0.0.{(i + j) // 2}", "ua") for i in range(60) for j in (0, 1)] + [("w", "10.0.0.1", None), (None, "10.0.0.1", "ua")]
    found = visits.same_person(spark.createDataFrame(rows, "visitor_id string, client_ip string, user_agent string")).collect()
    assert {(r.visitor_id, r.person_id, r.visitor_ids) for r in found} == {(f"v{i:03}", "v000", 60) for i in range(60)} | {("w", "w", 1)}


def rmse(pairs):
    return (sum((a - b) ** 2 for a, b in pairs) / len(pairs)) ** 0.5


def test_session_lengths_are_forecast_from_the_past_alone(spark, sf001):
    hits = visits.log_hits(visits.log_lines(spark, sf001), ["client_ip"], url=False).select("client_ip", "epoch_ts")
    found = forecasts.forecast_lengths(hits)
    rows = found.collect()
    cut = hits.agg(F.max("epoch_ts")).first()[0] - 86_400
    sessions = visits.session_table(hits, ["client_ip"])
    mean = sessions.where(F.col("end_time") < cut).agg(F.avg("ses_len")).first()[0]
    assert len(rows) == sessions.where(F.col("beg_time") >= cut).count() > 0
    assert rmse([(r.ses_len, r.predicted_len) for r in rows]) < rmse([(r.ses_len, mean) for r in rows])
    # Later hits change, the latest one stays: forecasts of sessions that begin alike stay too.
    less = hits.where((F.col("epoch_ts") < cut + 1) | (F.col("epoch_ts") % 3 > 0) | (F.col("epoch_ts") == cut + 86_400))
    other = {(r.client_ip, r.beg_time): r.predicted_len for r in forecasts.forecast_lengths(less).collect()}
    same = [(r.predicted_len, other[r.client_ip, r.beg_time]) for r in rows if (r.client_ip, r.beg_time) in other]
    assert len(same) > 100 and all(a == b for a, b in same)
    assert forecasts.forecast_lengths(hits.limit(0)).count() == 0
    assert [r.predicted_len for r in forecasts.forecast_lengths(hits.limit(1)).collect()] == [0.0]


def test_load_is_forecast_from_earlier_minutes_alone(spark, sf001):
    hits = visits.log_hits(visits.log_lines(spark, sf001), ["client_ip"], url=False).select("epoch_ts")
    rows = forecasts.forecast_load(hits).orderBy("minute").collect()
    counts = {r.m: r["count"] / 60 for r in hits.groupBy(F.expr("epoch_ts div 60").alias("m")).count().collect()}
    last, first = max(counts), min(counts)
    assert [r.load for r in rows] == [counts.get(m, 0) for m in range(last - 1439, last + 1)]
    mean = sum(counts.get(m, 0) for m in range(first, last - 1439)) / (last - 1439 - first)
    before = [counts.get(m - 1, 0) for m in range(last - 1439, last + 1)]
    error = rmse([(r.load, r.predicted_load) for r in rows])
    assert error <= 1.05 * min(rmse([(r.load, mean) for r in rows]), rmse([(r.load, b) for r, b in zip(rows, before)]))
    # Without the last two hours other minutes are listed, and those in both lists keep their forecasts.
    earlier = forecasts.forecast_load(hits.where(F.col("epoch_ts") < (last - 120) * 60)).collect()
    known = {r.minute: r.predicted_load for r in rows}
    assert sum(r.minute in known for r in earlier) >= 1200
    assert all(known.get(r.minute, r.predicted_load) == r.predicted_load for r in earlier)
    assert forecasts.forecast_load(hits.limit(0)).count() == 0 and forecasts.forecast_load(hits.limit(1)).count() == 1440


def test_programs_are_told_from_people(spark, sf001):
    found = {r.client_ip: r.reason for r in monitoring.automated_clients(spark, sf001).collect()}
    assert {"100.64.12.7", "100.64.200.5"} <= found.keys() and "100.64.0.1" not in found
    # Even without a telling user agent.
    hits = visits.log_hits(visits.log_lines(spark, sf001), ["client_ip", "ua"], url=False)
    quiet = hits.withColumn("ua", F.when(F.col("ua").rlike("Bot|Monitor"), "-").otherwise(F.col("ua")))
    assert {r.client_ip for r in monitoring.programs_among(quiet).where("reason = 'steady'").collect()} == {"100.64.12.7", "100.64.200.5"}
