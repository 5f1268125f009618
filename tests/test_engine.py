"""The session engine: boundary cases, and laws that must hold on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlab.functions.times import epoch_seconds, parse_instant
from sessionlab.functions.urls import without_query
from sessionlab.operators.metrics import client_means, client_totals, overall_mean, session_table
from sessionlab.operators.sessions import hit_sequence, label_hits, label_seconds, second_counts
from sessionlab.plans.access_log import client_hits

# Made-up hits: (client, time on 2024-01-01 UTC, target).
BOUNDARY_HITS = [
    ("a", "00:00:00.900000", "/x?q=1"),
    ("a", "00:14:59.000000", "/x?q=2"),
    ("a", "00:29:59.000000", "/y"),
    ("a", "00:29:59.000000", "/y"),
    ("a", "00:30:09.000000", "/app.js"),
    ("b", "00:00:00.900000", "/x"),
    ("b", "00:15:00.100000", "/x"),
    ("c", "00:00:00.000000", "/x"),
    ("c", "00:10:00.000000", "/x#top"),
    ("c", "00:20:00.000000", "/X"),
]


@pytest.fixture()
def boundary(spark):
    rows = [(c, f"2024-01-01T{t}Z", u, i) for i, (c, t, u) in enumerate(BOUNDARY_HITS)]
    df = spark.createDataFrame(rows, "client_ip string, time string, target string, line_no long")
    df = df.withColumn("event_time", parse_instant("time"))
    return df.withColumn("epoch_ts", epoch_seconds("event_time")).withColumn("url", without_query("target"))


@pytest.mark.parametrize("bucket", [60, 600, 86_400])
def test_boundary_sessions(boundary, bucket):
    sessions = session_table(boundary, ["client_ip"], bucket_seconds=bucket, url="url")
    got = {(r.client_ip, r.user_session_id): (r.ses_len, r.hits, r.distinct_urls) for r in sessions.collect()}
    assert got == {("a", 1): (899, 2, 1), ("a", 2): (10, 3, 2), ("b", 1): (0, 1, 1),
                   ("b", 2): (0, 1, 1), ("c", 1): (1200, 3, 3)}
    pages = session_table(boundary, ["client_ip"], bucket_seconds=bucket, url="url", distinct="pages")
    assert {(r.client_ip, r.user_session_id): r.distinct_urls for r in pages.collect()} == {
        ("a", 1): 1, ("a", 2): 1, ("b", 1): 1, ("b", 2): 1, ("c", 1): 3}
    assert overall_mean(sessions).first().avg_ses_len == pytest.approx(421.8)
    means = {r.client_ip: r.avg_ses_len for r in client_means(sessions, ["client_ip"]).collect()}
    assert means == {"a": 454.5, "b": 0.0, "c": 1200.0}
    totals = {r.client_ip: r.total_ses_len for r in client_totals(sessions, ["client_ip"]).collect()}
    assert totals == {"a": 909, "b": 0, "c": 1200}


def test_boundary_hit_view(boundary):
    view = hit_sequence(boundary, ["client_ip"], ["event_time", "line_no"], bucket_seconds=600,
                        previous_of="time")
    rows = {r.line_no: r for r in view.collect()}
    assert rows[0].diff_ses is None and rows[0].session == 1 and rows[0].previous_time is None
    assert (rows[1].diff_ses, rows[1].session) == (899, 0)
    assert (rows[2].diff_ses, rows[2].session, rows[2].user_session_id) == (900, 1, 2)
    assert (rows[3].diff_ses, rows[3].session, rows[3].user_session_id) == (0, 0, 2)
    assert rows[3].previous_time == rows[2].time
    assert (rows[6].diff_ses, rows[6].session) == (900, 1)
    assert rows[9].previous_time == "2024-01-01T00:10:00.000000Z"


@pytest.fixture(scope="module")
def real_hits(spark, sf001):
    return client_hits(spark, sf001, ["client_ip", "client_port"]).cache()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bucket_size_does_not_change_sessions(real_hits):
    want = _rows(session_table(real_hits, ["client_ip"], url="url"))
    for bucket in (97, 900, 3600):
        assert _rows(session_table(real_hits, ["client_ip"], bucket_seconds=bucket, url="url")) == want


def test_input_order_and_partitioning_do_not_matter(real_hits):
    want = _rows(session_table(real_hits, ["client_ip"]))
    shuffled = real_hits.repartition(13).orderBy(F.rand(7))
    assert _rows(session_table(shuffled, ["client_ip"])) == want
    assert _rows(session_table(real_hits.coalesce(1), ["client_ip"])) == want


def test_ids_dense_and_hits_preserved(real_hits):
    sessions = session_table(real_hits, ["client_ip"])
    per_client = sessions.groupBy("client_ip").agg(F.max("user_session_id").alias("m"),
                                                    F.count("*").alias("n"),
                                                    F.min("user_session_id").alias("lo"))
    assert per_client.where((F.col("m") != F.col("n")) | (F.col("lo") != 1)).count() == 0
    assert sessions.agg(F.sum("hits")).first()[0] == real_hits.count()


def test_sessions_do_not_overlap_and_respect_gap(real_hits):
    sessions = session_table(real_hits, ["client_ip"]).alias("s")
    nxt = sessions.select("client_ip", (F.col("user_session_id") - 1).alias("user_session_id"),
                          F.col("beg_time").alias("next_beg"))
    joined = sessions.join(nxt, ["client_ip", "user_session_id"])
    assert joined.where(F.col("next_beg") - F.col("end_time") < 900).count() == 0


def test_repeated_line_changes_no_session(real_hits):
    sessions = session_table(real_hits, ["client_ip"])
    doubled = real_hits.unionByName(real_hits.limit(50))
    again = session_table(doubled, ["client_ip"])
    assert _rows(again.drop("hits")) == _rows(sessions.drop("hits"))


def test_larger_gap_never_adds_sessions(real_hits):
    n900 = session_table(real_hits, ["client_ip"]).count()
    n1800 = session_table(real_hits, ["client_ip"], gap=1800).count()
    assert n1800 <= n900


def test_null_keys_form_their_own_group(spark):
    rows = [(None, 100), (None, 200), (None, 5000), ("k", 100), ("", 100)]
    hits = spark.createDataFrame(rows, "key string, epoch_ts long")
    labels = label_seconds(second_counts(hits, ["key"]), ["key"], null_safe_keys=True)
    got = {(r.key, r.epoch_ts, r.user_session_id)
           for r in label_hits(hits, labels, ["key"], null_safe_keys=True).collect()}
    assert got == {(None, 100, 1), (None, 200, 1), (None, 5000, 2), ("k", 100, 1), ("", 100, 1)}


def test_invalid_parameters(real_hits):
    with pytest.raises(ValueError):
        label_seconds(second_counts(real_hits, ["client_ip"]), ["client_ip"], gap=0)
