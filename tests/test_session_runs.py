"""Sessions put together from runs: pieces within a time bucket count once, and the log is read once."""

from __future__ import annotations

from datetime import datetime

from sessionlab.operators.metrics import session_table
from sessionlab.plans.access_log import hit_session_bounds, session_distinct_pages


def test_urls_of_a_session_count_once_across_buckets(spark):
    # Made up for the test: a null key has one session over two hours and a single hit later.
    rows = [(None, 3000, "/a"), (None, 3599, "/b.css"), (None, 3600, "/a"), (None, 4400, None), (None, 9000, "/c"), ("k", 3600, "/a.js")]
    hits = spark.createDataFrame(rows, "key string, epoch_ts long, url string")
    for mode, counts in {"exact": (2, 1, 1), "approx": (2, 1, 1), "pages": (1, 1, 0)}.items():
        found = session_table(hits, "key", url="url", distinct=mode, null_safe_keys=True).orderBy("key", "user_session_id").collect()
        assert [tuple(r) for r in found] == [
            (None, 1, 3000, 4400, 1400, 4, counts[0]), (None, 2, 9000, 9000, 0, 1, counts[1]), ("k", 1, 3600, 3600, 0, 1, counts[2])]


def test_copies_are_dropped_once(spark, tmp_path):
    # Made up for the test: the second line was delivered twice.
    line = '2026-03-02T0{}:00:00.5Z lb 10.0.0.1:80 10.1.0.1:80 0 0 0 200 200 0 9 "GET https://a.example/ HTTP/1.1" "agent" - -'
    rows = [("f", datetime(2026, 3, 9, h), n, line.format(n)) for h, n in [(1, 1), (1, 2), (2, 2)]]
    spark.createDataFrame(rows, "log_file string, delivered_at timestamp, line_no long, value string").write.parquet(f"{tmp_path}/lb_log_lines.parquet")
    for job in (hit_session_bounds, session_distinct_pages):
        found = job(spark, str(tmp_path))
        assert found.count() == 2
        assert "min_by" not in found._jdf.queryExecution().optimizedPlan().toString()
