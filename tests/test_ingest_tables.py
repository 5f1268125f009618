"""The side tables of the batch ingest jobs: quarantine, counts and partitions."""

from __future__ import annotations

import os
import tempfile

from sessionlab.plans import access_log, access_log_sql, records
from sessionlab.sources.tables import log_lines, log_records
from tests.compare import assert_same_rows, register_tables


def test_log_ingest_writes_quarantine_and_counts(spark, duck, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingest"
    recs = access_log.log_ingest_to(log_lines(spark, sf001), out)
    register_tables(duck, sf001, ["lb_log_lines"])
    quarantine = spark.read.parquet(f"{out}/quarantine").select(
        "log_file", "line_no", "delivered_at", "value", "reason")
    assert_same_rows(quarantine, duck, access_log_sql.LOG_REJECTS_SQL)
    counts = spark.read.parquet(f"{out}/counts").first()
    assert counts.read == log_lines(spark, sf001).count()
    assert counts.accepted == recs.count()
    assert counts.rejected == quarantine.count()
    assert counts.dropped_copies == counts.read - counts.accepted - counts.rejected >= 0
    dates = sorted(d for d in os.listdir(f"{out}/records") if d.startswith("event_date="))
    assert dates and all(d.startswith("event_date=2026-03-0") for d in dates)


def test_records_ingest_splits_accepted_and_quarantined(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/records"
    accepted = records.records_ingest_to(log_records(spark, sf001), out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = log_records(spark, sf001).count()
    assert accepted.count() + quarantine.count() == total
    assert accepted.where("time IS NULL").count() == 0
    assert quarantine.columns == log_records(spark, sf001).columns
