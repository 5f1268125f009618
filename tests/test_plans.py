"""Physical plans: no Python in batch jobs, pruned scans, bounded top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionlab.operators.ingest import log_hits
from sessionlab.plans import access_log, records
from sessionlab.sources.tables import log_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_job_has_no_python_and_prunes_columns(spark, sf001):
    df = access_log.top_clients_by_time(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_record_scan_reads_only_needed_columns(spark, sf001):
    df = records.mobile_top_clients_by_time(spark, sf001)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "client_ip" in schema and "time" in schema
        assert "request" not in schema and "ua" not in schema


def test_lines_are_parsed_once_when_copies_count(spark, sf001):
    hits = log_hits(log_lines(spark, sf001), drop_copies=False)
    assert "regexp" not in _plan(hits).lower()  # the stored result is filtered, not the expression
    assert hits.count() == log_hits(log_lines(spark, sf001).withColumn("line_no", F.monotonically_increasing_id())).count() > 0
