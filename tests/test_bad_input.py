"""Inputs that no job may fail on, with expected rows written by hand."""

from __future__ import annotations

import gzip
from datetime import datetime

from pyspark.sql import functions as F

from sessionlab.functions.grammar import LOG_FIELDS, is_well_formed
from sessionlab.functions.times import epoch_seconds_of_text
from sessionlab.plans.access_log import log_ingest_to, session_report_from_lines
from sessionlab.plans.records import records_ingest_to
from sessionlab.sources.text_logs import read_delivered_logs

# Made up for the test.
LINE = ('2026-03-02T00:00:{:02d}.5Z lb 10.0.0.1:80 10.1.0.1:80 0 0 0 200 200 0 9 '
        '"GET https://a.example:443/{} HTTP/1.1" "agent" - -')


def test_line_breaks_at_the_end_are_rejected(spark):
    rows = spark.createDataFrame([(LINE.format(1, "x") + end,) for end in ("", "\r", "\n", "\r\n")], "value string")
    assert [r[0] for r in rows.select(is_well_formed("value")).collect()] == [True, False, False, False]


def test_offsets_and_fractions(spark):
    texts = ["1970-01-01T00:00:07Z", "1970-01-01T00:00:07.123456789+00:00", "1970-01-01T00:00:07+05", "-"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(epoch_seconds_of_text("t")).collect()] == [7, 7, None, None]


def test_ingests_without_an_accepted_row_return_empty_tables(spark, tmp_path):
    lines = spark.createDataFrame([("f", datetime(2026, 1, 1), 1, "junk")],
                                  "log_file string, delivered_at timestamp, line_no long, value string")
    assert log_ingest_to(lines, f"{tmp_path}/lines").count() == 0
    assert spark.read.parquet(f"{tmp_path}/lines/quarantine").count() == 1
    records = spark.createDataFrame([tuple([None] * 17)], ", ".join(f"{n} string" for n in LOG_FIELDS))
    assert records_ingest_to(records, f"{tmp_path}/records").count() == 0


def test_text_logs_give_sessions_and_six_reports(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "a.log").write_text("\n".join(LINE.format(s, s) for s in (1, 4)) + "\njunk\n")
    (logs / "b.log.gz").write_bytes(gzip.compress((LINE.format(11, 1) + "\n").encode()))
    report = session_report_from_lines(read_delivered_logs(spark, str(logs)), folder=f"{tmp_path}/out")
    found = report.run_all().select("hits", "ses_len", "distinct_urls").collect()
    assert [tuple(r) for r in found] == [(3, 10, 2)]
    read = {name: spark.read.parquet(f"{tmp_path}/out/{name}") for name in report.reports()}
    assert {name: df.count() for name, df in read.items()} == dict.fromkeys(read, 1) and len(read) == 6
    assert read["top_clients_by_time"].select(F.max("total_ses_len")).first()[0] == 10
