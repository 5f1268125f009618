"""Reading folders of plain and gzip log files with line numbers."""

from __future__ import annotations

import gzip
import os
import tempfile

import glob

import pytest

from sessionlab.plans.access_log import text_log_session_report
from sessionlab.runtime import shared_dir
from sessionlab.sources.text_logs import read_delivered_logs, read_log_folder


def _write(folder, rel, lines, compress=False):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    if compress:
        with gzip.open(path + ".gz", "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_plain_and_gzip_files_with_split_blocks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up log lines: long enough that a plain file spans many 1 KB blocks.
    big = [f"line {i} " + "x" * (i % 50) + " café 日本" for i in range(400)]
    small = ["first", "", "third with  two spaces", ""]
    _write(folder, "a/2026/big.log", big)
    _write(folder, "a/2026/small.log", small)
    _write(folder, "b/zipped.log", big[:123], compress=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_log_folder(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = {(r.log_file, r.line_no): r.value for r in rows}
    want = {}
    for rel, lines in (("a/2026/big.log", big), ("a/2026/small.log", small), ("b/zipped.log", big[:123])):
        for i, line in enumerate(lines):
            want[(rel, i + 1)] = line
    assert len(rows) == len(want)
    assert got == want


# Made-up request lines of two clients.
LINE = ('2026-03-02T10:{:02}:00.000000Z lb-1 10.0.0.{}:40000 10.1.0.1:80 0.1 0.1 0.1 200 200 0 10 '
        '"GET https://www.example.com:443/{} HTTP/1.1" "-" - -')


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_files_with_any_name_keep_their_lines_and_names(spark, scheme):
    folder = tempfile.mkdtemp(prefix="run 100%+é-", dir="/tmp")
    names = ["with space.log", "pct%20x.log", "50%.log", "a+b.log", "día/日本.log", "a#b.log", "plain.log"]
    for i, name in enumerate(names):
        _write(folder, name, [LINE.format(i, i % 2, i), "bad", ""], compress=i % 2 == 1)
    rows = read_delivered_logs(spark, scheme + folder).collect()
    assert sorted((r.log_file, r.line_no) for r in rows) == sorted((n, k) for n in names for k in (1, 2, 3))
    assert all(r.delivered_at is not None for r in rows)
    known = set(glob.glob(f"{shared_dir(spark)}/sessionlab/session_report-*"))
    sessions = text_log_session_report(spark, scheme + folder)
    assert sorted((r.client_ip, r.hits, r.distinct_urls) for r in sessions.collect()) == [("10.0.0.0", 4, 4), ("10.0.0.1", 3, 3)]
    written, = set(glob.glob(f"{shared_dir(spark)}/sessionlab/session_report-*")) - known
    reports = {r.report: r["count"] for r in spark.read.parquet(f"{written}/reports").groupBy("report").count().collect()}
    assert reports == {"top_urls": 2, "lengths": 2, "mean_length": 1, "client_means": 2, "top_lengths": 2, "top_clients": 2}
