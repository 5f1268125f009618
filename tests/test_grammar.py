"""Log grammar, field split, instants and URL rules on hand-made lines.

The lines below are made up for the test; addresses and hosts are examples.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlab.functions import is_static_asset, request_url, ua_family, without_query
from sessionlab.functions.grammar import LOG_FIELDS
from sessionlab.operators.ingest import log_hits, rejected_lines, split_lines, valid_lines

BASE = ('2024-01-01T00:00:00.000000Z lb-1 10.0.0.1:40000 10.1.0.1:80 0.00002 0.025 0.00003 200 200 0 10 '
        '"GET https://shop.example.com:443/x?q=1 HTTP/1.1" "Mozilla/5.0 Firefox/39.0" AES128-SHA TLSv1.2')

ACCEPTED = {
    "base": BASE,
    "ipv6": BASE.replace("10.0.0.1:40000", "2001:db8::1:40000"),
    "timings": BASE.replace("0.00002 0.025 0.00003", "-1 -1 -1"),
    "tls": BASE.replace("AES128-SHA TLSv1.2", "- -"),
    "dash_request": BASE.replace('"GET https://shop.example.com:443/x?q=1 HTTP/1.1"', '"- - - "'),
    "empty_request": BASE.replace('"GET https://shop.example.com:443/x?q=1 HTTP/1.1"', '""'),
    "lone_query": BASE.replace("https://shop.example.com:443/x?q=1", "?"),
}
TIME_REJECTED = {
    "junk_time": BASE.replace("2024-01-01T00:00:00.000000Z", "junk"),
    "month13": BASE.replace("2024-01-01", "2024-13-01"),
    "dash_time": BASE.replace("2024-01-01T00:00:00.000000Z", "-"),
}
GRAMMAR_REJECTED = {
    "dash_backend": BASE.replace("10.1.0.1:80", "-"),
    "quote_in_agent": BASE.replace("Mozilla/5.0 Firefox/39.0", 'Mozilla/5.0 "x" Firefox/39.0'),
    "trailing_space": BASE + " ",
    "extra_token": BASE + " extra",
    "empty": "",
    "cut": BASE[:60],
}


def _lines(spark, cases):
    rows = [(name, None, i + 1, v) for i, (name, v) in enumerate(cases.items())]
    return spark.createDataFrame(rows, "log_file string, delivered_at timestamp, line_no long, value string") \
        .withColumn("delivered_at", F.current_timestamp())


def test_grammar_accepts_and_rejects(spark):
    every = {**ACCEPTED, **TIME_REJECTED, **GRAMMAR_REJECTED}
    lines = _lines(spark, every)
    kept = {r.log_file for r in valid_lines(lines).collect()}
    assert kept == set(ACCEPTED) | set(TIME_REJECTED)
    reasons = {r.log_file: r.reason for r in rejected_lines(lines).collect()}
    assert reasons == {**{k: "time" for k in TIME_REJECTED}, **{k: "grammar" for k in GRAMMAR_REJECTED}}


def test_split_fields(spark):
    lines = _lines(spark, ACCEPTED)
    rows = {r.log_file: r for r in split_lines(valid_lines(lines), LOG_FIELDS, keep=["log_file"]).collect()}
    base = rows["base"]
    assert (base.time, base.client_ip, base.client_port, base.backend_ip, base.backend_port) == (
        "2024-01-01T00:00:00.000000Z", "10.0.0.1", "40000", "10.1.0.1", "80")
    assert base.request == "GET https://shop.example.com:443/x?q=1 HTTP/1.1"
    assert base.ua == "Mozilla/5.0 Firefox/39.0"
    assert (rows["ipv6"].client_ip, rows["ipv6"].client_port) == ("2001:db8::1", "40000")
    assert rows["timings"].req_time == "-1"
    assert (rows["tls"].ssl_cipher, rows["tls"].ssl_protocol) == ("-", "-")
    assert rows["empty_request"].request == ""


def test_hits_epoch_and_url(spark):
    hits = {r.log_file: r for r in log_hits(_lines(spark, ACCEPTED | TIME_REJECTED)).collect()}
    assert set(hits) == set(ACCEPTED)
    assert hits["base"].epoch_ts == 1704067200
    assert hits["base"].url == "https://shop.example.com:443/x"
    assert hits["dash_request"].url == "-"
    assert hits["empty_request"].url is None
    assert hits["lone_query"].url == ""


@pytest.mark.parametrize("request_line,url", [
    ("GET https://h:443/a/b?x=1#f HTTP/1.1", "https://h:443/a/b"),
    ("GET https://h:443/Shop/Cart#reviews HTTP/1.1", "https://h:443/Shop/Cart#reviews"),
    ("GET /caf%C3%A9 HTTP/1.1", "/caf%C3%A9"),
    ("GET ?only HTTP/1.1", ""),
    ("- - - ", "-"),
    ("GET", None),
    ("", None),
    (None, None),
])
def test_request_url(spark, request_line, url):
    df = spark.createDataFrame([(request_line,)], "r string")
    assert df.select(request_url("r")).first()[0] == url


def test_static_assets_and_agents(spark):
    urls = ["/a.jpg", "/a.JPG", "/b.Png", "/c.css", "/d.js", "/e.jpeg", "/f.svg", "/g.js#x", "/h", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(is_static_asset("u")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, None]
    agents = {
        "Mozilla/5.0 Chrome/117.0 Safari/537.36 Edg/117.0": "Edge",
        "Mozilla/5.0 Chrome/117.0 Safari/537.36": "Chrome",
        "Mozilla/5.0 Gecko/20100101 Firefox/113.0": "Firefox",
        "Mozilla/5.0 Version/17.1 Safari/604.1": "Safari",
        "curl/8.6.0": "Other",
        "-": "Other",
    }
    df = spark.createDataFrame([(a,) for a in agents], "ua string")
    assert {r.ua: r.f for r in df.select("ua", ua_family("ua").alias("f")).collect()} == agents


def test_without_query(spark):
    df = spark.createDataFrame([("https://x/p?q#f",), ("https://x/p#f",), (None,)], "u string")
    assert [r[0] for r in df.select(without_query("u")).collect()] == ["https://x/p", "https://x/p#f", None]
