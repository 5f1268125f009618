"""Jobs over access-log records already split into 17 text fields (``lb_records``).

These records have no line identity: identical repeated rows are separate
hits.  A row whose time is null (the loader could not split its line) or not
an ISO-8601 UTC instant is skipped by the session jobs and quarantined by the
ingest.  The client address may be null on a split row; null is then a
client of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlab.functions.agents import ua_family as agent_family
from sessionlab.functions.grammar import LOG_FIELDS
from sessionlab.functions.times import epoch_seconds_of_text, parse_instant, utc_date
from sessionlab.functions.urls import is_static_asset, without_query
from sessionlab.functions.urls import request_url as url_of_request
from sessionlab.operators.ingest import record_hits, typed_view
from sessionlab.operators.metrics import client_totals, session_table
from sessionlab.operators.ranking import DEFAULT_K, top_k
from sessionlab.operators.sessions import SESSION_ID
from sessionlab.plans.report import SessionReport
from sessionlab.plans.storage import stored, write_table
from sessionlab.runtime import run_dir
from sessionlab.sources.tables import log_records, pages

CLIENT = "client_ip"


def log_typed_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with typed instants, ports, timings, status codes and byte counts."""
    return typed_view(log_records(spark, folder))


def records_ingest_to(records: DataFrame, out: str) -> DataFrame:
    """Typed accepted records by event date and the rejected rows unchanged, under ``out``."""
    ok = parse_instant("time").isNotNull()
    accepted = typed_view(records.where(ok)).withColumn("event_date", utc_date("time"))
    back = stored(accepted, f"{out}/records", ["event_date"])
    write_table(records.where(~F.coalesce(ok, F.lit(False))), f"{out}/quarantine")
    return back.select(*LOG_FIELDS)


def records_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the split records into a new run folder; returns the typed accepted rows."""
    return records_ingest_to(log_records(spark, folder), run_dir(spark, "records_ingest"))


def epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's time text with its whole epoch seconds (null when not an instant)."""
    return log_records(spark, folder).select("time", epoch_seconds_of_text("time").alias("epoch_ts"))


def request_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's request line with its target cut before the first '?'."""
    return log_records(spark, folder).select("request", url_of_request("request").alias("url"))


def static_asset_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct URL with whether it is a static asset."""
    urls = log_records(spark, folder).select(url_of_request("request").alias("url"))
    distinct = urls.where(F.col("url").isNotNull()).distinct()
    return distinct.select("url", is_static_asset("url").alias("is_static"))


def ua_family(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct user agent with its browser family."""
    agents = log_records(spark, folder).select("ua").where(F.col("ua").isNotNull()).distinct()
    return agents.select("ua", agent_family("ua").alias("ua_family"))


def page_url_without_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL cut before its first '?'."""
    return pages(spark, folder).select("page_id", without_query("url").alias("url_base"))


def mobile_report(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> SessionReport:
    """The session job over the split records, keyed by client address."""
    hits = record_hits(log_records(spark, folder)).select(CLIENT, "epoch_ts", "url")
    return SessionReport(spark, hits, (CLIENT,), k=k, null_safe_keys=True)


def mobile_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the split records; the six reports derive from this stored table."""
    report = mobile_report(spark, folder)
    return report.run_all().select(CLIENT, SESSION_ID, "beg_time", "end_time", "ses_len", "hits",
                               "distinct_urls")


def mobile_top_clients_by_time(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k clients of the split records with the most total session time."""
    hits = record_hits(log_records(spark, folder), with_url=False).select(CLIENT, "epoch_ts")
    sessions = session_table(hits, [CLIENT], null_safe_keys=True)
    return top_k(client_totals(sessions, [CLIENT]), "total_ses_len", [CLIENT], k)
