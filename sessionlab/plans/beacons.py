"""Jobs over front-end page-view beacons (``beacon_hits``), keyed by cookie visitor.

A beacon sent twice arrives as two identical rows with the same ``hit_id``;
it counts once.  Beacons without a visitor id cannot be followed and are left
out of visitor sessions.  A visitor keeps its cookie across address changes,
so sessions keyed by visitor do not split when the address changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlab.functions.times import epoch_seconds
from sessionlab.functions.urls import without_query
from sessionlab.operators.metrics import client_totals, session_table
from sessionlab.operators.ranking import DEFAULT_K, top_k
from sessionlab.operators.sessions import EPOCH, SESSION_ID, label_hits, label_seconds, second_counts
from sessionlab.plans.report import SessionReport
from sessionlab.plans.storage import stored_in_run
from sessionlab.sources.tables import beacons

VISITOR = "visitor_id"
DELAY_LIMIT_SECONDS = 3600


def unique_beacons(df: DataFrame) -> DataFrame:
    """One row per hit_id; repeats are equal in every column, so any copy will do."""
    return df.dropDuplicates(["hit_id"])


def visitor_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Unique beacons with a visitor id, with ``epoch_ts`` and ``url`` (page URL without query)."""
    hits = unique_beacons(beacons(spark, folder)).where(F.col(VISITOR).isNotNull())
    return hits.withColumn(EPOCH, epoch_seconds("ts")).withColumn("url", without_query("page_url"))


def beacon_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The beacons with repeats removed, written to a table and returned."""
    df = beacons(spark, folder)
    return stored_in_run(spark, unique_beacons(df).select(*df.columns), "beacon_dedup", "beacons")


def beacon_late_arrivals(spark: SparkSession, folder: str, limit: int = DELAY_LIMIT_SECONDS) -> DataFrame:
    """Beacons received more than ``limit`` seconds after their event time."""
    micros = F.unix_micros("received_at") - F.unix_micros("ts")
    delay = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    df = unique_beacons(beacons(spark, folder))
    return (df.select("hit_id", VISITOR, "ts", "received_at", delay.alias("delay_s"))
            .where(F.col("delay_s") > limit))


def visitor_report(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> SessionReport:
    """The session job keyed by visitor, with the distinct addresses of each session.

    Its stored session table holds bounds, length, beacons, distinct page
    URLs and ``ip_count``; ``top_clients_by_time()`` is the top visitors report.
    """
    hits = visitor_hits(spark, folder)
    return SessionReport(spark, hits, (VISITOR,), k=k,
                         extra=[F.count_distinct("client_ip").alias("ip_count")])


def visitor_session_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor sessions, written to a table from which the visitor reports are read."""
    return visitor_report(spark, folder).run_all()


def top_visitors_by_time(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k cookie visitors with the most total session time across address changes."""
    sessions = session_table(visitor_hits(spark, folder), [VISITOR])
    return top_k(client_totals(sessions, [VISITOR]), "total_ses_len", [VISITOR], k)


def sessionize_by_visitor_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every unique beacon with its visitor's session id."""
    hits = visitor_hits(spark, folder)
    labels = label_seconds(second_counts(hits, [VISITOR]), [VISITOR])
    return label_hits(hits, labels, [VISITOR]).select("hit_id", VISITOR, "client_ip", EPOCH, SESSION_ID)


def sessionize_by_visitor_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions keyed by visitor id and user agent; a missing agent is a key of its own."""
    keys = [VISITOR, "user_agent"]
    sessions = session_table(visitor_hits(spark, folder), keys, null_safe_keys=True)
    return sessions.select(*keys, SESSION_ID, "beg_time", "end_time", "ses_len", "hits")


def visitor_ip_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors seen under more than one address, with their sessions and split sessions."""
    hits = visitor_hits(spark, folder)
    sessions = session_table(hits, [VISITOR], extra=[F.count_distinct("client_ip").alias("ip_count")])
    per_visitor = sessions.groupBy(VISITOR).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("ip_count") > 1, 1).otherwise(0)).cast("long").alias("split_sessions"),
    )
    ips = hits.groupBy(VISITOR).agg(F.count_distinct("client_ip").alias("ips"))
    return (ips.where(F.col("ips") > 1).join(per_visitor, VISITOR)
            .select(VISITOR, "ips", "sessions", "split_sessions"))
