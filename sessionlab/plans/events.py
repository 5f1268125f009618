"""Jobs over a generic table of timestamped events (``events``), keyed by user.

Each row is a hit; ``ts`` is a zone-less timestamp read as UTC.  A row
without a time cannot be placed in a session and is skipped; a null user is a
key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlab.functions.times import as_instant, epoch_seconds
from sessionlab.operators.metrics import client_totals, session_table
from sessionlab.operators.ranking import DEFAULT_K, top_k
from sessionlab.operators.sessions import EPOCH, SESSION_ID
from sessionlab.sources.tables import events

USER = "user_id"


def event_hits(df: DataFrame, time_col: str = "ts") -> DataFrame:
    """Events with a time, with ``epoch_ts`` in whole UTC seconds."""
    instant = as_instant(time_col, df.schema[time_col].dataType)
    return df.withColumn(EPOCH, epoch_seconds(instant)).where(F.col(EPOCH).isNotNull())


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each user: bounds, length and hits."""
    hits = event_hits(events(spark, folder)).select(USER, EPOCH)
    return session_table(hits, [USER], null_safe_keys=True)


def events_sessionize_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user session at 900 seconds of inactivity."""
    return user_sessions(spark, folder).select(USER, SESSION_ID, "beg_time", "end_time", "ses_len", "hits")


def events_top_users_by_time(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k users with the most total session time."""
    return top_k(client_totals(user_sessions(spark, folder), [USER]), "total_ses_len", [USER], k)
