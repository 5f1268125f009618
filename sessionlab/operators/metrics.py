"""Per-session and per-client measures built on the session labels.

Sessions are put together from runs, their pieces within a time bucket.  Bounds
and hit counts come from the runs alone.  Distinct-URL counts need the URLs, so
the URLs of each run are stored once.  Only where a session has several runs are
they moved and counted again; Spark plans that distinct count as a two-step
aggregate (by key, session and URL, then by key and session), each with map-side
partial aggregation, so one long crawler session is spread over its URLs rather
than counted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlab.functions.urls import STATIC_SUFFIXES, is_static_asset
from sessionlab.operators.sessions import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_GAP_SECONDS,
    EPOCH,
    HIT_BUCKET_SECONDS,
    RUN,
    SESSION_ID,
    _keys,
    in_runs,
    label_hits,
    label_seconds,
    number_runs,
    second_counts,
)
from sessionlab.plans.storage import stored_in_run

# Relative standard deviation of the approximate distinct count (HyperLogLog++).
APPROX_RSD = 0.05


def _bounds(epoch: str) -> list[Column]:
    return [F.min(epoch).alias("beg_time"), F.max(epoch).alias("end_time")]


def with_length(sessions: DataFrame) -> DataFrame:
    """Add ``ses_len``: last second minus first, 0 for a single hit, with no trailing timeout."""
    return sessions.withColumn("ses_len", F.col("end_time") - F.col("beg_time"))


def session_table(
    hits: DataFrame,
    keys: str | Sequence[str],
    gap: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    epoch: str = EPOCH,
    url: str | None = None,
    distinct: str = "exact",
    extra: Sequence[Column] = (),
    null_safe_keys: bool = False,
) -> DataFrame:
    """One row per session: keys, user_session_id, beg_time, end_time, ses_len, hits.

    With ``url`` set, also ``distinct_urls``: the number of distinct non-null
    values of that column in the session, ``distinct`` being ``"exact"``,
    ``"approx"`` (HyperLogLog++ at 5% relative standard deviation) or
    ``"pages"`` (exact, static assets left out).  ``extra`` adds more
    aggregate columns over the session's hits (this also needs the hits).
    """
    ks = _keys(keys)
    if not extra:
        of_runs = [F.min("beg_time").alias("beg_time"), F.max("end_time").alias("end_time"), F.sum("hits").alias("hits")]
        if url is None:
            seconds = in_runs(second_counts(hits, ks, epoch), ks, gap, bucket_seconds, epoch)
            runs = seconds.groupBy(*ks, BUCKET, RUN).agg(*_bounds(epoch), F.sum("hits").alias("hits"))
            sessions = number_runs(runs, ks, gap).groupBy(*ks, SESSION_ID).agg(*of_runs)
        else:
            rows = in_runs(hits.select(*ks, epoch, F.col(url).alias("_url")), ks, gap, min(bucket_seconds, HIT_BUCKET_SECONDS), epoch)
            pages = rows.groupBy(*ks, BUCKET, RUN, "_url").agg(*_bounds(epoch), F.count(F.lit(1)).alias("hits"))
            pages = stored_in_run(hits.sparkSession, pages, "session_table", "pages")
            urls = distinct_url_count("_url", distinct).alias("distinct_urls")
            # A run has one row per URL, so that counting rows is enough.
            runs = pages.groupBy(*ks, RUN).agg(*of_runs, urls if distinct == "approx" else F.count(counted_url("_url", distinct)).alias("distinct_urls"))
            runs = number_runs(runs, ks, gap).withColumn("_runs", F.count(F.lit(1)).over(Window.partitionBy(*ks, SESSION_ID)))
            several = label_hits(pages, runs.where("_runs > 1"), ks, RUN, null_safe_keys).groupBy(*ks, SESSION_ID).agg(*of_runs, urls)
            sessions = runs.where("_runs = 1").select(*several.columns).unionByName(several)
        return with_length(sessions).select(*ks, SESSION_ID, "beg_time", "end_time", "ses_len", "hits",
                                            *(["distinct_urls"] if url is not None else []))

    labels = label_seconds(second_counts(hits, ks, epoch), ks, gap, bucket_seconds, epoch, null_safe_keys=null_safe_keys)
    aggs: list[Column] = [*_bounds(epoch), F.count(F.lit(1)).alias("hits")]
    if url is not None:
        aggs.append(distinct_url_count(url, distinct).alias("distinct_urls"))
    aggs.extend(extra)
    labelled = label_hits(hits, labels, ks, epoch, null_safe_keys)
    out = with_length(labelled.groupBy(*ks, SESSION_ID).agg(*aggs))
    tail = (["distinct_urls"] if url is not None else []) + [
        c for c in out.columns
        if c not in {*ks, SESSION_ID, "beg_time", "end_time", "ses_len", "hits", "distinct_urls"}
    ]
    return out.select(*ks, SESSION_ID, "beg_time", "end_time", "ses_len", "hits", *tail)


def distinct_url_count(url: str, distinct: str = "exact",
                       suffixes: tuple[str, ...] = STATIC_SUFFIXES) -> Column:
    """Aggregate counting distinct non-null URLs; see :func:`session_table`."""
    if distinct == "approx":
        return F.approx_count_distinct(F.col(url), APPROX_RSD)
    return F.count_distinct(counted_url(url, distinct, suffixes))


def counted_url(url: str, distinct: str = "exact", suffixes: tuple[str, ...] = STATIC_SUFFIXES) -> Column:
    """The URL where it counts, else null: static assets don't in ``"pages"`` mode."""
    if distinct == "exact":
        return F.col(url)
    if distinct == "pages":
        return F.when(~is_static_asset(url, suffixes), F.col(url))
    raise ValueError(f"unknown distinct mode {distinct!r}")


def client_totals(sessions: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Per key: total_ses_len, the sum of its session lengths."""
    ks = _keys(keys)
    return sessions.groupBy(*ks).agg(F.sum("ses_len").alias("total_ses_len"))


def client_means(sessions: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Per key: avg_ses_len, the mean length of its sessions, zero-length ones included."""
    ks = _keys(keys)
    return sessions.groupBy(*ks).agg(F.avg("ses_len").alias("avg_ses_len"))


def overall_mean(sessions: DataFrame) -> DataFrame:
    """One row: avg_ses_len over all sessions (null when there are none) and sessions."""
    return sessions.agg(F.avg("ses_len").alias("avg_ses_len"),
                        F.count(F.lit(1)).alias("sessions"))


def client_summary(sessions: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Per key in one pass: sessions, hits, total_ses_len, avg_ses_len, max_ses_len."""
    ks = _keys(keys)
    out = sessions.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hits").alias("hits"),
        F.sum("ses_len").alias("total_ses_len"),
        F.max("ses_len").alias("max_ses_len"),
    )
    return out.select(*ks, "sessions", "hits", "total_ses_len",
                      (F.col("total_ses_len") / F.col("sessions")).alias("avg_ses_len"),
                      "max_ses_len")
