"""Jobs over raw access-log lines (``lb_log_lines``), one function per report.

Every job takes a SparkSession and the folder holding the tables and returns
a DataFrame.  Hits are the lines that match the log grammar and whose time is
an ISO-8601 UTC instant; copies of a line from a second delivery of its file
(equal ``log_file`` and ``line_no``) count once; the client is token 3 before
its last colon, exact text; times are floored to epoch seconds.  A hit opens
a session when it is the client's first or comes at least ``gap`` (900)
seconds after the previous one; hits in the same second share a session.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlab.functions.agents import ua_family
from sessionlab.functions.grammar import LOG_FIELDS, is_well_formed, token
from sessionlab.functions.times import parse_instant, utc_date, utc_date_of_seconds
from sessionlab.functions.urls import is_static_asset
from sessionlab.operators.ingest import (
    DELIVERED,
    LINE_ID,
    accepted_records,
    classified_lines,
    earliest_copy,
    log_hits,
    rejected_lines,
    rejects_of,
    split_lines,
    valid_lines,
)
from sessionlab.operators.metrics import (
    client_means,
    client_summary,
    client_totals,
    overall_mean,
    session_table,
)
from sessionlab.operators.ranking import DEFAULT_K, first_n, top_k
from sessionlab.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_GAP_SECONDS,
    EPOCH,
    PREV_EPOCH,
    RUN,
    SESSION_ID,
    hit_sequence,
    in_runs,
    label_hits,
    label_seconds,
    number_runs,
    second_counts,
)
from sessionlab.plans.report import PREVIEW_ROWS, SessionReport
from sessionlab.plans.storage import stored, stored_in_run, write_table
from sessionlab.runtime import run_dir
from sessionlab.sources.tables import log_lines
from sessionlab.sources.text_logs import read_log_lines

CLIENT = "client_ip"
HIT_ORDER = ("event_time", "log_file", "line_no")
LATENESS_LIMIT_SECONDS = 3600
CUSTOM_GAP_SECONDS = 1800
MIN_RETURNING_SESSION = 2
SESSION_KEY = (CLIENT, SESSION_ID)


def floor_div(value, unit: int):
    """Integer division rounding down, exact for 64-bit values."""
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def client_hits(spark: SparkSession, folder: str, fields: Sequence[str] = (CLIENT,),
                url: bool = True, instant: bool = False) -> DataFrame:
    """Accepted, de-duplicated hits of the raw log with the requested fields."""
    return log_hits(log_lines(spark, folder), fields, url=url, instant=instant)


def client_sessions(spark: SparkSession, folder: str, keys: Sequence[str] = (CLIENT,),
                    gap: int = DEFAULT_GAP_SECONDS, url: bool = False,
                    distinct: str = "exact") -> DataFrame:
    """One row per session of the raw log keyed by ``keys`` (hits, bounds, length[, urls])."""
    hits = client_hits(spark, folder, list(keys), url=url)
    return session_table(hits, list(keys), gap, DEFAULT_BUCKET_SECONDS,
                         url="url" if url else None, distinct=distinct)


# ---- lines: validation, splitting, copies, quarantine ----------------------------------


def log_filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Lines matching the log grammar, copies included, columns unchanged."""
    return valid_lines(log_lines(spark, folder))


def log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines split into the 17 text fields, with their line identity."""
    return split_lines(valid_lines(log_lines(spark, folder)), LOG_FIELDS, keep=[*LINE_ID, DELIVERED])


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines failing the grammar ('grammar') or whose time is not an instant ('time').

    The rejects are written to a quarantine table, which is returned.
    """
    rejects = rejected_lines(log_lines(spark, folder)).select(*LINE_ID, DELIVERED, "value", "reason")
    return stored_in_run(spark, rejects, "log_rejects", "quarantine")


def log_dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (log_file, line_no) from its earliest delivery, written to a table."""
    lines = log_lines(spark, folder)
    return stored_in_run(spark, earliest_copy(lines).select(*lines.columns),
                         "log_dedup_redelivered", "lines")


def ingest_counts(lines: DataFrame, records: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row: rows read, records accepted, rows rejected and accepted copies dropped."""
    read, accepted, rejected = lines.count(), records.count(), quarantine.count()
    return lines.sparkSession.createDataFrame(
        [(read, accepted, rejected, read - accepted - rejected)],
        "read bigint, accepted bigint, rejected bigint, dropped_copies bigint",
    )


def log_ingest_to(lines: DataFrame, out: str) -> DataFrame:
    """Ingest ``lines`` into ``out``: records by event date, quarantine and counts.

    The raw lines are read and parsed once, into a table that both outputs are
    written from.  Returns the stored records table.
    """
    parsed = stored(classified_lines(lines), f"{out}/parsed")
    records = accepted_records(parsed).withColumn("event_date", utc_date("event_time"))
    stored_records = stored(records, f"{out}/records", ["event_date"])
    counts = ingest_counts(parsed, stored_records, stored(rejects_of(parsed), f"{out}/quarantine"))
    write_table(counts, f"{out}/counts")
    return stored_records.select(*LINE_ID, DELIVERED, *LOG_FIELDS, "event_time")


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest of the raw log into a new run folder; returns the records."""
    return log_ingest_to(log_lines(spark, folder), run_dir(spark, "log_ingest"))


# ---- delivery and lateness ----------------------------------------------------------------


def late_lines(spark: SparkSession, folder: str, limit: int = LATENESS_LIMIT_SECONDS) -> DataFrame:
    """Hits delivered more than ``limit`` seconds after their event time (earliest delivery)."""
    hits = client_hits(spark, folder, (), url=False, instant=True)
    delay = floor_div(F.unix_micros(DELIVERED) - F.unix_micros("event_time"), 1_000_000)
    return (hits.select(*LINE_ID, "event_time", DELIVERED, delay.alias("lateness_s"))
            .where(F.col("lateness_s") > limit))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, with first and last delivery and their line count."""
    out = log_lines(spark, folder).groupBy("log_file").agg(
        F.count_distinct(DELIVERED).alias("deliveries"),
        F.min(DELIVERED).alias("first_delivered"),
        F.max(DELIVERED).alias("last_delivered"),
        F.count_distinct("line_no").alias("lines"),
    )
    return out.where(F.col("deliveries") > 1)


def log_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, accepted, rejected, event-time range, deliveries."""
    lines = log_lines(spark, folder)
    time_text = token("value", 0)
    per_line = lines.select(
        "log_file", "line_no", DELIVERED,
        F.when(is_well_formed("value"), parse_instant(time_text)).alias("_t"),
    )
    # Copies of a line are equal, so each line's instant is taken once (from its earliest copy).
    one_copy = per_line.groupBy("log_file", "line_no").agg(F.min_by("_t", DELIVERED).alias("_t"))
    files = one_copy.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_t").alias("accepted"),
        F.min("_t").alias("first_time"),
        F.max("_t").alias("last_time"),
    )
    deliveries = per_line.groupBy("log_file").agg(
        F.min(DELIVERED).alias("first_delivered"),
        F.count_distinct(DELIVERED).alias("deliveries"),
    )
    return files.join(deliveries, "log_file").select(
        "log_file", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"),
        "first_time", "last_time", "first_delivered", "deliveries",
    )


# ---- per-hit session views ----------------------------------------------------------------


def ordered_hit_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with its previous hit's time, gap, start flag, session id and url."""
    hits = client_hits(spark, folder, [CLIENT, "time"], instant=True)
    return hit_sequence(hits, [CLIENT], HIT_ORDER, previous_of="time")


def previous_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Each hit with ``previous_ts``, the time text of the client's previous hit."""
    view = ordered_hit_view(spark, folder)
    return view.select(*LINE_ID, CLIENT, "time", F.col("previous_time").alias("previous_ts"))


def hit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each hit's second, its previous hit's second and the difference."""
    view = ordered_hit_view(spark, folder)
    return view.select(*LINE_ID, CLIENT, EPOCH, PREV_EPOCH, "diff_ses")


def session_start_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each hit with ``session`` = 1 when it opens a session, else 0."""
    view = ordered_hit_view(spark, folder)
    return view.select(*LINE_ID, CLIENT, F.col("session").cast("int"))


def ordered_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The detail listing: sessionized hits sorted by client then time, line identity."""
    view = ordered_hit_view(spark, folder)
    cols = [*LINE_ID, "time", CLIENT, F.col("previous_time").alias("previous_ts"), EPOCH,
            PREV_EPOCH, "diff_ses", F.col("session").cast("int"), "url"]
    # The one global sort, range-partitioned, as the last step.
    return view.orderBy(CLIENT, *HIT_ORDER).select(*cols)


def labelled_hits(spark: SparkSession, folder: str, keys: Sequence[str] = (CLIENT,),
                  gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every hit with its session id."""
    hits = client_hits(spark, folder, list(keys))
    labels = label_seconds(second_counts(hits, list(keys)), list(keys), gap)
    return label_hits(hits, labels, list(keys))


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit labelled with its client session; the table is written and returned."""
    out = labelled_hits(spark, folder).select(*LINE_ID, CLIENT, EPOCH, "url", SESSION_ID)
    return stored_in_run(spark, out, "sessionize", "hits")


def returning_session_hits(spark: SparkSession, folder: str,
                           min_session: int = MIN_RETURNING_SESSION) -> DataFrame:
    """Hits in a client's second or later session."""
    out = labelled_hits(spark, folder).where(F.col(SESSION_ID) >= min_session)
    return out.select(*LINE_ID, CLIENT, EPOCH, SESSION_ID)


def hit_session_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with the first and last instant of its session.

    Hits are stored once with their run, a piece of a session within an hour.  The
    bounds are found for the runs, which are few, and hits join their run.
    """
    hits = in_runs(client_hits(spark, folder, [CLIENT], url=False, instant=True), [CLIENT])
    hits = stored_in_run(spark, hits.select(*LINE_ID, CLIENT, RUN, EPOCH, "event_time"), "hit_session_bounds", "hits")
    runs = number_runs(hits.groupBy(CLIENT, RUN).agg(
        F.max(EPOCH).alias("end_time"), F.min("event_time").alias("_first"), F.max("event_time").alias("_last")), [CLIENT])
    session = Window.partitionBy(*SESSION_KEY)
    bounds = runs.select(*SESSION_KEY, RUN, F.min("_first").over(session).alias("beg_session"),
                         F.max("_last").over(session).alias("end_session"))
    return hits.join(bounds, [CLIENT, RUN]).select(*LINE_ID, CLIENT, SESSION_ID, "beg_session", "end_session")


# ---- per-session measures -----------------------------------------------------------------


def session_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last second of each client session."""
    return client_sessions(spark, folder).select(*SESSION_KEY, "end_time", "beg_time")


def session_length(spark: SparkSession, folder: str) -> DataFrame:
    """Duration of each client session; the sessions table is written and returned."""
    out = client_sessions(spark, folder).select(*SESSION_KEY, "end_time", "beg_time", "ses_len")
    return stored_in_run(spark, out, "session_length", "sessions")


def session_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of hits in each client session."""
    return client_sessions(spark, folder).select(*SESSION_KEY, "hits")


def session_distinct_urls_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct URLs in each client session."""
    return client_sessions(spark, folder, url=True).select(*SESSION_KEY, "distinct_urls")


def session_distinct_urls_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct URLs in each client session."""
    return client_sessions(spark, folder, url=True, distinct="approx").select(*SESSION_KEY, "distinct_urls")


def session_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-static URLs per session; static hits still shape the sessions."""
    out = client_sessions(spark, folder, url=True, distinct="pages")
    return out.select(*SESSION_KEY, F.col("distinct_urls").alias("distinct_pages"))


def avg_session_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean length over all client sessions, and their number."""
    return overall_mean(client_sessions(spark, folder))


def avg_session_length_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Mean session length per client."""
    return client_means(client_sessions(spark, folder), [CLIENT])


def total_session_time_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of session lengths per client."""
    return client_totals(client_sessions(spark, folder), [CLIENT])


def client_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client from one pass over its sessions; written and returned."""
    out = client_summary(client_sessions(spark, folder), [CLIENT])
    return stored_in_run(spark, out, "client_session_summary", "clients")


# ---- rankings and previews ----------------------------------------------------------------


def top_sessions_by_urls(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k sessions with the most distinct URLs, counted exactly."""
    sessions = client_sessions(spark, folder, url=True).select(*SESSION_KEY, "distinct_urls")
    return top_k(sessions, "distinct_urls", SESSION_KEY, k)


def top_sessions_by_urls_approx(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k sessions with the most distinct URLs by the approximate count."""
    sessions = client_sessions(spark, folder, url=True, distinct="approx")
    return top_k(sessions.select(*SESSION_KEY, "distinct_urls"), "distinct_urls", SESSION_KEY, k)


def top_sessions_by_length(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k longest sessions; a client may appear more than once."""
    sessions = client_sessions(spark, folder).select(*SESSION_KEY, "end_time", "beg_time", "ses_len")
    return top_k(sessions, "ses_len", SESSION_KEY, k)


def top_clients_by_time(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k clients with the largest total session time."""
    return top_k(client_totals(client_sessions(spark, folder), [CLIENT]), "total_ses_len", [CLIENT], k)


def report_preview(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n sessions in (client, session id) order."""
    sessions = client_sessions(spark, folder).select(*SESSION_KEY, "end_time", "beg_time", "ses_len")
    return first_n(sessions, SESSION_KEY, n)


# ---- calendar and key comparisons ---------------------------------------------------------


def daily_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day on which sessions began: sessions, clients, hits and mean length."""
    sessions = client_sessions(spark, folder)
    day = utc_date_of_seconds("beg_time")
    return sessions.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(CLIENT).alias("clients"),
        F.sum("hits").alias("hits"),
        F.avg("ses_len").alias("avg_ses_len"),
    )


def sessions_spanning_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose first and last hit fall on different UTC dates."""
    sessions = client_sessions(spark, folder)
    crosses = utc_date_of_seconds("beg_time") != utc_date_of_seconds("end_time")
    return sessions.where(crosses).select(*SESSION_KEY, "beg_time", "end_time", "hits")


def nat_split_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per client address: sessions keyed by address, by address and port, and its ports."""
    hits = client_hits(spark, folder, [CLIENT, "client_port"], url=False)
    by_ip = session_table(hits, [CLIENT]).groupBy(CLIENT).agg(F.count(F.lit(1)).alias("sessions_ip"))
    by_port = session_table(hits, [CLIENT, "client_port"]).groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("sessions_ip_port"),
        F.count_distinct("client_port").alias("ports"),
    )
    return by_ip.join(by_port, CLIENT).select(CLIENT, "sessions_ip", "sessions_ip_port", "ports")


def returning_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with two or more sessions, with the count and the start of the second."""
    sessions = client_sessions(spark, folder)
    out = sessions.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min(F.when(F.col(SESSION_ID) == 2, F.col("beg_time"))).alias("first_return"),
    )
    return out.where(F.col("sessions") >= 2)


def sessionize_by_ip_port(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions keyed by client address and port together."""
    keys = [CLIENT, "client_port"]
    return client_sessions(spark, folder, keys).select(
        *keys, SESSION_ID, "beg_time", "end_time", "ses_len", "hits")


def sessionize_by_ip_port_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions keyed by client address, port and browser family."""
    keys = [CLIENT, "client_port", "ua_family"]
    hits = client_hits(spark, folder, [CLIENT, "client_port", "ua"], url=False)
    hits = hits.withColumn("ua_family", ua_family("ua"))
    return session_table(hits, keys).select(*keys, SESSION_ID, "beg_time", "end_time", "ses_len", "hits")


def sessionize_custom_gap(spark: SparkSession, folder: str, gap: int = CUSTOM_GAP_SECONDS) -> DataFrame:
    """Client sessions with a caller-chosen inactivity gap (1800 s here)."""
    return client_sessions(spark, folder, gap=gap).select(
        *SESSION_KEY, "beg_time", "end_time", "ses_len", "hits")


# ---- the whole job ------------------------------------------------------------------------


def session_report_of(hits: DataFrame, keys: Sequence[str] = (CLIENT,), gap: int = DEFAULT_GAP_SECONDS,
                      k: int = DEFAULT_K, folder: str | None = None) -> SessionReport:
    """The session job over prepared hits (keys, epoch_ts, url)."""
    return SessionReport(hits.sparkSession, hits, tuple(keys), gap, k, folder=folder)


def session_report_from_lines(lines: DataFrame, keys: Sequence[str] = (CLIENT,),
                              gap: int = DEFAULT_GAP_SECONDS, k: int = DEFAULT_K,
                              folder: str | None = None, drop_copies: bool = True) -> SessionReport:
    """The session job over raw lines: one scan, one stored session table, six reports.

    Lines with equal ``log_file`` and ``line_no`` count once unless ``drop_copies`` is off.
    """
    hits = log_hits(lines, list(keys), drop_copies=drop_copies)
    return session_report_of(hits, keys, gap, k, folder)


def session_report(spark: SparkSession, folder: str, keys: Sequence[str] = (CLIENT,),
                   gap: int = DEFAULT_GAP_SECONDS, k: int = DEFAULT_K) -> DataFrame:
    """The whole job over the raw log; returns the stored session table."""
    report = session_report_from_lines(log_lines(spark, folder), keys, gap, k)
    return report.run_all().select(*keys, SESSION_ID, "beg_time", "end_time", "ses_len", "hits",
                               "distinct_urls")


def text_log_session_report(spark: SparkSession, path: str, k: int = DEFAULT_K) -> DataFrame:
    """The whole job over a folder of plain and gzip text logs; every line of a file counts.

    Returns the stored session table; the rows of :func:`report_rows` are stored beside
    it, one folder per report.
    """
    lines = read_log_lines(spark, path).withColumn("line_no", F.lit(None).cast("long"))
    report = session_report_from_lines(lines, k=k, drop_copies=False)
    sessions = report.run()
    write_table(report_rows(sessions, k), f"{report.folder}/reports", ["report"])
    return sessions.select(*SESSION_KEY, "beg_time", "end_time", "ses_len", "hits", "distinct_urls")


def session_reports(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Six reports of the session job as rows of one table, from one scan of the log."""
    return report_rows(session_report_from_lines(log_lines(spark, folder), k=k).run(), k)


def report_rows(sessions: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Six reports over a session table as rows of one table.

    ``report`` names them: ``top_urls``, ``lengths``, ``mean_length``,
    ``client_means``, ``top_lengths`` and ``top_clients``.  ``value`` is the
    measure; ``rank`` is set in the top-k reports; what a report has no value for
    is null.
    """
    bounds = [*SESSION_KEY, "beg_time", "end_time"]
    totals = client_totals(sessions, [CLIENT])
    reports = {
        "top_urls": top_k(sessions.select(*bounds, F.col("distinct_urls").alias("value")), "value", SESSION_KEY, k),
        "lengths": sessions.select(*bounds, F.col("ses_len").alias("value")),
        "mean_length": overall_mean(sessions).select(F.col("avg_ses_len").alias("value")),
        "client_means": client_means(sessions, [CLIENT]).withColumnRenamed("avg_ses_len", "value"),
        "top_lengths": top_k(sessions.select(*bounds, F.col("ses_len").alias("value")), "value", SESSION_KEY, k),
        "top_clients": top_k(totals.withColumnRenamed("total_ses_len", "value"), "value", [CLIENT], k),
    }
    types = {"rank": "int", CLIENT: "string", SESSION_ID: "long", "beg_time": "long", "end_time": "long", "value": "double"}
    rows = [df.select(F.lit(name).alias("report"), *[
        (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]) for name, df in reports.items()]
    return reduce(DataFrame.unionByName, rows)


# ---- engagement reports -------------------------------------------------------------------

# Upper bounds (exclusive) of the session-length classes in seconds; the last class is open.
LENGTH_CLASSES = (1, 10, 60, 300, 900, 1800, 3600)


def session_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per length class: 0 s, 1-9 s, 10-59 s, ... up to an hour and longer.

    One row per class with its lower bound ``min_len``, the number of
    sessions, their hits and their share of all sessions.
    """
    sessions = client_sessions(spark, folder)
    lower = F.lit(0)
    for bound in LENGTH_CLASSES:
        lower = F.when(F.col("ses_len") >= bound, F.lit(bound)).otherwise(lower)
    per_class = sessions.groupBy(lower.cast("long").alias("min_len")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("hits").alias("hits"))
    # The window spans the eight class rows only.
    total = F.sum("sessions").over(Window.partitionBy())
    return per_class.withColumn("share", F.col("sessions") / total).orderBy("min_len")


def session_entry_pages(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent landing URLs: the URL of each session's first hit.

    Per URL: sessions that started there and bounces (sessions of a single
    hit); ties by URL.  The first hit is the earliest by instant, then
    log_file and line_no; a session whose first hit has no URL is left out.
    """
    hits = client_hits(spark, folder, [CLIENT], instant=True)
    labels = label_seconds(second_counts(hits, [CLIENT]), [CLIENT])
    labelled = label_hits(hits, labels, [CLIENT])
    first = labelled.groupBy(*SESSION_KEY).agg(
        F.min_by("url", F.struct(*HIT_ORDER)).alias("url"), F.count(F.lit(1)).alias("hits"))
    pages = first.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("hits") == 1, 1).otherwise(0)).cast("long").alias("bounces"))
    return top_k(pages, "sessions", ["url"], k)


def session_exit_pages(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent exit URLs: the URL of each session's last hit.

    Per URL: the sessions that ended there; ties by URL.  The last hit is the
    latest by instant, then log_file and line_no; a session whose last hit
    has no URL is left out.
    """
    hits = client_hits(spark, folder, [CLIENT], instant=True)
    labels = label_seconds(second_counts(hits, [CLIENT]), [CLIENT])
    last = label_hits(hits, labels, [CLIENT]).groupBy(*SESSION_KEY).agg(
        F.max_by("url", F.struct(*HIT_ORDER)).alias("url"))
    pages = last.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("sessions"))
    return top_k(pages, "sessions", ["url"], k)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often visitors go from one page to the next within a session.

    Sessions are formed from all hits; hits without a URL or for a static asset are
    then passed over.  Per pair of pages: ``steps``, the ``sessions`` they occur in,
    and their ``share`` of all steps that leave ``from_url``.
    """
    hits = client_hits(spark, folder, [CLIENT], instant=True)
    labels = label_seconds(second_counts(hits, [CLIENT]), [CLIENT])
    pages = label_hits(hits, labels, [CLIENT]).where(~is_static_asset("url")).select(
        CLIENT, F.col(SESSION_ID).alias("visit"), EPOCH, *HIT_ORDER, "url")
    steps = hit_sequence(pages, [CLIENT, "visit"], HIT_ORDER, previous_of="url").where("previous_url is not null")
    pairs = (steps.groupBy(F.col("previous_url").alias("from_url"), F.col("url").alias("to_url"), CLIENT, "visit")
             .agg(F.count(F.lit(1)).alias("steps"))
             .groupBy("from_url", "to_url").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("sessions")))
    leaving = pairs.groupBy("from_url").agg(F.sum("steps").alias("_all"))
    return pairs.join(leaving, "from_url").select(
        "from_url", "to_url", "steps", "sessions", (F.col("steps") / F.col("_all")).alias("share"))


def hourly_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: clients with a session open in it, open sessions, and sessions starting.

    A session is open in every hour from the one of its first hit to the one
    of its last; each session becomes one row per hour it spans (a handful
    even for a crawler's day-long session), never one per hit.
    """
    sessions = client_sessions(spark, folder)
    first = F.floor(F.col("beg_time") / F.lit(3600)).cast("long")
    last = F.floor(F.col("end_time") / F.lit(3600)).cast("long")
    spans = sessions.select(CLIENT, first.alias("_first"),
                            F.explode(F.sequence(first, last)).alias("_hour"))
    per_hour = spans.groupBy("_hour").agg(
        F.count_distinct(CLIENT).alias("clients"),
        F.count(F.lit(1)).alias("open_sessions"),
        F.sum(F.when(F.col("_hour") == F.col("_first"), 1).otherwise(0)).cast("long").alias("started"),
    )
    return per_hour.select(F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"),
                           "clients", "open_sessions", "started")


def client_agent_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per client address: hits, sessions, distinct ports and distinct browser families.

    Many ports and families behind one address point to a shared (NAT)
    address, where a finer visitor key than the address alone is needed.
    """
    hits = client_hits(spark, folder, [CLIENT, "client_port", "ua"], url=False)
    hits = hits.withColumn("ua_family", ua_family("ua"))
    sessions = session_table(hits, [CLIENT]).groupBy(CLIENT).agg(F.count(F.lit(1)).alias("sessions"))
    mix = hits.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("client_port").alias("ports"),
        F.count_distinct("ua_family").alias("ua_families"),
    )
    return mix.join(sessions, CLIENT).select(CLIENT, "hits", "sessions", "ports", "ua_families")
