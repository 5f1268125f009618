"""Jobs over the pages of client sessions: paths, funnels, frequent patterns and visitors.

They share one table of labelled hits, which is written once per run: every accepted
hit with its session and the columns that order it (instant, log file, line).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlab.functions.times import utc_date_of_seconds
from sessionlab.functions.urls import is_static_asset
from sessionlab.operators.components import connected_components
from sessionlab.operators.ingest import LINE_ID, log_hits
from sessionlab.operators.metrics import session_table
from sessionlab.operators.nearest import nearest_in_time
from sessionlab.operators.sessions import DEFAULT_GAP_SECONDS, EPOCH, SESSION_ID, label_hits, label_seconds, second_counts
from sessionlab.plans.storage import stored_in_run
from sessionlab.sources.tables import beacons, log_lines

CLIENT = "client_ip"
SESSION_KEY = (CLIENT, SESSION_ID)
HIT_ORDER = ("event_time", *LINE_ID)
OPENING = 3
CHECKOUT_STEPS = ("/shop/product/", "/shop/cart", "/checkout")
LEAST_SHARE = 0.01
LEAST_SESSIONS = 10
BEACON_REACH_SECONDS = 900
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def session_hits(lines: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every accepted hit of raw log lines with its client's session, written and read back."""
    spark = lines.sparkSession
    hits = stored_in_run(spark, log_hits(lines, [CLIENT], instant=True).select(CLIENT, EPOCH, *HIT_ORDER, "url"), "visits", "hits")
    labels = label_seconds(second_counts(hits, [CLIENT]), [CLIENT], gap)
    return stored_in_run(spark, label_hits(hits, labels, [CLIENT]).select(*SESSION_KEY, EPOCH, *HIT_ORDER, "url"), "visits", "labelled")


def first_appearances(visits: DataFrame) -> DataFrame:
    """Per session its distinct non-null URLs as ``path``, in order of first appearance; empty if it has none.

    Each URL's first hit is a partial aggregate, so only distinct URLs of a session are brought together.
    """
    first = visits.groupBy(*SESSION_KEY, "url").agg(F.min(F.struct(*HIT_ORDER)).alias("first"))
    seen = F.collect_list(F.when(F.col("url").isNotNull(), F.struct("first", "url")))
    return first.groupBy(*SESSION_KEY).agg(F.array_sort(seen).alias("seen")).select(*SESSION_KEY, F.col("seen.url").alias("path"))


def count_paths(visits: DataFrame, opening: int = OPENING) -> DataFrame:
    """Per distinct path: sessions with exactly this path, and sessions with the same first ``opening`` URLs."""
    paths = first_appearances(visits).groupBy("path").agg(F.count("*").alias("sessions"))
    begun = paths.withColumn("opening", F.slice("path", 1, opening))
    openings = begun.groupBy("opening").agg(F.sum("sessions").alias("opening_sessions"))
    return begun.join(openings, "opening").select("path", "sessions", "opening_sessions")


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Navigation paths of the log's sessions, to see where visits go and how they begin."""
    return count_paths(session_hits(log_lines(spark, folder)))


def funnel(visits: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Per day and step, how many of the sessions begun that day reach the step.

    A session reaches a step with a hit whose URL contains the step's text (case of
    ASCII letters ignored), later than the hit that reached the step before.  The
    earliest such hit counts, so each step is one aggregate over matching hits.
    """
    sessions = visits.groupBy(*SESSION_KEY).agg(F.min(EPOCH).alias("began"))
    lowered = F.translate("url", UPPER, LOWER)
    reached, flags = None, []
    for number, text in enumerate(steps, 1):
        at = f"at{number}"
        matching = visits.where(F.contains(lowered, F.lit(text.translate(str.maketrans(UPPER, LOWER))))).select(*SESSION_KEY, F.struct(*HIT_ORDER).alias("hit"))
        if reached is not None:
            matching = matching.join(reached, list(SESSION_KEY)).where(F.col("hit") > F.col(f"at{number - 1}"))
        reached = matching.groupBy(*SESSION_KEY).agg(F.min("hit").alias(at))
        flags.append(F.count(at).alias(at))
        sessions = sessions.join(reached.select(*SESSION_KEY, at), list(SESSION_KEY), "left")
    days = sessions.groupBy(utc_date_of_seconds("began").alias("day")).agg(F.count("*").alias("at0"), *flags)
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(text).alias("page"), F.col(f"at{i}").alias("sessions"),
                                        F.col(f"at{i - 1}").alias("before")) for i, text in enumerate(steps, 1)]))
    return days.select("day", rows.alias("s")).select(
        "day", "s.step", "s.page", "s.sessions", F.try_divide(F.col("s.sessions").cast("double"), "s.before").alias("share"))


def checkout_funnel(spark: SparkSession, folder: str, steps: Sequence[str] = CHECKOUT_STEPS) -> DataFrame:
    """How many sessions get from a product page to the cart and on to the checkout, per day."""
    return funnel(session_hits(log_lines(spark, folder)), steps)


def frequent_patterns(visits: DataFrame, least_share: float = LEAST_SHARE, least_sessions: int = LEAST_SESSIONS) -> DataFrame:
    """Sequences of two or more pages that at least this share and number of sessions follow.

    Other pages may lie between.  Hits without a URL or for a static asset are passed
    over; all sessions count in the shares.  Pages that too few sessions visit are in no
    such pattern and leave first, which shortens a crawler's sessions; patterns are then
    grown from frequent shorter ones (PrefixSpan).
    """
    total = visits.select(*SESSION_KEY).distinct().count()
    least = max(math.ceil(round(least_share * total, 6)), least_sessions)
    pages = visits.where(~is_static_asset("url"))
    common = pages.groupBy("url").agg(F.count_distinct(*SESSION_KEY).alias("n")).where(F.col("n") >= least).select("url")
    pages = (pages.join(common, "url").groupBy(*SESSION_KEY)
             .agg(F.array_sort(F.collect_list(F.struct(*HIT_ORDER, "url"))).alias("hits")).where(F.size("hits") > 1)
             .select(F.transform("hits.url", lambda u: F.array(u)).alias("sequence")))
    sequences = stored_in_run(visits.sparkSession, pages, "visits", "sequences")
    mined = PrefixSpan(minSupport=(least - 0.5) / max(sequences.count(), least), maxPatternLength=2**31 - 1,
                       sequenceCol="sequence").findFrequentSequentialPatterns(sequences)
    return mined.where((F.size("sequence") > 1) & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("pattern"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(max(total, 1))).alias("share"))


def navigation_patterns(spark: SparkSession, folder: str, least_share: float = LEAST_SHARE,
                        least_sessions: int = LEAST_SESSIONS) -> DataFrame:
    """How visitors commonly move through the site."""
    return frequent_patterns(session_hits(log_lines(spark, folder)), least_share, least_sessions)


def recognised_hits(hits: DataFrame, seen: DataFrame, within_seconds: int = BEACON_REACH_SECONDS) -> DataFrame:
    """``hits`` with ``visitor``: the cookie of the nearest beacon from the same address, else the address.

    ``hits`` has ``client_ip`` and ``event_time``; ``seen`` the beacons' ``client_ip,
    visitor_id, ts, hit_id``.  Beacons without a visitor are no help.
    """
    known = seen.where("visitor_id is not null").select(CLIENT, F.col("ts").alias("event_time"), "visitor_id", "hit_id")
    found = nearest_in_time(hits, known, [CLIENT], "event_time", "visitor_id", F.col("hit_id"), within_seconds)
    name = F.coalesce(F.concat(F.lit("visitor:"), "visitor_id"), F.concat(F.lit("address:"), CLIENT))
    return found.withColumn("visitor", name).drop("visitor_id")


def log_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the access log by cookie visitor, so that a change of address doesn't end one."""
    hits = log_hits(log_lines(spark, folder), [CLIENT], url=False, instant=True).select(CLIENT, EPOCH, "event_time")
    named = stored_in_run(spark, recognised_hits(hits, beacons(spark, folder)).select("visitor", CLIENT, EPOCH), "log_visitor_sessions", "hits")
    sessions = session_table(named, ["visitor"], extra=[F.count_distinct(CLIENT).alias("ips")])
    return stored_in_run(spark, sessions.select("visitor", SESSION_ID, "beg_time", "end_time", "ses_len", "hits", "ips"), "log_visitor_sessions", "sessions")


def same_person(seen: DataFrame) -> DataFrame:
    """Every visitor id with its person: ids that share address and browser, over any chain of such links."""
    ids = seen.where("visitor_id is not null").select("visitor_id").distinct()
    places = seen.where("visitor_id is not null and user_agent is not null").select("visitor_id", CLIENT, "user_agent").distinct()
    least = places.groupBy(CLIENT, "user_agent").agg(F.min("visitor_id").alias("b"))
    roots = connected_components(places.join(least, [CLIENT, "user_agent"]).select(F.col("visitor_id").alias("a"), "b"))
    persons = ids.join(roots.withColumnRenamed("node", "visitor_id"), "visitor_id", "left").select(
        "visitor_id", F.coalesce("root", "visitor_id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("visitor_ids")), "person_id").select(
        "visitor_id", "person_id", "visitor_ids")


def visitor_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Cookies of one person joined, to count people instead of cookies."""
    return same_person(beacons(spark, folder))
