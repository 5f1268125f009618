"""Jobs that watch the site: backend health, automated clients and stored distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlab.functions.times import utc_date_of_seconds
from sessionlab.operators.ingest import log_hits
from sessionlab.operators.sessions import DEFAULT_GAP_SECONDS, EPOCH, PREV_EPOCH, label_seconds, second_counts
from sessionlab.plans.storage import stored, stored_in_run
from sessionlab.runtime import run_dir
from sessionlab.sources.tables import log_lines

CLIENT = "client_ip"
PERCENTILES = (50, 95, 99)
TIMES = ("req_time", "backend_time", "response_time")
UNANSWERED = "\u0001unanswered"  # stands for the missing backend address while a line is split
SKETCH_BITS = 14  # 16,384 registers: a relative standard error below 1%

# What programs call themselves in their user agents, in lower case.
PROGRAM_NAMES = ("bot", "crawler", "spider", "monitor", "curl/", "wget/", "python-requests", "headless")
DECLARED_SHARE = 0.9
LEAST_GAPS = 100
MOST_AGENTS = 2
STEADY = 1.5


def backend_hours(lines: DataFrame) -> DataFrame:
    """Per balancer, backend and UTC hour: requests, failures and exact latency percentiles.

    A request that no backend answered has a bare '-' in place of a backend's address
    and port; such lines count, under the backend '-'.  Failures are the balancer's
    status codes 500 to 599.  The latency is the sum of a line's three times; a line
    without all three has none but is still a request.
    """
    answered = lines.withColumn("value", F.regexp_replace("value", r"^(\S+ \S+ \S+) - ", f"$1 {UNANSWERED}:- "))
    hits = log_hits(answered, ["elb", "backend_ip", "backend_port", "elb_status_code", *TIMES], url=False)
    backend = F.when(F.col("backend_ip") == UNANSWERED, F.lit("-")).otherwise(F.concat_ws(":", "backend_ip", "backend_port"))
    timed = F.forall(F.array(*TIMES), lambda t: t.rlike(r"^[0-9]+(\.[0-9]+)?$"))
    first, second, third = (F.col(t).try_cast("double") for t in TIMES)
    at_most = [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY latency)").alias(f"p{p}") for p in PERCENTILES]
    return (hits.withColumn("latency", F.when(timed, first + second + third))
            .groupBy("elb", backend.alias("backend"), F.timestamp_seconds(F.floor(F.col(EPOCH) / 3600) * 3600).alias("hour"))
            .agg(F.count("*").alias("requests"), F.count_if(F.col("elb_status_code").rlike("^5[0-9][0-9]$")).alias("failed"), *at_most))


def backend_health(spark: SparkSession, folder: str) -> DataFrame:
    """Slow or failing backends, hour by hour."""
    return backend_hours(log_lines(spark, folder))


def programs_among(hits: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """The clients of ``hits`` (``client_ip, epoch_ts, ua``) that are programs, with the reason.

    'declared': nearly all requests name a program in their user agent.  'steady': one
    or two agents whose requests come evenly.  People read some pages quickly and others
    for long, so the gaps between their requests vary by twice their mean; those of
    programs vary by about their mean or less.  Addresses shared by many people have
    many agents.  Gaps are taken within sessions, between different seconds.
    """
    kept = stored_in_run(hits.sparkSession, hits.groupBy(CLIENT, EPOCH, "ua").agg(F.count("*").alias("n")), "automated_clients", "seconds")
    agent = F.lower("ua")
    named = F.exists(F.array(*[F.lit(n) for n in PROGRAM_NAMES]), lambda name: F.contains(agent, name))
    agents = kept.groupBy(CLIENT, "ua").agg(F.sum("n").alias("n")).groupBy(CLIENT).agg(
        F.sum("n").alias("hits"), F.count("*").alias("agents"), (F.sum(F.when(named, F.col("n")).otherwise(0)) / F.sum("n")).alias("declared"))
    wait = F.col(EPOCH) - F.col(PREV_EPOCH)
    pace = label_seconds(second_counts(kept, [CLIENT]), [CLIENT], gap).where(wait < gap).groupBy(CLIENT).agg(
        F.count("*").alias("gaps"), (F.stddev_pop(wait) / F.avg(wait)).alias("gap_variation"))
    steady = (F.col("agents") <= MOST_AGENTS) & (F.col("gaps") >= LEAST_GAPS) & (F.col("gap_variation") < STEADY)
    reason = F.when(F.col("declared") >= DECLARED_SHARE, "declared").when(steady, "steady")
    return (agents.join(pace, CLIENT, "left").withColumn("reason", reason).where("reason is not null")
            .select(CLIENT, "reason", "hits", "agents", "declared", "gap_variation"))


def automated_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Crawlers, monitors and other programs, for engagement reports to leave out."""
    return programs_among(log_hits(log_lines(spark, folder), [CLIENT, "ua"], url=False))


def summarise_days(hits: DataFrame, path: str) -> DataFrame:
    """Write one row per UTC day to ``path``: sketches of its distinct clients and URLs, a few KB each.

    Sketches of different days can be merged, which counts what several days share once.
    """
    # Sketches pass over empty texts, which are values here, so every text gets a first letter.
    days = hits.groupBy(utc_date_of_seconds(EPOCH).alias("day")).agg(*[
        F.hll_sketch_agg(F.concat(F.lit("="), c), SKETCH_BITS).alias(to) for c, to in ((CLIENT, "clients"), ("url", "urls"))])
    return stored(days, path)


def distinct_in_range(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row: distinct clients and URLs from ``first_day`` to ``last_day``, from the daily summaries alone."""
    return summaries.where(F.col("day").between(first_day, last_day)).agg(*[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("long").alias(c) for c in ("clients", "urls")])


def distinct_in_all_ranges(summaries: DataFrame) -> DataFrame:
    """``distinct_in_range`` for every pair of days with hits, each range merged from the one a day shorter."""
    # One row per day, so these windows stay small.
    later = F.collect_list("day").over(Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing))
    pairs = summaries.select(F.col("day").alias("first_day"), later.alias("later")).select("first_day", F.explode("later").alias("day"))
    growing = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.join(summaries, "day").select("first_day", F.col("day").alias("last_day"), *[
        F.hll_sketch_estimate(F.hll_union_agg(c).over(growing)).alias(c) for c in ("clients", "urls")])


def distinct_counts_by_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """How many different clients and URLs any range of days had."""
    hits = log_hits(log_lines(spark, folder), [CLIENT])
    return distinct_in_all_ranges(summarise_days(hits, f"{run_dir(spark, 'distinct_counts')}/days"))
