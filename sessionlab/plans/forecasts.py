"""Forecasts from the access log: the length of a client's next session and the load of the next minute.

Each forecast uses only what was known before the time it is made for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlab.operators.ingest import log_hits
from sessionlab.operators.metrics import session_table
from sessionlab.operators.sessions import DEFAULT_GAP_SECONDS, EPOCH, SESSION_ID, second_counts
from sessionlab.plans.storage import stored_in_run
from sessionlab.sources.tables import log_lines

CLIENT = "client_ip"
DAY_SECONDS = 86_400
DAY_MINUTES = 1_440
HISTORY_DAYS = 28
RECENT_MINUTES = (10, 60, 1)


def learn_lengths(sessions: DataFrame) -> tuple[DataFrame, float]:
    """Expected length of each client's next session, and that of an unknown client.

    A client's mean is drawn towards the mean of all: the fewer sessions it has and the
    more lengths vary within clients rather than between them, the further.  Both
    variances are estimated from ``sessions`` (``client_ip, ses_len``) themselves.
    """
    length = F.col("ses_len").cast("double")
    clients = sessions.groupBy(CLIENT).agg(F.count("*").alias("n"), F.avg(length).alias("mean"), F.var_pop(length).alias("var"))
    every = clients.agg(F.sum("n").alias("n"), F.count("*").alias("clients"), F.sum(F.col("n") * F.col("mean")).alias("total"),
                        F.sum(F.col("n") * F.col("var")).alias("within"), F.sum(F.col("n") * F.col("mean") ** 2).alias("squares"),
                        F.sum(F.col("n").cast("double") ** 2).alias("n2")).first()
    if not every["n"]:
        return clients.select(CLIENT, F.col("mean").alias("expected")), 0.0
    mean = every["total"] / every["n"]
    within = every["within"] / max(every["n"] - every["clients"], 1)
    spread = every["squares"] - every["n"] * mean * mean - (every["clients"] - 1) * within
    between = max(spread / max(every["n"] - every["n2"] / every["n"], 1e-9), 0.0)
    trust = F.col("n") * between / (F.col("n") * between + within) if between else F.lit(0.0)
    return clients.select(CLIENT, (mean + trust * (F.col("mean") - mean)).alias("expected")), mean


def forecast_lengths(hits: DataFrame, gap: int = DEFAULT_GAP_SECONDS, last_seconds: int = DAY_SECONDS) -> DataFrame:
    """The sessions that begin in the last ``last_seconds`` of ``hits``, each with the length forecast for it.

    Learns from the sessions that had surely ended before: their last hit is at least
    ``gap`` older.  A client without any gets the mean of all.
    """
    seconds = stored_in_run(hits.sparkSession, second_counts(hits, [CLIENT]).select(CLIENT, EPOCH), "session_length_forecast", "seconds")
    latest = seconds.agg(F.max(EPOCH)).first()[0]
    cut = (latest or 0) - last_seconds
    past = session_table(seconds.where(F.col(EPOCH) < cut), [CLIENT], gap).where(F.col("end_time") < cut - gap)
    expected, mean = learn_lengths(past)
    return (session_table(seconds, [CLIENT], gap).where(F.col("beg_time") >= cut).join(expected, CLIENT, "left")
            .select(CLIENT, SESSION_ID, "beg_time", "ses_len", F.coalesce("expected", F.lit(mean)).alias("predicted_len")))


def session_length_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How long the sessions of the log's last day were expected to last, and how long they did."""
    return forecast_lengths(log_hits(log_lines(spark, folder), [CLIENT], url=False))


def forecast_load(hits: DataFrame, minutes: int = DAY_MINUTES) -> DataFrame:
    """Requests per second of each of the last ``minutes`` minutes, with the forecast made a minute before.

    The forecast starts from the mean load so far.  The mean of recent minutes then
    corrects it as far as such corrections have helped up to that minute: one running
    regression after the other, for several lengths of the recent past.  Every sum runs
    over earlier minutes only, from a start that depends on the calendar day alone, so
    later hits change no forecast.  A day's window holds the ``HISTORY_DAYS`` before it,
    however many hits or years the log has.
    """
    spark = hits.sparkSession
    minute = F.floor(F.col(EPOCH) / 60).cast("long")
    counts = stored_in_run(spark, hits.groupBy(minute.alias("m")).agg(F.count("*").alias("n")), "request_load_forecast", "minutes")
    first, last = counts.agg(F.min("m"), F.max("m")).first()
    listed = "day long, first long, last long"
    if last is None:
        days = []
    else:
        start = last - minutes + 1
        days = [(day, max(first, (day - HISTORY_DAYS) * DAY_MINUTES), min(last, (day + 1) * DAY_MINUTES - 1))
                for day in range(start // DAY_MINUTES, last // DAY_MINUTES + 1)]
    known = (spark.createDataFrame([d for d in days if d[1] <= d[2]], listed).select("day", F.explode(F.sequence("first", "last")).alias("m"))
             .join(counts, "m", "left").select("day", "m", (F.coalesce("n", F.lit(0)) / 60).alias("load")))
    in_order = Window.partitionBy("day").orderBy("m")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    table = known.withColumn("guess", F.coalesce(F.avg("load").over(so_far), F.lit(0.0)))
    for length in RECENT_MINUTES:
        recent = F.coalesce(F.avg("load").over(in_order.rowsBetween(-length, -1)), F.lit(0.0))
        table = table.withColumn("signal", recent - F.col("guess")).withColumn("left", F.col("load") - F.col("guess"))
        helped = _ratio(F.sum(F.col("signal") * F.col("left")).over(so_far), F.sum(F.col("signal") ** 2).over(so_far))
        table = table.withColumn("guess", F.col("guess") + helped * F.col("signal"))
    forecasts = table.where(F.expr(f"m div {DAY_MINUTES}") == F.col("day")).select("m", "load", F.greatest("guess", F.lit(0.0)).alias("predicted_load"))
    wanted = spark.range(last - minutes + 1, last + 1).toDF("m") if last is not None else spark.range(0).toDF("m")
    return wanted.join(forecasts, "m", "left").select(
        F.timestamp_seconds(F.col("m") * 60).alias("minute"), F.coalesce("load", F.lit(0.0)).alias("load"),
        F.coalesce("predicted_load", F.lit(0.0)).alias("predicted_load"))


def _ratio(part: Column, whole: Column) -> Column:
    """A regression coefficient held between 0 and 1; 0 while nothing is known."""
    return F.least(F.greatest(F.coalesce(F.try_divide(part, whole), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))


def request_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The request rate of the log's last day, minute by minute, forecast one minute ahead."""
    return forecast_load(log_hits(log_lines(spark, folder), [CLIENT], url=False))
