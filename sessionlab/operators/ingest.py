"""Validation, splitting, de-duplication and typing of access-log input.

Raw lines carry their identity: ``log_file``, ``line_no`` and the
``delivered_at`` time of the file's delivery.  A balancer may deliver the
same file twice; the copies share ``(log_file, line_no)`` and only the
earliest delivery counts.  A line written twice inside one file has two line
numbers and counts twice.

Nothing here aborts on bad input: a line that fails the grammar or whose time
is not an instant is rejected with a reason instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlab.functions.grammar import LOG_FIELDS, is_well_formed, line_fields, token, with_fields
from sessionlab.functions.numbers import to_double, to_int, to_long
from sessionlab.functions.times import epoch_seconds, parse_instant
from sessionlab.functions.urls import request_url
from sessionlab.plans.storage import stored_in_run

LINE_ID = ("log_file", "line_no")
DELIVERED = "delivered_at"

INT_FIELDS = ("client_port", "backend_port", "elb_status_code", "backend_status_code")
DOUBLE_FIELDS = ("req_time", "backend_time", "response_time")
LONG_FIELDS = ("recv_bytes", "sent_bytes")

REASON_GRAMMAR = "grammar"
REASON_TIME = "time"


def valid_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that match the log grammar, copies included, columns unchanged."""
    return lines.where(is_well_formed(value))


def split_lines(lines: DataFrame, fields: Sequence[str] = LOG_FIELDS, value: str = "value",
                keep: Sequence[str] = ()) -> DataFrame:
    """Well-formed lines as ``keep`` columns followed by the requested text ``fields``."""
    if list(fields) == ["time"]:
        return lines.select(*keep, token(value, 0).alias("time"))
    return with_fields(lines, fields, value, keep)


def with_reason(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason``: null for an accepted line, 'grammar' or 'time' for a rejected one."""
    ok = is_well_formed(value)
    reason = (F.when(~F.coalesce(ok, F.lit(False)), F.lit(REASON_GRAMMAR))
              .when(parse_instant(token(value, 0)).isNull(), F.lit(REASON_TIME)))
    return lines.withColumn("reason", reason)


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that fail the grammar or whose time is not an instant, with ``reason``."""
    return with_reason(lines, value).where(F.col("reason").isNotNull())


def earliest_copy(df: DataFrame, ids: Sequence[str] = LINE_ID, delivered: str = DELIVERED,
                  prefer: str | None = None) -> DataFrame:
    """One row per ``ids``: the one with the earliest ``delivered``, other columns unchanged.

    With ``prefer`` (a boolean column), copies where it is true win over the
    others, so the result is the earliest preferred copy when there is one.
    ``min_by`` is a partial aggregate, so copies are combined map-side before
    the shuffle even when one group of copies is very large.
    """
    others = [c for c in df.columns if c not in ids and c != delivered]
    packed = F.struct(*[F.col(c) for c in [delivered, *others]])
    order = F.col(delivered) if prefer is None else F.struct(~F.col(prefer), F.col(delivered))
    picked = df.groupBy(*ids).agg(F.min_by(packed, order).alias("_row"))
    return picked.select(*[F.col(c) for c in ids], *[F.col(f"_row.{c}").alias(c) for c in [delivered, *others]])


def earliest_delivery(rows: DataFrame) -> DataFrame:
    """:func:`earliest_copy` for stored ``rows`` of delivered files, moving few of them.

    A file holds each line number once, so only files delivered several times can
    have copies.  They are listed first; the rows of all others pass as they are.
    """
    times = rows.groupBy("log_file").agg(F.min(DELIVERED).alias("first"), F.max(DELIVERED).alias("last"))
    again = stored_in_run(rows.sparkSession, times.where("first < last").select("log_file"), "copies", "files")
    once = rows.join(again, "log_file", "left_anti").select(*rows.columns)
    return once.unionByName(earliest_copy(rows.join(again, "log_file", "left_semi")))


def log_hits(lines: DataFrame, fields: Sequence[str] = ("client_ip",), url: bool = True,
             instant: bool = False, value: str = "value", drop_copies: bool = True) -> DataFrame:
    """Accepted, de-duplicated hits of raw log lines.

    Keeps lines that match the grammar and whose time parses, takes the
    earliest delivery of each ``(log_file, line_no)``, and returns
    log_file, line_no, delivered_at, the requested text ``fields``,
    ``epoch_ts`` (floored seconds), ``url`` (the request target without its
    query) when ``url`` is set, and ``event_time`` (the instant) when
    ``instant`` is set.  The url and the seconds are computed before the
    de-duplication shuffle, so only what the job needs travels through it,
    never the whole request line unless it is asked for.  Without
    ``drop_copies`` every line counts, also those that share a line id; the parsed
    lines are then written to the shared folder, since a filter on them would
    otherwise be planned below the parsing and repeat it.
    """
    parse = [*dict.fromkeys(["time", *fields, *(["request"] if url else [])])]
    parsed = line_fields(lines, parse, value, keep=[*LINE_ID, DELIVERED])
    event_time = F.when(F.col("well_formed"), parse_instant("time"))
    derived = [event_time.alias("event_time")]
    if url:
        derived.append(request_url("request").alias("url"))
    parsed = parsed.select(*LINE_ID, DELIVERED, *fields, *derived)
    parsed = parsed.withColumn("epoch_ts", epoch_seconds("event_time"))
    parsed = parsed.withColumn("_accepted", F.col("event_time").isNotNull())
    carried = [*LINE_ID, DELIVERED, *fields, "epoch_ts", *(["url"] if url else []),
               *(["event_time"] if instant else []), "_accepted"]
    picked = parsed.select(*carried)
    if drop_copies:
        picked = earliest_copy(picked, prefer="_accepted")
    else:
        picked = stored_in_run(lines.sparkSession, picked, "log_hits", "lines")
    return picked.where(F.col("_accepted")).drop("_accepted")


def classified_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with its 17 text fields, ``event_time`` and ``reason``, from one pass of the grammar.

    ``reason`` is null for an accepted line, 'grammar' or 'time' for a rejected
    one, whose fields are null; only rejected lines keep their ``value``.
    """
    parsed = line_fields(lines, LOG_FIELDS, value, keep=[*LINE_ID, DELIVERED, value])
    parsed = parsed.withColumn("event_time", F.when(F.col("well_formed"), parse_instant("time")))
    reason = (F.when(~F.coalesce("well_formed", F.lit(False)), F.lit(REASON_GRAMMAR))
              .when(F.col("event_time").isNull(), F.lit(REASON_TIME)))
    named = parsed.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return named.select(*LINE_ID, DELIVERED, F.when(~accepted, F.col(value)).alias("value"),
                        *[F.when(accepted, F.col(f)).alias(f) for f in LOG_FIELDS], "event_time", "reason")


def accepted_records(classified: DataFrame, without_copies: Callable[[DataFrame], DataFrame] = earliest_copy) -> DataFrame:
    """Accepted lines as the 17 text fields plus event_time, earliest delivery of each line."""
    accepted = classified.where("reason is null").select(*LINE_ID, DELIVERED, *LOG_FIELDS, "event_time")
    return without_copies(accepted).select(*accepted.columns)


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected lines, copies included, with their ``reason``."""
    return classified.where("reason is not null").select(*LINE_ID, DELIVERED, "value", "reason")


def typed_fields() -> list[Column]:
    """The 17 fields with instants, ports, timings, status codes and byte counts as numbers."""
    cols: list[Column] = []
    for f in LOG_FIELDS:
        if f == "time":
            cols.append(parse_instant(f).alias(f))
        elif f in INT_FIELDS:
            cols.append(to_int(f).alias(f))
        elif f in DOUBLE_FIELDS:
            cols.append(to_double(f).alias(f))
        elif f in LONG_FIELDS:
            cols.append(to_long(f).alias(f))
        else:
            cols.append(F.col(f))
    return cols


def typed_view(records: DataFrame) -> DataFrame:
    """Split records with typed fields; one row per input row, repeats and null rows included."""
    return records.select(*typed_fields())


def record_hits(records: DataFrame, with_url: bool = True) -> DataFrame:
    """Split records with a usable time: + event_time, epoch_ts and url; repeats kept."""
    hits = records.withColumn("event_time", parse_instant("time")).where(F.col("event_time").isNotNull())
    hits = hits.withColumn("epoch_ts", epoch_seconds("event_time"))
    if with_url:
        hits = hits.withColumn("url", request_url("request"))
    return hits
