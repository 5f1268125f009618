"""Instants and epoch seconds.

Log times are ISO-8601 UTC instants with microseconds, such as
``2026-03-02T10:47:51.042093Z``.  Anything else ('-', an impossible date, a
bare date) is not an instant and parses to null; nothing aborts a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Date, 'T', time with a fraction of up to nine digits, then 'Z' or an offset such as '+00:00'.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """The instant an ISO-8601 text in UTC denotes, or null when it is not one or has another offset."""
    c = _col(text)
    utc = c.endswith("Z") | c.endswith("+00:00") | c.endswith("-00:00")
    return F.when(utc, F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def epoch_seconds(instant: Column | str) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, rounded down (.999999 stays in its second)."""
    return F.unix_seconds(_col(instant))


def epoch_seconds_of_text(text: Column | str) -> Column:
    """Epoch seconds of an ISO-8601 instant text; null when the text is not an instant."""
    return epoch_seconds(parse_instant(text))


def as_instant(ts: Column | str, data_type=None) -> Column:
    """A timestamp column as an instant; a zone-less timestamp is read as UTC wall time.

    ``data_type`` is the column's Spark type; zone-less values are shifted from
    UTC explicitly, so the result does not depend on the session time zone.
    """
    c = _col(ts)
    if isinstance(data_type, TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c))
    return c


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / F.lit(86_400)).cast("int"))


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """The UTC calendar date of a count of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86_400)).cast("int"))
