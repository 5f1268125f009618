"""The access-log line grammar and its field split, as Spark column expressions.

A well-formed line has exactly 15 tokens joined by single spaces with nothing
before or after.  Tokens 1-11, 14 and 15 are non-empty and hold no whitespace;
tokens 3 and 4 are ``address:port`` and are split at their last colon (so an
IPv6 client keeps its colons); tokens 12 and 13 are double-quoted, may be
empty or contain spaces, and hold no double quote.  That yields 17 fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 17 field names of a split line, in line order.
LOG_FIELDS = (
    "time",
    "elb",
    "client_ip",
    "client_port",
    "backend_ip",
    "backend_port",
    "req_time",
    "backend_time",
    "response_time",
    "elb_status_code",
    "backend_status_code",
    "recv_bytes",
    "sent_bytes",
    "request",
    "ua",
    "ssl_cipher",
    "ssl_protocol",
)

_BARE = r"(\S+)"
_PAIR = r"(\S+):(\S+)"
_QUOTED = r'"([^"]*)"'

# One capture group per field; a greedy first group splits a pair at its last colon.
LOG_LINE_PATTERN = (
    "^"
    + " ".join([_BARE, _BARE, _PAIR, _PAIR] + [_BARE] * 7 + [_QUOTED, _QUOTED, _BARE, _BARE])
    + r"\z"  # unlike $, not before a final line break
)

# Joins the 17 groups with a newline, which a line read from a text file never holds.
_SEPARATOR = "\n"
_JOINED = _SEPARATOR.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def is_well_formed(value: Column | str) -> Column:
    """True when the line matches the grammar, false otherwise (null for a null line)."""
    return F.col(value).rlike(LOG_LINE_PATTERN) if isinstance(value, str) else value.rlike(LOG_LINE_PATTERN)


def split_parts(value: Column | str) -> Column:
    """The 17 groups of a well-formed line as an array, from one regular-expression pass.

    One replacement rewrites the line into its groups joined by newlines and
    a split cuts them apart, which is several times cheaper than one
    extraction per field.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.regexp_replace(v, LOG_LINE_PATTERN, _JOINED), _SEPARATOR)


def field_from_parts(parts: Column | str, value: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) from :func:`split_parts` output.

    A value that itself holds newlines splits into the wrong number of parts;
    for such a value the field falls back to its own extraction, so the
    result is exact for any input.
    """
    p = F.col(parts) if isinstance(parts, str) else parts
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(F.size(p) == len(LOG_FIELDS), F.get(p, index))
            .otherwise(F.regexp_extract(v, LOG_LINE_PATTERN, index + 1)))


def with_fields(df: DataFrame, fields=LOG_FIELDS, value: str = "value", keep=()) -> DataFrame:
    """``keep`` columns followed by the requested text ``fields`` of well-formed lines.

    The split array is computed in its own projection so that Spark
    evaluates the regular expression once per line, not once per field.
    """
    staged = df.select(*keep, F.col(value).alias("_line"), split_parts(value).alias("_parts"))
    index = {name: i for i, name in enumerate(LOG_FIELDS)}
    return staged.select(*keep, *[field_from_parts("_parts", "_line", index[f]).alias(f) for f in fields])


def line_fields(df: DataFrame, fields=LOG_FIELDS, value: str = "value", keep=(),
                flag: str = "well_formed") -> DataFrame:
    """Every line as ``keep`` columns, a ``flag`` column and the requested text ``fields``.

    The grammar test and the split share one regular-expression pass: the
    replacement that joins the groups changes every matching line (spaces
    between tokens become newlines) and leaves any other line as it is.  The
    fields of a line that is not well formed are meaningless; filter on
    ``flag`` after any aggregation, since a filter placed directly on this
    output would be pushed below the projection and repeat the expression.
    """
    joined = df.select(*keep, F.col(value).alias("_line"),
                       F.regexp_replace(F.col(value), LOG_LINE_PATTERN, _JOINED).alias("_joined"))
    staged = joined.select(*keep, "_line", (F.col("_joined") != F.col("_line")).alias(flag),
                           F.split("_joined", _SEPARATOR).alias("_parts"))
    index = {name: i for i, name in enumerate(LOG_FIELDS)}
    return staged.select(*keep, flag,
                         *[field_from_parts("_parts", "_line", index[f]).alias(f) for f in fields])


def token(value: Column | str, index: int) -> Column:
    """One field of a well-formed line by its LOG_FIELDS position (0-based); '' when not well formed."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract(v, LOG_LINE_PATTERN, index + 1)
