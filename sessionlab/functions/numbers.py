"""Strict text-to-number conversion for log fields.

A field becomes a number only when its text is a plain number of that kind:
optional minus sign and digits for integers, plus an optional fraction for
decimals.  '-' and anything else give null; '-1' gives -1.  Spark's own cast
would also accept padding, 'NaN' or 'Infinity', which a log field never means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_INTEGER = r"^-?[0-9]+$"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def to_long(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))


def to_double(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
