"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space: space, tab, line feed,
# vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
RUN = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states after each of ``items``, starting from ``first`` and moved on by ``step(state, item)``.

    An array that grows item by item is copied each time, so states are gathered in
    blocks, which keeps a list of hundreds of thousands of items a matter of seconds.
    """
    none = F.slice(F.array(first), 1, 0)

    def block(so_far: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(so_far["last"].alias("last"), none.alias("states")),
                           lambda s, item: let(step(s["last"], item), lambda new: F.struct(
                               new.alias("last"), F.concat(s["states"], F.array(new)).alias("states"))))
        return let(done, lambda d: F.struct(d["last"].alias("last"), F.concat(so_far["parts"], F.array(d["states"])).alias("parts")))

    parts = let(items, lambda a: F.transform(F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(RUN)), lambda i: F.slice(a, i, RUN)))
    return F.aggregate(parts, F.struct(first.alias("last"), F.slice(F.array(none), 1, 0).alias("parts")), block, lambda s: F.flatten(s["parts"]))
