"""Joining two tables of events by nearness in time.

For every row of one table the row of the other with the same keys that is nearest
in time, before or after, within a limit.  Time is cut into slices as long as the
limit, so a near event lies in the row's slice or a neighbouring one; events are
filed under all three.  One task then orders the rows of one key and slice only,
however busy the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def nearest_in_time(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, value: str,
                    tie: Column, within_seconds: int) -> DataFrame:
    """``rows`` with ``value`` of the nearest event less than ``within_seconds`` away, else null.

    Both tables have the ``keys`` (exact match, null matches nothing) and the instant
    ``at``; ``value`` is a column of ``events`` only.  Of equally near events the
    earlier wins, of simultaneous ones the least ``tie``.
    """
    micros = F.unix_micros(at)
    bucket = F.floor(micros / F.lit(within_seconds * MICROS)).cast("long")
    single = events.dropna(subset=[*keys]).groupBy(*keys, at).agg(F.min_by(value, tie).alias(value))
    filed = single.select(*keys, F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_slice"), micros.alias("_at"),
                          F.struct(micros.alias("at"), value).alias("_event"))
    hits = rows.select(*keys, bucket.alias("_slice"), micros.alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = hits.unionByName(filed, allowMissingColumns=True)
    slice_of = Window.partitionBy(*keys, "_slice")
    # An event at the very instant of a row comes first in the first order, so it counts as before.
    before = F.last("_event", ignorenulls=True).over(
        slice_of.orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.last("_event", ignorenulls=True).over(
        slice_of.orderBy(F.col("_at").desc(), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_before", before).withColumn("_after", after).where("_row is not null")
    back, ahead = F.col("_at") - F.col("_before.at"), F.col("_after.at") - F.col("_at")
    limit = within_seconds * MICROS
    nearest = F.when((back < limit) & (ahead.isNull() | (back <= ahead)), F.col(f"_before.{value}")).when(ahead < limit, F.col(f"_after.{value}"))
    return found.select("_row.*", nearest.alias(value))
