"""Inactivity sessionization that stays balanced under hot keys.

A session of a key is a maximal run of its hits in which consecutive hits are
less than ``gap`` seconds apart, on times floored to whole seconds.  Hits with
equal seconds always share a session, so sessions depend only on the set of
distinct seconds of each key.  The engine therefore works in three levels:

1. hits -> seconds: one row per (key, second), built with map-side partial
   aggregation, so a crawler or NAT address that makes a third of all hits is
   combined before any shuffle;
2. seconds are ordered and cut inside (key, time bucket) windows, which hold
   at most ``bucket_seconds`` rows each however hot the key;
3. a per-key window over the small bucket summaries (one row per active
   bucket) links a bucket's first segment to the previous bucket's last one
   and gives every bucket its session-number offset.

The labels are then joined back to the seconds, and from there to the hits on
(key, second), which spreads a hot key over its seconds.  No step sorts all
hits of one key in one task, nothing is collected, and no side is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_GAP_SECONDS = 900
DEFAULT_BUCKET_SECONDS = 86_400
HIT_BUCKET_SECONDS = 3_600  # for windows over hits, of which a second may hold many

EPOCH = "epoch_ts"
SESSION_ID = "user_session_id"
PREV_EPOCH = "epoch_prev_ts"
RUN = "run"
BUCKET = "bucket"

_B = "_sl_bucket"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _with_join_keys(df: DataFrame, keys: list[str], null_safe: bool) -> tuple[DataFrame, list[str]]:
    """Columns to partition and join on; nullable keys become (is-null, value-or-default) pairs.

    A null key value is a group of its own.  Plain equality would drop it in
    a join, and a null-safe join condition would make Spark repartition both
    sides; a pair of never-null columns keeps an ordinary equi-join on the
    same columns the windows are partitioned by.
    """
    if not null_safe:
        return df, keys
    out, cols = df, []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        out = (out.withColumn(f"_nk{i}", F.col(k).isNull())
                  .withColumn(f"_vk{i}", F.coalesce(F.col(k), default)))
        cols += [f"_nk{i}", f"_vk{i}"]
    return out, cols


def _drop_join_keys(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_nk") or c.startswith("_vk")])


def second_counts(hits: DataFrame, keys: str | Sequence[str], epoch: str = EPOCH,
                  *aggs: Column) -> DataFrame:
    """One row per (keys, second) with ``hits``, the number of hits in it, plus ``aggs``."""
    ks = _keys(keys)
    return hits.groupBy(*ks, epoch).agg(F.count(F.lit(1)).alias("hits"), *aggs)


def in_runs(rows: DataFrame, keys: str | Sequence[str], gap: int = DEFAULT_GAP_SECONDS,
            bucket_seconds: int = HIT_BUCKET_SECONDS, epoch: str = EPOCH) -> DataFrame:
    """Add ``bucket`` and ``run``: the first second of the row's run, a piece of a session within one time bucket.

    ``rows`` are hits or seconds.  They are moved and sorted once, and a busy key is
    dealt over its buckets.  :func:`number_runs` joins the runs of a session.
    """
    if gap <= 0:
        raise ValueError("gap must be a positive number of seconds")
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    e = F.col(epoch)
    in_bucket = Window.partitionBy(*_keys(keys), BUCKET).orderBy(epoch)
    before = F.lag(epoch).over(in_bucket)
    rows = rows.withColumn(BUCKET, F.floor(e / F.lit(bucket_seconds)))
    rows = rows.withColumn("_sl_opened", F.when(before.isNull() | (e - before >= gap), e))
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(RUN, F.max("_sl_opened").over(so_far)).drop("_sl_opened")


def number_runs(runs: DataFrame, keys: str | Sequence[str], gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Add ``user_session_id`` to runs, given one row each with ``run`` and its last second ``end_time``.

    A key has at most one run per ``gap`` seconds and one more per bucket, however many hits.
    """
    in_time = Window.partitionBy(*_keys(keys)).orderBy(RUN)
    before = F.lag("end_time").over(in_time)
    opens = F.when(F.col(RUN) - before < gap, 0).otherwise(1)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.withColumn("_sl_opens", opens).withColumn(SESSION_ID, F.sum("_sl_opens").over(so_far)).drop("_sl_opens")


def label_seconds(
    seconds: DataFrame,
    keys: str | Sequence[str],
    gap: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    epoch: str = EPOCH,
    carry: Sequence[str] = (),
    null_safe_keys: bool = False,
) -> DataFrame:
    """Number the sessions of each key over its distinct seconds.

    ``seconds`` has one row per (keys, ``epoch``).  Adds ``epoch_prev_ts``,
    the key's previous distinct second (null on its first), and
    ``user_session_id``, counting the key's sessions from 1 in time order; a
    second opens a session when it is the key's first or at least ``gap``
    seconds after the previous one.  For each column ``c`` in ``carry`` adds
    ``prev_<c>``, its value on the previous second.  Set ``null_safe_keys``
    when a key column may be null and null is a key value of its own.
    """
    if gap <= 0:
        raise ValueError("gap must be a positive number of seconds")
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    s, ks = _with_join_keys(seconds, _keys(keys), null_safe_keys)
    e = F.col(epoch)
    s = s.withColumn(_B, F.floor(e / F.lit(bucket_seconds)))

    in_bucket = Window.partitionBy(*ks, _B).orderBy(epoch)
    prev_local = F.lag(epoch).over(in_bucket)
    s = s.withColumn("_sl_prev", prev_local)
    for c in carry:
        s = s.withColumn(f"_sl_prev_{c}", F.lag(c).over(in_bucket))
    opens = (F.col("_sl_prev").isNull() | (e - F.col("_sl_prev") >= gap)).cast("int")
    s = s.withColumn(
        "_sl_seg",
        F.sum(opens).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    # One row per active (key, bucket): its span, segment count and last carried values.
    summary = s.groupBy(*ks, _B).agg(
        F.min(epoch).alias("_sl_first"),
        F.max(epoch).alias("_sl_last"),
        F.max("_sl_seg").alias("_sl_segs"),
        *[F.max_by(c, epoch).alias(f"_sl_last_{c}") for c in carry],
    )
    across = Window.partitionBy(*ks).orderBy(_B)
    prev_last = F.lag("_sl_last").over(across)
    summary = summary.withColumn("_sl_prev_last", prev_last)
    for c in carry:
        summary = summary.withColumn(f"_sl_prev_last_{c}", F.lag(f"_sl_last_{c}").over(across))
    continues = (F.col("_sl_prev_last").isNotNull()
                 & (F.col("_sl_first") - F.col("_sl_prev_last") < gap)).cast("int")
    summary = summary.withColumn("_sl_cont", continues)
    summary = summary.withColumn(
        "_sl_offset",
        F.coalesce(
            F.sum(F.col("_sl_segs") - F.col("_sl_cont")).over(
                across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*ks, _B, "_sl_prev_last", "_sl_cont", "_sl_offset",
             *[f"_sl_prev_last_{c}" for c in carry])

    out = s.join(summary, on=ks + [_B], how="inner")
    first_in_bucket = F.col("_sl_prev").isNull()
    out = out.withColumn(PREV_EPOCH, F.coalesce(F.col("_sl_prev"), F.col("_sl_prev_last")))
    out = out.withColumn(
        SESSION_ID,
        (F.col("_sl_offset") + F.col("_sl_seg") - F.col("_sl_cont")).cast("long"),
    )
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(first_in_bucket, F.col(f"_sl_prev_last_{c}")).otherwise(F.col(f"_sl_prev_{c}")),
        )
    internal = [c for c in out.columns if c.startswith("_sl_")]
    return _drop_join_keys(out.drop(*internal))


def label_hits(hits: DataFrame, labels: DataFrame, keys: str | Sequence[str],
               epoch: str = EPOCH, null_safe_keys: bool = False) -> DataFrame:
    """Attach ``user_session_id`` from labelled seconds to every hit, by (keys, second)."""
    ks = _keys(keys)
    left, jk = _with_join_keys(hits, ks, null_safe_keys)
    right, _ = _with_join_keys(labels.select(*ks, epoch, SESSION_ID), ks, null_safe_keys)
    if null_safe_keys:
        right = right.drop(*ks)
    return _drop_join_keys(left.join(right, on=jk + [epoch], how="inner"))


def sessionize(
    hits: DataFrame,
    keys: str | Sequence[str],
    gap: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    epoch: str = EPOCH,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Every hit with its key's ``user_session_id``; all hits are kept."""
    ks = _keys(keys)
    labels = label_seconds(second_counts(hits, ks, epoch), ks, gap, bucket_seconds, epoch,
                           null_safe_keys=null_safe_keys)
    return label_hits(hits, labels, ks, epoch, null_safe_keys)


def hit_sequence(
    hits: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    gap: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    epoch: str = EPOCH,
    previous_of: str | None = None,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Per-hit view of each key's ordered hits.

    Hits of a key are ordered by ``epoch`` then the ``order`` columns (which
    should make the order total).  Adds ``epoch_prev_ts`` and ``diff_ses``
    (previous hit's second and the difference, null on the key's first hit),
    ``session`` (1 when the hit opens a session, else 0), ``user_session_id``
    and, when ``previous_of`` names a column, ``previous_<col>`` with that
    column's value on the previous hit.

    Only hits within one second of one key are sorted together; the links
    between seconds come from :func:`label_seconds`.
    """
    ks = _keys(keys)
    h, jk = _with_join_keys(hits, ks, null_safe_keys)
    in_second = Window.partitionBy(*jk, epoch).orderBy(*order)
    h = h.withColumn("_hs_rn", F.row_number().over(in_second))
    extra = []
    carry = []
    if previous_of is not None:
        h = h.withColumn("_hs_prev", F.lag(previous_of).over(in_second))
        extra = [F.max_by(previous_of, F.struct(*order)).alias("_hs_last")]
        carry = ["_hs_last"]
    seconds = second_counts(h, jk, epoch, *extra)
    labels = label_seconds(seconds, jk, gap, bucket_seconds, epoch, carry=carry)
    wanted = [*jk, epoch, SESSION_ID, PREV_EPOCH] + (["prev__hs_last"] if carry else [])
    out = h.join(labels.select(*wanted), on=jk + [epoch], how="inner")
    first = F.col("_hs_rn") == 1
    prev_e = F.when(first, F.col(PREV_EPOCH)).otherwise(F.col(epoch))
    out = out.withColumn(PREV_EPOCH, prev_e)
    out = out.withColumn("diff_ses", F.col(epoch) - F.col(PREV_EPOCH))
    out = out.withColumn(
        "session",
        F.when(F.col(PREV_EPOCH).isNull() | (F.col("diff_ses") >= gap), 1).otherwise(0),
    )
    if previous_of is not None:
        out = out.withColumn(
            f"previous_{previous_of}",
            F.when(first, F.col("prev__hs_last")).otherwise(F.col("_hs_prev")),
        ).drop("prev__hs_last", "_hs_prev")
    return _drop_join_keys(out.drop("_hs_rn"))
