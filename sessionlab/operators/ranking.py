"""Top-k reports with a total, repeatable order.

``orderBy(...).limit(k)`` is planned as a take-ordered operator: every task
keeps only its best k rows and the final merge sees k rows per task, so the
report never sorts or gathers the whole table.  Ties are broken by the key
columns ascending (string keys compare by code point).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 10


def top_k(df: DataFrame, metric: str, tie_keys: Sequence[str], k: int = DEFAULT_K,
          rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``tie_keys``, ranked 1..k."""
    if k <= 0:
        raise ValueError("k must be positive")
    order = [F.col(metric).desc(), *[F.col(c).asc() for c in tie_keys]]
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ascending key order: a repeatable preview."""
    return df.orderBy(*[F.col(c).asc() for c in keys]).limit(n)
