"""sessionlab: sessionization of web access logs and event streams on Spark.

The package turns raw load-balancer access-log lines, already split log
records, front-end beacons or any table of timestamped events into sessions
split by inactivity, and reports on them: session lengths, hits and distinct
URLs per session, overall and per-client means, and the most engaged clients.

Layout:

* ``functions``  column expressions (log grammar, instants, URLs, agents).
* ``sources``    readers for log folders and stored tables.
* ``operators``  DataFrame -> DataFrame building blocks (ingest, sessions,
  metrics, ranking).
* ``plans``      whole jobs over named tables, one function per report.
* ``streaming``  Structured Streaming versions of ingest and sessionization.
"""

from sessionlab.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_GAP_SECONDS,
    label_seconds,
    label_hits,
    second_counts,
)

__all__ = [
    "DEFAULT_BUCKET_SECONDS",
    "DEFAULT_GAP_SECONDS",
    "label_seconds",
    "label_hits",
    "second_counts",
]
