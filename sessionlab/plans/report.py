"""The whole session job: hits to one stored session table and six reports.

The hits are scanned and sessionized once; the session table (one row per
session with its bounds, length, hit count and distinct URLs) is written to
the shared folder and every report reads that table:

1. top k sessions by distinct URLs;
2. a repeatable preview of the first sessions in key order;
3. the overall mean session length;
4. the mean session length per client;
5. top k sessions by length;
6. top k clients by total session time.

Keys, gap and k are parameters; the defaults are the client address, 900
seconds of inactivity and 10.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from sessionlab.operators.metrics import client_means, client_totals, overall_mean, session_table
from sessionlab.operators.ranking import DEFAULT_K, first_n, top_k
from sessionlab.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_GAP_SECONDS,
    SESSION_ID,
)
from sessionlab.plans.storage import stored, write_table
from sessionlab.runtime import run_dir

PREVIEW_ROWS = 100
SESSION_COLUMNS = ("beg_time", "end_time", "ses_len", "hits", "distinct_urls")


@dataclass
class SessionReport:
    """Sessions of ``hits`` and the reports over them.

    ``hits`` needs the key columns, ``epoch_ts`` and ``url``.  Call
    :meth:`run` once; it stores the session table and returns it, and the
    report methods then read the stored table.
    """

    spark: SparkSession
    hits: DataFrame
    keys: Sequence[str] = ("client_ip",)
    gap: int = DEFAULT_GAP_SECONDS
    k: int = DEFAULT_K
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS
    distinct: str = "exact"
    null_safe_keys: bool = False
    folder: str | None = None
    extra: Sequence[Column] = ()
    _sessions: DataFrame | None = field(default=None, init=False, repr=False)

    @property
    def session_keys(self) -> list[str]:
        return [*self.keys, SESSION_ID]

    def build(self) -> DataFrame:
        """The session table as a plan, not yet stored."""
        table = session_table(
            self.hits, list(self.keys), self.gap, self.bucket_seconds, url="url",
            distinct=self.distinct, extra=self.extra, null_safe_keys=self.null_safe_keys,
        )
        more = [c for c in table.columns if c not in {*self.session_keys, *SESSION_COLUMNS}]
        return table.select(*self.session_keys, *SESSION_COLUMNS, *more)

    def run(self) -> DataFrame:
        """Compute, store and return the session table."""
        if self._sessions is None:
            self.folder = self.folder or run_dir(self.spark, "session_report")
            self._sessions = stored(self.build(), f"{self.folder}/sessions")
        return self._sessions

    def run_all(self) -> DataFrame:
        """Store the session table and, beside it, each of the six reports; return the sessions."""
        sessions = self.run()
        for name, report in self.reports().items():
            write_table(report, f"{self.folder}/{name}")
        return sessions

    @property
    def sessions(self) -> DataFrame:
        return self.run()

    def top_sessions_by_urls(self) -> DataFrame:
        return top_k(self.sessions.select(*self.session_keys, "distinct_urls"),
                     "distinct_urls", self.session_keys, self.k)

    def preview(self, n: int = PREVIEW_ROWS) -> DataFrame:
        return first_n(self.sessions.select(*self.session_keys, "end_time", "beg_time", "ses_len"),
                       self.session_keys, n)

    def overall_mean(self) -> DataFrame:
        return overall_mean(self.sessions)

    def mean_by_client(self) -> DataFrame:
        return client_means(self.sessions, list(self.keys))

    def top_sessions_by_length(self) -> DataFrame:
        cols = [*self.session_keys, "end_time", "beg_time", "ses_len"]
        return top_k(self.sessions.select(*cols), "ses_len", self.session_keys, self.k)

    def top_clients_by_time(self) -> DataFrame:
        return top_k(client_totals(self.sessions, list(self.keys)), "total_ses_len", list(self.keys), self.k)

    def reports(self) -> dict[str, DataFrame]:
        """All six reports by name."""
        return {
            "top_sessions_by_urls": self.top_sessions_by_urls(),
            "preview": self.preview(),
            "overall_mean": self.overall_mean(),
            "mean_by_client": self.mean_by_client(),
            "top_sessions_by_length": self.top_sessions_by_length(),
            "top_clients_by_time": self.top_clients_by_time(),
        }
