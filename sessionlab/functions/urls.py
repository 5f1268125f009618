"""Request targets, URLs without query strings and static-asset detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes that mark a static asset; compared without regard to case.
STATIC_SUFFIXES = (".jpg", ".css", ".js", ".png")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_query(url: Column | str) -> Column:
    """The URL cut before its first '?'; a URL without '?' is kept whole, fragment included."""
    return F.substring_index(_col(url), "?", 1)


def request_target(request: Column | str) -> Column:
    """Second token of a request line split at single spaces; null when there is none."""
    return F.get(F.split(_col(request), " "), 1)


def request_url(request: Column | str) -> Column:
    """The request target without its query string.

    Scheme, host, port, case, escapes and a fragment not behind a '?' are
    kept; the method and protocol are ignored.  Null without a second token,
    '' for a target that starts with '?'.
    """
    return without_query(request_target(request))


def is_static_asset(url: Column | str, suffixes: tuple[str, ...] = STATIC_SUFFIXES) -> Column:
    """True when the URL ends with one of ``suffixes``, case ignored; null for a null URL."""
    lowered = F.lower(_col(url))
    test = F.lit(False)
    for suffix in suffixes:
        test = test | lowered.endswith(suffix.lower())
    return test
