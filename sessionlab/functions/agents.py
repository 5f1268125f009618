"""User-agent reduction to a browser family without version."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker substring and family, tried in this order; anything else is 'Other'.
AGENT_FAMILIES = (
    ("Edg/", "Edge"),
    ("Chrome/", "Chrome"),
    ("Firefox/", "Firefox"),
    ("Safari/", "Safari"),
)
OTHER_FAMILY = "Other"


def ua_family(ua: Column | str) -> Column:
    """Browser family of a user agent, case-sensitive on the markers; null for a null agent."""
    c = F.col(ua) if isinstance(ua, str) else ua
    expr = None
    for marker, family in AGENT_FAMILIES:
        test = c.contains(marker)
        expr = F.when(test, F.lit(family)) if expr is None else expr.when(test, F.lit(family))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(OTHER_FAMILY)))
