"""Raw log lines are read as they are stored, without a shuffle."""

from __future__ import annotations

from sessionlab.sources.tables import log_lines


def test_reading_lines_has_no_shuffle(spark, sf0001):
    plan = log_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
