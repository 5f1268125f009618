"""Readers for the stored input tables.

Each table is a Parquet dataset in a folder of tables.  Reading through
``spark.read.parquet`` keeps Catalyst's column pruning and filter push-down:
a job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlab.runtime import table_path

LOG_LINES = "lb_log_lines"
LOG_RECORDS = "lb_records"
BEACONS = "beacon_hits"
EVENTS = "events"
PAGES = "pages"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw access-log lines: log_file, delivered_at, line_no, value."""
    return read_table(spark, folder, LOG_LINES)


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log records already split into the 17 text fields."""
    return read_table(spark, folder, LOG_RECORDS)


def beacons(spark: SparkSession, folder: str) -> DataFrame:
    """Front-end page-view beacons."""
    return read_table(spark, folder, BEACONS)


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Generic timestamped events keyed by user."""
    return read_table(spark, folder, EVENTS)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages with their URLs."""
    return read_table(spark, folder, PAGES)
