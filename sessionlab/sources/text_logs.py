"""Reading folders of plain and gzip access-log text files.

``spark.read.text`` reads both kinds (gzip by its ``.gz`` suffix) and splits
large plain files into blocks read in parallel; a gzip file is one block.
Line numbers are not part of the text source, so they are rebuilt without a
per-file sort: each row gets its file and block start from the hidden
``_metadata`` column and a position from ``monotonically_increasing_id``,
which counts rows of one task consecutively.  A small aggregate gives each
(file, block) its line count, a per-file running sum over blocks gives each
block its first line number, and a join adds it back.  No task ever holds a
whole file.  The rows are written to the shared folder first: Spark chooses
blocks by the cores it finds, and two readings could be cut differently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlab.plans.storage import stored_in_run

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file below ``folder``: log_file, delivered_at, value.

    ``log_file`` is the path relative to ``folder`` without a ``.gz`` suffix and
    ``delivered_at`` the file's modification time.  Empty lines are kept; only a newline
    ends a line.
    """
    return _lines(spark, folder).select("log_file", "delivered_at", "value")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            _relative_path(F.col("_metadata.file_path"), folder).alias("log_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            "value",
        )
    )


def read_delivered_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of :func:`read_log_lines` with ``line_no``, which counts from 1 within each file.

    This is the input of the session job over raw lines.
    """
    raw = stored_in_run(spark, _lines(spark, folder), "text_logs", "lines")
    blocks = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    numbered = raw.join(blocks.select("_path", "_block", "_before", "_first_pos"), ["_path", "_block"])
    line_no = F.col("_before") + F.col("_pos") - F.col("_first_pos") + 1
    return numbered.select("log_file", "delivered_at", line_no.alias("line_no"), "value")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file below ``folder``: log_file, line_no, value."""
    return read_delivered_logs(spark, folder).select("log_file", "line_no", "value")


def _relative_path(uri: Column, folder: str) -> Column:
    """The path below ``folder`` of a file given by its URI, as the file is named, without a gzip suffix."""
    # In a URI a space is '%20' and a percent sign '%25', but a plus sign stands for itself.
    path = F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), SCHEME, "")
    root = "/" + re.sub(SCHEME, "", folder).strip("/") + "/"
    below = F.substring(path, F.instr(path, root) + len(root), F.length(path)) if root != "//" else F.substring(path, 2, F.length(path))
    return F.regexp_replace(below, r"\.gz$", "")
