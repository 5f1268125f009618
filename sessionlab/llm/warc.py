"""WARC archives: writing pages as records and reading records back by their chain.

Every record states its length, so each record start implies the next.  A reader
that looks for the record mark alone would also stop at marks inside payloads.
Here tasks list every mark of their part of a file with the successor its header
implies; pointer jumping from the start of each file then keeps exactly the
records on the chain, in a number of rounds logarithmic in the records per file.

Files are read through Spark's text source, split at the record mark, so archives
may lie in any storage Spark reads and a large file is read by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sessionlab.plans.storage import read_stored, stored
from sessionlab.runtime import run_dir

MARK = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
BIN_BYTES = 1 << 20


def base32(hex_digest: Column) -> Column:
    """A SHA-1 hex digest in base 32: each 5 hex digits make 4 characters."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to files at ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a ``response``; the others are ``revisit`` records without a
    payload that refer to it.  Null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                        html.alias("html"), F.sha1(html).alias("digest"))
    # Stored, so that Spark knows its size: while few payloads repeat, the pages
    # themselves need no shuffle.
    first = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                   f"{run_dir(pages.sparkSession, 'warc')}/repeated")
    again = F.col("first").isNotNull() & (F.octet_length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    head = F.concat_ws(
        "\r\n", F.concat(F.lit(MARK + "WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("null")), F.lit(">")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("digest"))),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html").cast("string")), F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(F.octet_length("html")).cast("string")))
    record = F.concat(head, F.lit(BLANK), F.when(again, "").otherwise(F.col("html")))
    rows.join(first, "digest", "left").select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Text between marks: ``file, block, at, size, successor, data``.

    ``at`` counts bytes from the first piece of the same block; ``successor`` is the
    size of the record that the piece's header describes, mark included.
    """
    data = F.col("value").cast("binary")
    head = F.substring_index("value", BLANK, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:\x20*([0-9]{1,15})\x20*\r?$", 1)
    whole = F.when((length != "") & F.contains("value", F.lit(BLANK)),
                   len(MARK) + F.octet_length(head) + 2 * len(BLANK) + length.cast("long"))
    lines = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        (F.octet_length("value") + len(MARK)).cast("long").alias("size"), whole.alias("successor"), data.alias("data"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, end = None, 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            files, blocks = batch["file"].to_pylist(), batch["block"].to_pylist()
            at = np.zeros(len(sizes), np.int64)
            for i, key in enumerate(zip(files, blocks)):
                if key != last:
                    last, end = key, 0
                at[i] = end
                end += sizes[i]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], [*batch.schema.names, "at"])

    return lines.mapInArrow(place, lines.withColumn("at", F.lit(0).cast("long")).schema)


def _placed(pieces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pieces with ``start``, the place of their mark in the file."""
    return pieces.join(blocks, ["file", "block"]).withColumn("start", F.col("at") + F.col("before") - len(MARK))


def _on_chain(marks: DataFrame, folder: str) -> DataFrame:
    """``file, start`` of the records reachable from the start of each file."""
    jumps = stored(marks.where("successor is not null").select("file", "start", (F.col("start") + F.col("successor")).alias("next")), f"{folder}/jumps-0")
    reached = stored(marks.where("start = 0").select("file", "start"), f"{folder}/reached-0")
    known, turn = reached.count(), 0
    while True:
        turn += 1
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = stored(reached.union(ahead).distinct(), f"{folder}/reached-{turn}")
        now = reached.count()
        if now == known:
            return marks.select("file", "start").join(reached, ["file", "start"])
        known = now
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "start", F.col("further").alias("next")), f"{folder}/jumps-{turn}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives at ``path``: ``file, start, header, payload`` (binary).

    The files are read once and their pieces stored with their places: Spark cuts files
    by the cores it finds, so a second reading could be cut elsewhere.

    Marks inside payloads are no records; they stay part of the payload.  Files that
    don't begin with a record give none.
    """
    folder = run_dir(spark, "warc")
    read = _pieces(spark, path)
    read.write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = read_stored(read, f"{folder}/pieces")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(pieces.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
                    .select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before")), f"{folder}/blocks")
    marks = stored(_placed(pieces, blocks).where("start >= 0").select("file", "start", "size", "successor"), f"{folder}/marks")
    chain = stored(_on_chain(marks, folder), f"{folder}/chain")

    # A payload with marks inside came in several pieces.  Each of them lies in one
    # record, found by the fixed-size bins of the file that the record spans.
    records = marks.join(chain, ["file", "start"])
    cut = records.where(f"size < successor - {len(BLANK)}").select(
        "file", F.col("start").alias("owner"), (F.col("start") + F.col("successor")).alias("end"),
        F.explode(F.sequence(F.expr(f"start div {BIN_BYTES}"), F.expr(f"(start + successor) div {BIN_BYTES}"))).alias("bin"))
    loose = marks.join(chain, ["file", "start"], "left_anti").select("file", "start", F.expr(f"start div {BIN_BYTES}").alias("bin"))
    inner = loose.join(cut, ["file", "bin"]).where("start > owner and start < end").select("file", "start", "owner")
    # All other pieces are whole records.  The exceptions are stored, so that Spark
    # knows their size and shuffles no payloads while they are few.
    owners = (loose.select("file", "start").join(inner, ["file", "start"], "left")
              .unionByName(cut.select("file", F.col("owner").alias("start"), "owner").distinct()))
    exceptions = stored(owners.withColumn("exception", F.lit(True)), f"{folder}/exceptions")
    parts = (_placed(pieces, blocks).where("start >= 0").select("file", "start", "data")
             .join(exceptions, ["file", "start"], "left"))
    joined = (parts.where("owner is not null").groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("start", "data"))).alias("parts"))
              .select("file", "owner", F.aggregate(
                  F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0))["data"],
                  lambda whole, p: F.concat(whole, F.lit(MARK).cast("binary"), p["data"])).alias("data")))
    whole = parts.where("exception is null").select("file", F.col("start").alias("owner"), "data").unionByName(joined)
    header = F.substring_index(F.col("data").cast("string"), BLANK, 1)
    length = F.regexp_extract(header, r"(?im)^Content-Length:\x20*([0-9]{1,15})", 1).cast("int")
    return whole.select("file", F.col("owner").alias("start"), header.alias("header"),
                        F.substring("data", F.octet_length(header) + len(BLANK) + 1, length).alias("payload"))


def field(header: Column, name: str) -> Column:
    """The value of a named field of a record header; null if it has none."""
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:\x20*([^\r\n]*)", 1), F.lit(""))
