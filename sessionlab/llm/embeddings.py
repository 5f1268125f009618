"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Iterative quantisation learns, from a bounded sample, a rotation under which the
signs of the coordinates are balanced bits that keep angles well.  The bits are
cut into substrings; each is the key of one table.  Vectors that share a substring
are candidates and are compared by the cosine of their original values.

The number of vectors sets the substring length, so that buckets keep about the
same size, and from it follows the number of tables that finds a pair at the
threshold with probability ``RECALL``; closer pairs are found more surely.  More
bits than dimensions come from further rotations.  Vectors of each length have
rotations and tables of their own; where no label has more than ``BUCKET`` of a
length, all of them are compared.

Equal vectors are compared once.  A bucket with more than ``BLOCK`` vectors is
dealt into blocks and each pair of blocks is a unit of work of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlab.operators.components import connected_components
from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir

THRESHOLD = 0.93
RECALL = 0.98
SAMPLE = 10_000
ITERATIONS = 50
BUCKET = 64
LEAST_BITS, MOST_BITS = 8, 24
BLOCK = 1024


def learn_rotation(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """The rotation that brings the unit vectors of ``sample`` closest to their signs."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(ITERATIONS if len(sample) else 0):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def table_layout(vectors: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Substring length in bits and number of tables for this many vectors under one label."""
    bits = min(max(math.ceil(math.log2(max(vectors, 1) / BUCKET)) if vectors > BUCKET else 0, LEAST_BITS), MOST_BITS)
    clean = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - clean))


def _rotations(points: DataFrame, length: int, most: int, threshold: float) -> tuple[int, int, np.ndarray]:
    """Substring length, number of tables and rotations for the vectors of one length, ``most`` under one label."""
    if most <= BUCKET:
        return 0, 1, np.empty((length, 0))
    bits, tables = table_layout(most, threshold)
    sample = points.where(F.col("length") == length).orderBy(F.xxhash64("vector")).select("vector").limit(SAMPLE).toArrow()["vector"]
    known = _unit(_matrix(sample.combine_chunks()))
    turns = [learn_rotation(known, seed) for seed in range(math.ceil(bits * tables / length))]
    return bits, tables, np.hstack(turns)[:, :bits * tables]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least reachable index of each of ``n`` points under the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while True:
        new = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links within each unit of work; rows arrive sorted by unit.

    A pair that shares several tables counts in the first of them.
    """
    out: list[list[np.ndarray]] = [[], [], []]
    held: list[pa.RecordBatch] = []

    def work(rows: pa.Table) -> None:
        ids, times = rows["class"].to_numpy(), rows["times"].to_numpy()
        x, codes = _unit(_matrix(rows["vector"].combine_chunks())), _matrix(rows["codes"].combine_chunks()).astype(np.int64)
        table, side = rows["table"][0].as_py(), rows["side"].to_numpy()
        first = np.flatnonzero(side == 0)
        second = np.flatnonzero(side == 1) if side.any() else first
        a, b = np.nonzero(x[first] @ x[second].T >= threshold)
        a, b = first[a], second[b]
        if second is first:
            a, b = a[a < b], b[a < b]
        if table and len(a):
            fresh = np.ones(len(a), bool)
            for t in range(table):
                fresh &= codes[a, t] != codes[b, t]
            a, b = a[fresh], b[fresh]
        if len(a):
            links = np.bincount(a, times[b], len(ids)) + np.bincount(b, times[a], len(ids))
            some = np.flatnonzero(links)
            for column, values in zip(out, (ids[some], links[some].astype(np.int64), ids[_roots(a, b, len(ids))[some]])):
                column.append(values)

    def flush() -> pa.RecordBatch:
        arrays = [pa.array(np.concatenate(c) if c else np.empty(0, np.int64)) for c in out]
        for c in out:
            c.clear()
        return pa.RecordBatch.from_arrays(arrays, ["class", "links", "root"])

    unit = None
    for batch in batches:
        units = batch["unit"].to_numpy()
        cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and units[start] != unit:
                work(pa.Table.from_batches(held))
                held = []
            if end > start:
                unit = units[start]
                held.append(batch.slice(start, end - start))
        yield flush()
    if held:
        work(pa.Table.from_batches(held))
    yield flush()


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and components of all vectors (``vec_id, embedding, label``) with equal labels and lengths.

    Returns ``vec_id, n_links`` (other vectors at cosine ``threshold`` or more),
    ``component_id`` (smallest id reachable) and ``kept`` (it is the smallest), one row
    per input row.  A vector links with nothing if it or its label is null, if it is
    zero, or holds a null, NaN or infinity.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.exists("vector", lambda v: v != 0)
              & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Zeros of either sign are the same number but not the same bits.
    plain = F.transform("vector", lambda v: v + F.lit(0.0))
    keys = [F.xxhash64("label", plain).alias("h1"), F.xxhash64(F.lit(1), "label", plain).alias("h2")]
    named = rows.where("usable").select("vec_id", "label", "vector", *keys)
    classes = stored(named.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("times"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("class", F.monotonically_increasing_id()), f"{folder}/classes")
    points = classes.select("class", "label", F.size("vector").alias("length"), "times", "vector")
    most = points.groupBy("label", "length").count().groupBy("length").agg(F.max("count").alias("most")).collect()
    rotations = {r["length"]: _rotations(points, r["length"], r["most"], threshold) for r in most}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            codes = np.empty(len(lengths), object)
            for length in np.unique(lengths).tolist():
                bits, tables, turns = rotations[length]
                rows = np.flatnonzero(lengths == length)
                signs = (_unit(_matrix(batch["vector"].take(pa.array(rows)))) @ turns >= 0).reshape(len(rows), tables, bits)
                for row, code in zip(rows.tolist(), (signs @ (1 << np.arange(bits))).astype(np.int32)):
                    codes[row] = code
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "codes"])

    coded = stored(points.mapInArrow(encode, points.withColumn("codes", F.array().cast("array<int>")).schema), f"{folder}/codes")
    bucket = ["label", "length", "table", "key"]
    full = (coded.select("label", "length", F.posexplode("codes").alias("table", "key")).groupBy(*bucket).agg(F.count("*").alias("n"))
            .where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    placed = coded.select("*", F.posexplode("codes").alias("table", "key")).join(full, bucket)
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    units = placed.withColumn("own", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "class", "times", "vector", "codes", "table", (F.col("own") > F.col("other")).cast("int").alias("side"),
        F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = stored(units.repartition(count, "unit").sortWithinPartitions("unit").mapInArrow(
        lambda batches: _compare(batches, threshold), "class long, links long, root long"), f"{folder}/links")

    roots = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    per_class = (classes.select("class", "h1", "h2", "first", "times")
                 .join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
                 .join(roots, F.col("class") == F.col("node"), "left")
                 .select("h1", "h2", "first", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", "class").alias("root")))
    least = per_class.groupBy("root").agg(F.min("first").alias("component_id"))
    result = named.select("vec_id", "h1", "h2").join(per_class.join(least, "root"), ["h1", "h2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
