"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint holds, for each of 64 bits, the majority of that bit over the
XXH64 hashes of the document's word shingles.  Documents whose fingerprints
differ in at most two bits are linked.

Candidates come from covering tables.  Each bit position carries a label, a
nonzero vector of three bits; for each of the seven nonzero vectors ``v``, table
``v`` keeps the positions whose label has an odd inner product with ``v``.  Two
labels always have a common orthogonal ``v``, so some table ignores both of any
two differing bits: every pair within the radius meets in a bucket, with
certainty.

Work stays linear in a bucket of any size.  Copies are first reduced to distinct
fingerprints.  The members of a shared bucket then meet at their one-bit
neighbours among the ignored positions: two fingerprints at distance two or less
have such a neighbour in common, and all that share one (65 at most) lie within
distance two of each other.  Linking each to the least of them keeps every
component without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlab.operators.components import connected_components
from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir

SEED = 42
BITS = 64
RADIUS = 2
SHINGLE_WORDS = 3
HASHES_AT_ONCE = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_tables(radius: int = RADIUS, bits: int = BITS) -> list[tuple[int, list[int]]]:
    """Per table its mask of compared positions and the single-bit masks of the ignored ones."""
    vectors = range(1, 1 << (radius + 1))
    labels = [vectors[i % len(vectors)] for i in range(bits)]
    tables = []
    for v in vectors:
        kept = [(label & v).bit_count() % 2 == 1 for label in labels]
        mask = sum(1 << i for i in range(bits) if kept[i])
        tables.append((_signed(mask), [_signed(1 << i) for i in range(bits) if not kept[i]]))
    return tables


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text; 0 for a text without words."""
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    size = min(shingle_words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(found) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of every document's whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], marks],
                                             ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def links(marks: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within two bits into components."""
    tables = covering_tables()
    rows = marks.select("fingerprint").distinct()
    keyed = rows.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for i, (mask, _) in enumerate(tables)])).alias("slot")).select("fingerprint", "slot.*")
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ignored = F.array(*[F.array(F.lit(0), *[F.lit(b) for b in free]) for _, free in tables])
    near = (keyed.join(shared, ["table", "key"])
            .select("fingerprint", F.explode(F.get(ignored, F.col("table"))).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
            .distinct())
    least = near.groupBy("neighbour").agg(F.min("fingerprint").alias("least"), F.count("*").alias("n"))
    return (near.join(least.where("n > 1"), "neighbour").where("fingerprint != least")
            .select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Component of every document: ``doc_id, text_hash, fingerprint, root, component_id``.

    ``root`` is a fingerprint that only this group has.  ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included; groups
    share it where documents share an id or have none.  One row is returned per input row.  Null and blank
    texts have fingerprint 0 and link like any other; a null ``doc_id`` gets its
    group's smallest id, or null if the group has none.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    marks = stored(with_fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    roots = connected_components(links(marks))
    classes = (marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
               .join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "root").select("fingerprint", "root", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group, the one with the smallest id.

    Of rows that share that id, the one with the least text hash stays, once.
    """
    groups = near_duplicates(docs, shingle_words)
    chosen = (groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
              .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")).distinct())
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["kept_id"]) & (F.xxhash64(docs["text"]) == chosen["kept_hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
