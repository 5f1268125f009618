"""Removing long passages that occur more than once in a corpus, by suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
else.  Suffix arrays find such strings within one shard of text, so shards are
formed by content: every window of ``LENGTH`` bytes is filed under the least hash
of the short substrings in it.  Equal windows have equal least hashes and meet in
one shard, wherever they stand.

1. Neighbouring windows with the same least hash at the same place form a stretch.
   Stretches whose hash is unique in the corpus can't repeat and go no further.
2. The text of the other stretches is gathered by hash.  Equal stretches count
   once per task, and two of them settle all their windows.
3. Each shard is sorted by induced sorting; windows whose common prefix with a
   neighbour reaches ``LENGTH`` are repeated.
4. The repeated windows return to their documents as ranges to cut.

A hash shared by more than ``CROWDED`` stretches is not gathered.  Its windows are
filed one by one under a hash of the whole window, where equal ones only need
counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sessionlab.llm.suffixes import permuted_common_prefixes, suffix_array
from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir

LENGTH = 200
GRAM = 64  # bytes per short substring; a power of two from 8 on
GRAMS = LENGTH - GRAM + 1
PLACE_BITS = 21
BLOCK = (1 << PLACE_BITS) - LENGTH
CROWDED = 2_000
SHARD_BYTES = 1 << 19
KNOWN_AT_MOST = 300_000
ROWS_AT_ONCE = 4096
SEPARATOR = b"\xff"  # never part of UTF-8 text


def _block_stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, first and last-plus-one window starts of the stretches of one block."""
    h = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1)).copy().view(np.uint64).ravel()
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    size = 8
    while size < GRAM:
        h = h[:-size] * np.uint64(0xBF58476D1CE4E5B9) + h[size:]
        h ^= h >> np.uint64(31)
        size *= 2
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, span = (h & ~low) | np.arange(len(h), dtype=np.uint64), 1
    while span * 2 <= GRAMS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < GRAMS:
        least = np.minimum(least[:span - GRAMS], least[GRAMS - span:])
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate(([0], cuts))
    return h[(least[first] & low).astype(np.int64)].view(np.int64), first, np.append(cuts, len(least))


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and window ranges of a whole text; none for one shorter than ``LENGTH``."""
    data, parts = np.frombuffer(text, np.uint8), []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        key, first, last = _block_stretches(data[at:at + BLOCK + LENGTH - 1])
        parts.append((key, first + at, last + at))
    if not parts:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(p) for p in zip(*parts))


def _bytes_of(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


class Seen:
    """Counts what a task has met; forgets all when full, which only repeats some rows."""

    def __init__(self, most: int = KNOWN_AT_MOST):
        self.times: dict = {}
        self.most = most

    def before(self, item: int | bytes) -> int:
        if len(self.times) > self.most:
            self.times = {}
        times = self.times.get(item, 0)
        self.times[item] = times + 1
        return times


def _twice_at_most(keys: np.ndarray) -> np.ndarray:
    found, times = np.unique(keys, return_counts=True)
    return np.concatenate((found, found[times > 1]))


def _list_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all stretches; a third one in a text, or a third copy of a text, adds nothing."""
    seen = Seen()
    for batch in batches:
        ids = batch["text_id"].to_numpy()
        fresh = [i for i, text_id in enumerate(ids.tolist()) if seen.before(text_id) < 2]
        for at in range(0, len(fresh), ROWS_AT_ONCE):
            rows = fresh[at:at + ROWS_AT_ONCE]
            found = [_twice_at_most(stretches(_bytes_of(batch["text"][i]))[0]) for i in rows]
            owner = np.repeat(ids[rows], [len(k) for k in found])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(found))], ["text_id", "key"])


STRETCH = pa.schema([("text_id", pa.int64()), ("text_check", pa.int64()), ("first", pa.int32()), ("shard", pa.int64()),
                     ("dense", pa.bool_()), ("content", pa.binary()), ("data", pa.binary()), ("counts", pa.bool_())])
SETTLED = pa.schema([("content", pa.binary()), ("windows", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                     ("hashes", pa.list_(pa.binary()))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with a shared key; a task sends the text of equal ones once and counts two of them."""
    texts, contents, rows = Seen(), Seen(), []
    for batch in batches:
        for text_id, check, text, shared, crowded in zip(*(batch[c] for c in ("text_id", "text_check", "text", "shared", "crowded"))):
            text_id, check = text_id.as_py(), check.as_py()
            if texts.before((text_id, check)) > 1:
                continue
            text = _bytes_of(text)
            keys, first, last = stretches(text)
            dense = np.isin(keys, crowded.values.to_numpy())
            wanted = np.flatnonzero(np.isin(keys, shared.values.to_numpy()) | dense)
            for key, a, b, alone in zip(*(x[wanted].tolist() for x in (keys, first, last, dense))):
                data = text[a:b + LENGTH - 1]
                content = xxhash.xxh3_128_digest(data)
                times = contents.before(content)
                shard = int.from_bytes(content[:8], "little", signed=True) if alone else key
                rows.append((text_id, check, a, shard, alone, content, None if times else data, times < 2))
            if len(rows) >= ROWS_AT_ONCE:
                yield _batch(rows, STRETCH)
                rows = []
    yield _batch(rows, STRETCH)


def repeated_windows(parts: list[bytes]) -> list[np.ndarray]:
    """Per part the starts of its windows of ``LENGTH`` bytes that occur elsewhere in the parts."""
    text = np.frombuffer(SEPARATOR.join(parts) + SEPARATOR, np.uint8)
    starts = np.cumsum([0, *[len(p) + 1 for p in parts]])
    previous, common = permuted_common_prefixes(text, suffix_array(text))
    found = np.zeros(len(text), bool)
    long = common >= LENGTH
    found[long] = True
    found[previous[long]] = True
    return [np.flatnonzero(found[a:a + max(len(p) - LENGTH + 1, 0)]) for a, p in zip(starts, parts)]


def _ranges(starts: np.ndarray) -> list[dict]:
    """Runs of window starts as ``first, last``."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return [{"first": int(a), "last": int(b)} for a, b in
            zip(np.append(starts[0], starts[cuts + 1]), np.append(starts[cuts], starts[-1]))]


def _whole(data: bytes) -> list[dict]:
    return [{"first": 0, "last": len(data) - LENGTH}]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of distinct stretches, from rows sorted by shard key and content.

    Stretches of crowded keys leave with one hash per window instead.
    """
    done: list[tuple] = []
    shard: list[list] = []  # content, data, times
    group: list[list] = []
    size, last_key, dense = 0, None, False

    def settle(content: bytes, data: bytes) -> None:
        done.append((content, _whole(data), None))

    def close_group() -> int:
        """Equal stretches are settled by counting; only different ones under one key need sorting."""
        if dense:
            for content, data, times in group:
                hashes = [xxhash.xxh3_128_digest(data[i:i + LENGTH]) for i in range(len(data) - LENGTH + 1)]
                done.append((content, _whole(data) if times > 1 else None, hashes))
        elif len(group) > 1:
            shard.extend(group)
            return sum(len(g[1]) for g in group)
        elif group and group[0][2] > 1:
            settle(*group[0][:2])
        return 0

    def close_shard() -> None:
        for (content, data, times), starts in zip(shard, repeated_windows([g[1] for g in shard])):
            if times > 1:
                settle(content, data)
            elif len(starts):
                done.append((content, _ranges(starts), None))
        shard.clear()

    for batch in batches:
        for key, is_dense, content, data in zip(*(batch[c].to_pylist() for c in ("shard", "dense", "content", "data"))):
            if key != last_key or is_dense != dense:
                size += close_group()
                group, last_key, dense = [], key, is_dense
                if size >= SHARD_BYTES:
                    close_shard()
                    size = 0
            if group and group[-1][0] == content:
                group[-1][1] = group[-1][1] or data
                group[-1][2] += 1
            else:
                group.append([content, data, 1])
        if len(done) >= ROWS_AT_ONCE:
            yield _batch(done, SETTLED)
            done.clear()
    close_group()
    close_shard()
    yield _batch(done, SETTLED)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the union of the ranges from each text."""
    for batch in batches:
        spans, kept = [], []
        for text, starts, ends in zip(batch["cut_text"], batch["starts"], batch["ends"]):
            text = _bytes_of(text)
            runs: list[list[int]] = []
            if starts.is_valid:
                a, b = starts.values.to_numpy(), ends.values.to_numpy()
                order = np.argsort(a, kind="stable")
                a, reach = a[order], np.maximum.accumulate(b[order])
                new = np.flatnonzero(a[1:] > reach[:-1]) + 1
                runs = list(zip(a[np.append(0, new)].tolist(), reach[np.append(new - 1, len(a) - 1)].tolist()))
            edges = [0, *[e for run in runs for e in run], len(text)]
            kept.append(b"".join(text[edges[i]:edges[i + 1]] for i in range(0, len(edges), 2)))
            spans.append([{"start": s, "end": e} for s, e in runs])
        carried = [n for n in batch.schema.names if n not in ("cut_text", "starts", "ends")]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in carried], pa.array(spans, kind), pa.array(kept, pa.binary())],
                                         [*carried, "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), crowded: int = CROWDED) -> DataFrame:
    """Cut every byte covered by a ``LENGTH``-byte string that also starts elsewhere.

    Returns the columns in ``carry``, ``removed`` (maximal runs ``start, end``, in
    bytes) and ``kept`` (the remaining bytes) for every row of ``docs``.  All
    occurrences go, judged on the input.  Matches don't cross documents.  Null and
    empty texts keep nothing and lose nothing; repeated rows repeat each other.
    """
    folder = run_dir(docs.sparkSession, "passages")
    text = F.coalesce("text", F.lit(""))
    named = {"text_id": F.xxhash64(text), "text_check": F.xxhash64(F.lit(1), text)}
    texts = docs.select(*[v.alias(k) for k, v in named.items()], text.alias("text")).where(F.octet_length("text") >= LENGTH)
    keys = texts.select("text_id", "text").mapInArrow(_list_of_keys, "text_id long, key long")
    counted = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    hints = counted.groupBy("text_id").agg(
        F.collect_set(F.when(F.col("n") <= crowded, F.col("key"))).alias("shared"),
        F.collect_set(F.when(F.col("n") > crowded, F.col("key"))).alias("crowded"))
    found = stored(texts.join(hints, "text_id").mapInArrow(_gathered, from_arrow_schema(STRETCH)), f"{folder}/stretches")

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = stored(found.where("counts").select("shard", "dense", "content", "data").repartition(tasks, "shard", "dense")
                     .sortWithinPartitions("shard", "dense", "content").mapInArrow(_shards, from_arrow_schema(SETTLED)), f"{folder}/windows")
    single = settled.where("hashes is not null").select("content", F.col("windows").isNotNull().alias("sure"), F.posexplode("hashes").alias("i", "hash"))
    again = single.groupBy("hash").agg(F.count("*").alias("n"), F.max("sure").alias("sure")).where("n > 1 or sure").select("hash")
    in_stretch = Window.partitionBy("content").orderBy("i")
    joined = (single.join(again, "hash").select("content", "i").distinct().withColumn("run", F.col("i") - F.row_number().over(in_stretch))
              .groupBy("content", "run").agg(F.min("i").alias("first"), F.max("i").alias("last")).drop("run"))
    windows = settled.where("windows is not null").select("content", F.inline("windows")).unionByName(joined)

    ranges = (found.select("text_id", "text_check", "content", F.col("first").alias("at")).distinct().join(windows, "content")
              .groupBy("text_id", "text_check").agg(F.collect_list(F.struct(
                  (F.col("at") + F.col("first")).cast("long").alias("start"), (F.col("at") + F.col("last") + LENGTH).cast("long").alias("end"))).alias("r")))
    cuts = ranges.select("text_id", "text_check", F.col("r.start").alias("starts"), F.col("r.end").alias("ends"))
    rows = docs.select(*carry, text.alias("cut_text"), *[v.alias(k) for k, v in named.items()]).join(
        cuts, ["text_id", "text_check"], "left").drop("text_id", "text_check")
    schema = rows.select(*carry, F.lit(None).cast("array<struct<start:long,end:long>>").alias("removed"), F.lit(None).cast("binary").alias("kept")).schema
    return rows.mapInArrow(_cut, schema)
