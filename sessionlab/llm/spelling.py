"""Grouping spelling variants by walking a trie that lies in a distributed table.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  All words, each closed by an end mark, form a trie.  Its edges are rows
``(at, letter, replaced, to)``: from node ``at``, reading ``letter`` leads to ``to``.
Beside the plain edges there are edges that read one letter in place of another,
``replaced``; they use up the one edit allowed.

A state is a word, the node reached and the letters it still has to read.  States
start on the words' own paths with no edit made.  One join with the edges makes the
edit: a plain edge one letter further on skips a letter of the word, a replacing edge
swaps one.  Each further join reads one letter, until no states remain; those that
have read their end mark stand at the leaf of a near word.

The first half of a word has few different beginnings and so very many branches.
Edits there are found in a second trie of the words read backwards, which makes every
edit one of the second half.  Nodes are named by a 61-bit hash of the letters that
lead to them; pairs are compared once more by their letters at the end.  A state
carries the next ``AHEAD`` letters and a hash of what follows, which is read in one
step, so very long words need neither more rounds nor more memory.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir

LEAST_LETTERS = 7
LEAST_TIMES = 2
COMMONER = 10
CHANGED_OF = 31
AHEAD = 16
END = "."
PRIME = (1 << 61) - 1
BASE = 1_000_003
COUNTED_AT_ONCE = 400_000

# Latin-1 bytes of letters, A-Z in lower case; everything else is a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts with their number; a word may come several times."""
    counts: Counter[bytes] = Counter()

    def batch_of(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            runs = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for run, times in Counter(runs).items():
                if len(run) < LEAST_LETTERS:
                    continue
                mark = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                if mark % CHANGED_OF == 0:
                    run = run[:mark % len(run)] + run[mark % len(run) + 1:]
                    if len(run) < LEAST_LETTERS:
                        continue
                counts[run] += times
            if len(counts) > COUNTED_AT_ONCE:
                yield batch_of(counts)
                counts.clear()
    yield batch_of(counts)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of all runs of Latin letters in ``doc_id, text``, at least 7 letters long and twice in all.

    Only A-Z are lower-cased.  Of every 31st pair of document and word, chosen by
    their checksum, one letter is left out; the variants so made measure the search.
    A null text has no words, a null id counts as an empty one.
    """
    return (docs.select("doc_id", "text").mapInArrow(_count_words, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES))


def _paths(word: str) -> Iterator[tuple[int, str, list[int]]]:
    """For both reading directions: the first place an edit is looked for, the closed word and its nodes."""
    for backwards in (0, 1):
        letters = (word[::-1] if backwards else word) + END
        node, nodes = 1 + backwards, [1 + backwards]
        for letter in letters:
            node = (node * BASE + ord(letter)) % PRIME
            nodes.append(node)
        yield (len(word) + backwards) // 2, letters, nodes


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, letter, replaced, to = [], [], [], []
        for word in batch["word"].to_pylist():
            for first, letters, nodes in _paths(word):
                for i in range(first, len(letters)):
                    at.append(nodes[i])
                    letter.append(letters[i])
                    replaced.append("")
                    to.append(nodes[i + 1])
                    if i + 1 < len(letters):
                        at.append(nodes[i])
                        letter.append(letters[i + 1])
                        replaced.append(letters[i])
                        to.append(nodes[i + 2])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(letter, pa.string()), pa.array(replaced, pa.string()),
                                          pa.array(to, pa.int64())], ["at", "letter", "replaced", "to"])


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States on a word's own path: ``own`` is the letter to skip or replace, ``letter`` the one after it."""
    names = ["leaf", "at", "own", "letter", "ahead", "more", "rest"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64()]
    for batch in batches:
        rows: list[tuple] = []
        for word in batch["word"].to_pylist():
            for first, letters, nodes in _paths(word):
                size = len(letters)
                for i in range(first, size - 1):
                    stop = min(i + 2 + AHEAD, size)
                    more = size - stop
                    rest = (nodes[size] - nodes[stop] * pow(BASE, more, PRIME)) % PRIME if more else 0
                    rows.append((nodes[size], nodes[i], letters[i], letters[i + 1], letters[i + 2:stop], more, rest))
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _jump(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaf reached by reading all that lies beyond the letters ahead."""
    for batch in batches:
        ends = [(at * pow(BASE, more, PRIME) + rest) % PRIME for at, more, rest in zip(*(batch[c].to_pylist() for c in ("at", "more", "rest")))]
        yield pa.RecordBatch.from_arrays([batch["leaf"], pa.array(ends, pa.int64())], ["leaf", "near"])


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = [[nodes[-1] for _, _, nodes in _paths(word)] for word in batch["word"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word, near`` of ``words`` (distinct, never null) that are one edit apart, with ``near_n``."""
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    only = words.select("word")
    edges = stored(only.mapInArrow(_edges, "at long, letter string, replaced string, to long").distinct(), f"{folder}/edges")
    starts = only.mapInArrow(_starts, "leaf long, at long, own string, letter string, ahead string, more int, rest long")
    # A skipped letter counts as the last of its run of equal letters; of two words that differ in one letter, one finds the other.
    edit = F.when(F.col("replaced") == "", F.col("own") != F.col("letter")).otherwise(F.col("replaced") > F.col("own"))
    states = stored(starts.join(edges, ["at", "letter"]).where(edit).select("leaf", F.col("to").alias("at"), "ahead", "more", "rest"), f"{folder}/states")
    plain = edges.where("replaced = ''").select("at", "letter", "to")
    ends, level = [], 0
    while True:
        ends.append(states.where("ahead = ''").select("leaf", "at", "more", "rest"))
        going = states.where("ahead <> ''")
        if going.isEmpty():
            break
        level += 1
        going = going.select("leaf", "at", F.substring("ahead", 1, 1).alias("letter"), F.expr("substring(ahead, 2)").alias("ahead"), "more", "rest")
        states = stored(going.join(plain, ["at", "letter"]).select("leaf", F.col("to").alias("at"), "ahead", "more", "rest"), f"{folder}/states-{level}")
    found = ends[0]
    for more in ends[1:]:
        found = found.unionByName(more)
    leaves = stored(words.select("word", "n").mapInArrow(_leaves, "word string, n long, leaves array<long>"), f"{folder}/leaves").select(
        "word", "n", F.explode("leaves").alias("leaf"))
    pairs = (found.mapInArrow(_jump, "leaf long, near long").join(leaves, "leaf")
             .join(leaves.select(F.col("leaf").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n")), "near")
             .where(F.levenshtein("word", "other", 1) == 1))
    both = F.explode(F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*").distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """Every word of ``word, n`` with its commoner spelling and the last one reached that way.

    ``form`` is the near word with the largest ``n``, ties by code point, if that is
    at least ten times the word's own; ``form_n`` its number; ``root`` follows forms to
    the last, the word itself if it has none; ``n_near`` counts the near words.  As
    forms grow tenfold, the way to a root is short.
    """
    folder = run_dir(words.sparkSession, "variants")
    words = stored(words.select("word", "n"), f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = -F.col("best.less")
    linked = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form >= COMMONER * F.col("n"), F.col("best.near")).alias("form"),
        F.when(form >= COMMONER * F.col("n"), form).alias("form_n")), f"{folder}/forms")
    ways, step = linked.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        step += 1
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      f"{folder}/ways-{step}")
        if ways.where("moved").isEmpty():
            break
        ways = ways.select("word", "root")
    return linked.join(ways.select("word", "root"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
