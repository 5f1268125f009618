"""Byte-pair encoding with a word-based vocabulary, and decoding.

A word starts as single characters, the last one marked as the end of the word.  Of
all adjacent pairs that the vocabulary merges, the pair with the lowest rank, and of
those the leftmost, is merged first.  In a short word the lowest rank is looked up
among the few there are.  A long word is a doubly linked list, and a priority queue
holds the ranks of its pairs; an entry whose pair has changed since is skipped when it
comes up.  A word of n characters so takes n log n steps, however long it is.

Normalisation and the cut into words follow the tokenizer's own definition, a JSON
file of the ``tokenizers`` library.  Such a vocabulary has no spaces, so what stands
between two spaces is encoded by itself, and a task remembers the ids of short pieces.
The definition is read on the driver and travels with the tasks, so executors need no
file.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KNOWN_AT_MOST = 200_000
KNOWN_LENGTH = 64
ROWS_AT_ONCE = 500  # texts whose ids or strings a task holds at a time
LETTERS = ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
STOPS = punctuation.replace("'", "")
SHORT = 32  # symbols up to which the lowest rank is looked up without a queue
NO_RANK = 1 << 32  # above every rank
PLACE_BITS = 32  # a queue entry is a rank and, below it, a place in the word
ID_BITS = 24  # the key of a pair is its first id and, below it, its second


class Known(dict):
    """Ids, as the bytes of 32-bit integers, by text.

    When full, what was not asked for since the last time is forgotten, which only repeats some work.
    """

    def __init__(self) -> None:
        self.before: dict[str, bytes] = {}

    def find(self, text: str) -> bytes | None:
        ids = self.get(text)
        if ids is None:
            ids = self.before.get(text)
            if ids is not None:
                self.keep(text, ids)
        return ids

    def keep(self, text: str, ids: bytes) -> bytes:
        if len(text) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_AT_MOST:
                self.before = dict(self)
                self.clear()
            self[text] = ids
        return ids


@lru_cache(maxsize=1)
def vocabulary_strings(definition: str) -> np.ndarray:
    """The string of every id; None where there is no such id."""
    parts = json.loads(definition)
    names = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    strings = np.full(max(names.values()) + 1, None, object)
    strings[list(names.values())] = list(names)
    return strings


class WordEncoder:
    """Encodes as the ``tokenizers`` library does with the same definition."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        odd = [t["content"] for t in parts["added_tokens"] if t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"]]
        if model["type"] != "BPE" or model["byte_fallback"] or model["dropout"] or model["unk_token"] or odd or parts["decoder"]:
            raise ValueError("only plain merge vocabularies without a decoder are supported")
        library = Tokenizer.from_str(definition)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if [w for w, _ in self.cut(self.normalize("a b\nc"))] != ["a", "b", "c"]:
            raise ValueError("only vocabularies without spaces are supported")
        # Most pieces are a word of plain letters, perhaps with stops behind; if the definition does no more to them
        # than write each letter in its own way and cut off the stops, they needn't pass through it.
        written = {c: "".join(w for w, _ in self.cut(self.normalize(c))) for c in LETTERS}
        self.letters = str.maketrans(written)
        plain = [w for w, _ in self.cut(self.normalize(LETTERS + STOPS))] == ["".join(written.values()), STOPS]
        self.simple = re.compile(f"[{LETTERS}]*|[{re.escape(STOPS)}]*" if plain else "").fullmatch
        self.stopped = re.compile(f"(?<![^ ])([{LETTERS}]+)([{re.escape(STOPS)}]+)(?![^ ])" if plain else "(?!)()()").sub
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(self.ids[left] << ID_BITS | self.ids[right], rank)
            self.merged.append(self.ids[left + right])
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(longest_first) + ")") if longest_first else None
        self.pieces, self.words = Known(), Known()

    def merge(self, word: str) -> bytes:
        """Ids of one word."""
        symbols = [*map(self.ids.get, word[:-1]), self.ids.get(word[-1] + self.end)]
        if None in symbols:
            symbols = [s for s in symbols if s is not None]
        return array("i", self._merge_short(symbols) if len(symbols) <= SHORT else self._merge_long(symbols)).tobytes()

    def _merge_short(self, symbols: list[int]) -> list[int]:
        rank_of, merged_by = self.ranks.get, self.merged
        ranks = [rank_of(left << ID_BITS | right, NO_RANK) for left, right in pairwise(symbols)]
        ranks.append(NO_RANK)  # of the last symbol, which has no follower
        while (rank := min(ranks)) < NO_RANK:
            at = ranks.index(rank)
            merged = symbols[at] = merged_by[rank]
            del symbols[at + 1], ranks[at]
            if at + 1 < len(symbols):
                ranks[at] = rank_of(merged << ID_BITS | symbols[at + 1], NO_RANK)
            if at:
                ranks[at - 1] = rank_of(symbols[at - 1] << ID_BITS | merged, NO_RANK)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        rank_of, merged_by = self.ranks.get, self.merged
        after = [*range(1, len(symbols)), -1]
        before = [-1, *range(len(symbols) - 1)]
        queue = []
        for at, right in enumerate(after[:-1]):
            rank = rank_of(symbols[at] << ID_BITS | symbols[right])
            if rank is not None:
                queue.append(rank << PLACE_BITS | at)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> PLACE_BITS, entry & ((1 << PLACE_BITS) - 1)
            follower = after[at]
            if follower < 0 or rank_of(symbols[at] << ID_BITS | symbols[follower]) != rank:
                continue  # stale
            merged = symbols[at] = merged_by[rank]
            symbols[follower] = -1
            left, right = before[at], after[follower]
            after[at], after[follower] = right, -1
            if right >= 0:
                before[right] = at
                rank = rank_of(merged << ID_BITS | symbols[right])
                if rank is not None:
                    heappush(queue, rank << PLACE_BITS | at)
            if left >= 0:
                rank = rank_of(symbols[left] << ID_BITS | merged)
                if rank is not None:
                    heappush(queue, rank << PLACE_BITS | left)
        return [s for s in symbols if s >= 0]

    def _word(self, word: str) -> bytes:
        ids = self.words.find(word)
        return self.words.keep(word, self.merge(word)) if ids is None else ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a text without spaces."""
        ids = self.pieces.find(piece)
        if ids is not None:
            return ids
        if not self.simple(piece):
            ids = b"".join([self._word(word) for word, _ in self.cut(self.normalize(piece))])
        else:
            ids = self.merge(piece.translate(self.letters)) if piece else b""
        return self.pieces.keep(piece, ids)

    def encode(self, text: str) -> array:
        """Ids of a text; the strings of special tokens become those tokens."""
        out = array("i")
        for i, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if i % 2:
                out.append(self.added[part])
                continue
            pieces = self.stopped(r"\1 \2", part.replace("\n", " ")).split(" ")
            found = list(map(self.pieces.get, pieces))
            if None in found:
                found = [self._piece(piece) if ids is None else ids for piece, ids in zip(pieces, found)]
            out.frombytes(b"".join(found))
        return out


def _with_column(docs: DataFrame, source: str, to: str, kind: str, make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with the column ``to``, made from ``source`` batch by batch; any other columns pass unchanged."""
    rest = [c for c in docs.columns if c != to]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)], F.col(source).alias("made"))
    schema = rows.withColumn("made", F.lit(None).cast(kind)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], make(part.columns[-1])], part.schema.names)

    return rows.mapInArrow(run, schema).toDF(*rest, to)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(definition)


def encode(docs: DataFrame, definition: str, text: str = "text", to: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the column ``to`` (``array<int>``).

    Null and empty texts have no ids.  A column already named ``to`` is replaced;
    rows, repeated ones included, and other columns stay as they are.
    """
    def make(texts: pa.Array) -> pa.Array:
        found = [_encoder(definition).encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        flat = np.concatenate([np.frombuffer(f, np.int32) for f in found] or [np.empty(0, np.int32)])
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return _with_column(docs, text, to, "array<int>", make)


def decode(docs: DataFrame, definition: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the vocabulary strings of the token ids in ``ids``, joined by a space, in the column ``to``.

    Null ids give an empty text.
    """
    def make(lists: pa.Array) -> pa.Array:
        strings = vocabulary_strings(definition)
        return pa.array([" ".join(strings[i.values.to_numpy()]) if i.is_valid else "" for i in lists], pa.string())

    return _with_column(docs, ids, to, "string", make)
