"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Each document is tokenized and ended with an end mark.  Whole sequences are cut
off its front; the rest goes, online, to the fill level that keeps the sum of
squared counts of partially filled sequences lowest.  That keeps every level in
supply, so later rests find a partner that fills a sequence exactly.  A level
array holds the counts, so the choice costs the same however many sequences are
open.

Every task packs its own partition.  What is still partially filled at its end
is joined and cut anew, which leaves at most one padded sequence per task.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 1024
END_ID = 0
ID_BYTES = 4
OPEN_AT_MOST = 4096
ROWS_AT_ONCE = 2048

# How byte-level vocabularies split text before merging: contractions, letters,
# digits, other characters, white space.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The encoder's pattern engine fails on white space of about a million characters.
LONG_SPACE = 100_000
LONG_SPACES = regex.compile(rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{LONG_SPACE},}}+")

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def byte_tokenizer(definition: str) -> tiktoken.Encoding:
    """An encoder for the byte-level BPE vocabulary in a tokenizer's JSON text, whose ids follow the merge order.

    The vocabulary writes each byte as one printable character: those that are
    printable as themselves, the others in order from U+0100 on.
    """
    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text of any length, special tokens included.

    The last character of a white-space run belongs to the word after it.  A very
    long run is cut before that character and encoded by itself, to the same ids.
    """
    cuts = [0]
    if len(text) > LONG_SPACE:
        cuts += [at for run in LONG_SPACES.finditer(text) if run.end() < len(text) for at in (run.start(), run.end() - 1)]
    parts = [encoder.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, [*cuts[1:], len(text)])]
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


class SquaresPacker:
    """Open sequences by fill level, and the pieces of the sequences that are complete.

    Sequences are numbered as they are opened, so their order follows the documents'.
    """

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[tuple[int, list[tuple]]]] = defaultdict(list)
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._close(self._number(), [(doc_id, start, ids[start * ID_BYTES:(start + self.size) * ID_BYTES], total)])
        if whole < total:
            self._place((doc_id, whole, ids[whole * ID_BYTES:], total), total - whole)
        if self.counts.sum() > OPEN_AT_MOST:
            self.finish()

    def _number(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _place(self, piece: tuple, length: int) -> None:
        """Level h becomes h + length: choose the h with the least growth of the squares' sum."""
        levels = self.counts[: self.size - length + 1]
        growth = 2 * self.counts[length:] - 2 * levels + 2
        growth[-1] = 1 - 2 * levels[-1]  # the sequence is full and leaves
        growth[levels == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.counts[length] + 1  # a new sequence
        level = int(len(growth) - 1 - np.argmin(growth[::-1]))
        number, pieces = self.open[level].pop() if level else (self._number(), [])
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + length == self.size:
            self._close(number, pieces)
        else:
            self.open[level + length].append((number, pieces))
            self.counts[level + length] += 1

    def _close(self, number: int, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            self.done.append((doc_id, start, length, ids, total, number, offset))
            offset += length

    def finish(self) -> None:
        """Join what is partially filled, in order, and cut it anew at full sequences."""
        current, room = [], self.size
        left = sorted((sequence for level in self.open.values() for sequence in level), key=lambda s: s[0])
        numbers = iter([number for number, _ in left])
        for _, pieces in left:
            for doc_id, start, ids, total in pieces:
                while ids:
                    part, ids = ids[: room * ID_BYTES], ids[room * ID_BYTES:]
                    current.append((doc_id, start, part, total))
                    start += len(part) // ID_BYTES
                    room -= len(part) // ID_BYTES
                    if not room:
                        self._close(next(numbers), current)
                        current, room = [], self.size
        if current:
            self._close(next(numbers), current)
        self.open.clear()
        self.counts[:] = 0

    def take(self) -> pa.RecordBatch:
        columns, self.done = list(zip(*self.done)) or [()] * 7, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PIECES.names)


def pack(docs: DataFrame, tokenizer_definition: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents (``doc_id, text``) into sequences of ``sequence_tokens`` ids.

    ``tokenizer_definition`` is the JSON text of a byte-level BPE tokenizer.
    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``; ``ids`` are little-endian 32-bit integers and every
    id of a document lies in exactly one piece.  A null or empty text is its end
    mark alone.  Repeated rows and null ids are packed like any other row; other
    columns are ignored; no documents give no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_tokenizer(tokenizer_definition), None
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            if packer is None and batch.num_rows:
                packer = SquaresPacker(sequence_tokens, batch["task"][0].as_py() << 40)
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(encoder, text.as_py() or "")
                packer.add(doc_id.as_py(), ids.astype("<u4").tobytes() + end)
                if len(packer.done) >= ROWS_AT_ONCE:
                    yield packer.take()
        if packer is not None:
            packer.finish()
            yield packer.take()

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("task"))
    return rows.mapInArrow(run, PIECES)
