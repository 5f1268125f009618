"""Language identification by averaged subword embeddings and a linear softmax.

A text is lower-cased and seen as overlapping byte n-grams, each hashed to a row
of a small embedding table.  The mean embedding goes through a linear layer and a
softmax.  Both layers are trained together by stochastic gradient descent on a
bounded sample of labelled documents; a part of the sample calibrates the
softmax's temperature, after which predictions more likely wrong than right are
rejected.  The tasks that read the sample count the n-grams of its whole texts, so
what is trained on has one size however long they are.

Prediction folds both layers into one table of class scores per n-gram if there
are few languages, and else sums embeddings first, so a document costs one short
lookup per n-gram, over its whole text, in bounded blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
NGRAMS = (3, 4)
BUCKETS = 1 << 14
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 500
SAMPLE_DOCUMENTS = 4_000
LEAST_PER_LANGUAGE = 20
SNIPPETS = 3
EPOCHS = 12
BATCH = 64
RATE = 0.5
MOST_STEP = 1.0
LEAST_CHANCE = 0.5
BYTES_AT_ONCE = 1 << 20
CHANCES_AT_ONCE = 1 << 20
GRAM = np.dtype([("bucket", "<u2"), ("count", "<u4")])

# ASCII letters in lower case; other ASCII characters act as one separator.
FOLD = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


def gram_buckets(data: np.ndarray, n: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte of ``data`` (len - n + 1 values)."""
    code = np.zeros(max(len(data) - n + 1, 0), np.uint32)
    for i in range(n):
        code = code * np.uint32(0x01000193) + FOLD[data[i:len(data) - n + 1 + i]]
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x85EBCA6B)
    return (code >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _features(text: str) -> bytes:
    """The buckets of a whole text's n-grams with their counts, as ``GRAM`` records."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), BYTES_AT_ONCE):
        for n in NGRAMS:
            counts += np.bincount(gram_buckets(data[at:at + BYTES_AT_ONCE], n), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return np.rec.fromarrays([found, counts[found]], GRAM).tobytes()


def examples_of(text: str) -> tuple[bytes, ...]:
    """Features of a whole text and of a few short passages, which teach short documents."""
    rng = np.random.default_rng(crc32(text.encode()))
    found = [_features(text)]
    for _ in range(SNIPPETS):
        length = int(rng.integers(15, 200))
        at = int(rng.integers(0, max(len(text) - length, 0) + 1))
        found.append(_features(text[at:at + length]))
    return tuple(found)


def _shares(example: bytes) -> tuple[np.ndarray, np.ndarray]:
    grams = np.frombuffer(example, GRAM)
    return grams["bucket"], (grams["count"] / max(grams["count"].sum(), 1)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _bounded(step: np.ndarray) -> np.ndarray:
    """A step of training; where a few n-grams make up most of a text it would otherwise overshoot."""
    return step / max(np.abs(step).max() / MOST_STEP, 1)


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` per bucket, temperature applied, times ``linear`` (if any) are class scores.

    ``threshold`` is the least accepted probability.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    threshold: float
    linear: np.ndarray | None = None

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Class probabilities of whole texts, one row each."""
        width = self.scores.shape[1]
        sums = np.zeros((len(texts), width))
        grams = np.zeros(len(texts))
        for first, last, data, bounds in _blocks(texts):
            for n in NGRAMS:
                starts, ends = bounds[:-1], np.maximum(bounds[1:] - n + 1, bounds[:-1])
                full = np.flatnonzero(ends > starts)
                if len(full):
                    found = np.vstack([self.scores[gram_buckets(data, n)], np.zeros((n, width))])
                    cuts = np.column_stack([starts[full], ends[full]]).ravel()
                    sums[first + full] += np.add.reduceat(found, cuts, axis=0)[::2]
                    grams[first + full] += (ends - starts)[full]
        return self.chances(sums / np.maximum(grams, 1)[:, None])

    def chances(self, mean: np.ndarray) -> np.ndarray:
        """Class probabilities from the mean of ``scores`` over a text's n-grams."""
        return _softmax((mean if self.linear is None else mean @ self.linear) + self.bias)

    def likeliest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The most probable class of each text and its probability."""
        best, chance = np.zeros(len(texts), int), np.zeros(len(texts))
        step = max(CHANCES_AT_ONCE // len(self.languages), 1)
        for at in range(0, len(texts), step):
            found = self.probabilities(texts[at:at + step])
            best[at:at + step], chance[at:at + step] = found.argmax(axis=1), found.max(axis=1)
        return best, chance


def _blocks(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts as bytes in blocks of about ``BYTES_AT_ONCE``; a longer text comes in several."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        coded = f" {text} ".encode()
        if held and size + len(coded) > BYTES_AT_ONCE:
            yield first, i, *_joined(held)
            held, size, first = [], 0, i
        if len(coded) > BYTES_AT_ONCE:
            for at in range(0, len(coded), BYTES_AT_ONCE):
                yield i, i + 1, *_joined([coded[at:at + BYTES_AT_ONCE]])
            first = i + 1
        else:
            held.append(coded)
            size += len(coded)
    if held:
        yield first, len(texts), *_joined(held)


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def train(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit on the given whole texts."""
    return fit([examples_of(t) for t in texts], languages, seed)


def fit(texts: Sequence[tuple[bytes, ...]], languages: Sequence[str], seed: int = 0) -> LanguageModel:
    """Fit on the examples of each text; every fifth text of each language only calibrates."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), 0.0)
    rng = np.random.default_rng(seed)
    index = {name: i for i, name in enumerate(names)}
    seen: Counter[str] = Counter()
    turns = []
    for name in languages:
        seen[name] += 1
        turns.append(seen[name])
    fitted = [i for i, turn in enumerate(turns) if turn % 5 or len(texts) < 50]
    held = [i for i, turn in enumerate(turns) if not turn % 5] or fitted
    features = [_shares(example) for i in fitted for example in texts[i]]
    y = np.array([index[languages[i]] for i in fitted for _ in texts[i]])
    balance = len(y) / (len(names) * np.bincount(y, minlength=len(names)).clip(1))
    embedding = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    linear = np.zeros((DIMENSIONS, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(len(y))
        for at in range(0, len(y), BATCH):
            rows = order[at:at + BATCH]
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for i, row in enumerate(rows):
                x[i, features[row][0]] = features[row][1]
            mean = x @ embedding
            error = _softmax(mean @ linear + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error = (error * balance[y[rows]][:, None] / len(rows)).astype(np.float32)
            back = x.T @ (error @ linear.T)
            linear -= _bounded(rate * 20 * mean.T @ error)
            embedding -= _bounded(rate * 2000 * back)
            bias -= rate * error.sum(axis=0)
    if len(names) <= DIMENSIONS:
        model = LanguageModel(names, (embedding @ linear).astype(np.float64), bias.astype(np.float64), 0.0)
    else:
        model = LanguageModel(names, embedding.astype(np.float64), bias.astype(np.float64), 0.0, linear.astype(np.float64))
    means = np.array([share @ model.scores[bucket] for bucket, share in (_shares(texts[i][0]) for i in held)])
    return _calibrated(model, model.chances(means), np.array([index[languages[i]] for i in held]))


def _calibrated(model: LanguageModel, chances: np.ndarray, y: np.ndarray) -> LanguageModel:
    """Scale the scores to the likeliest temperature, so that a score is the chance of being right.

    A prediction more likely wrong than right is then one that scores under a half.
    """
    logits = np.log(chances.clip(1e-300))
    loss = {k: -np.log(_softmax(logits * k)[np.arange(len(y)), y].clip(1e-12)).mean() for k in np.geomspace(0.1, 10, 41)}
    k = min(loss, key=loss.get)
    return LanguageModel(model.languages, model.scores * k, model.bias * k, LEAST_CHANCE, model.linear)


def train_on(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on up to ``per_language`` different texts of each language of ``labelled`` (``text, lang``).

    All languages are learned.  The sample holds the texts with the least hashes,
    each once, so reruns agree and copies take no room.  It has about 4,000 texts,
    or 20 of each language if that is more, each in its whole length.
    """
    order = F.xxhash64("text", F.lit("sample"))
    known = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = known.groupBy("lang").agg(F.approx_count_distinct(order).alias("n")).collect()
    if not counts:
        return fit([], [])
    per_language = min(per_language, max(SAMPLE_DOCUMENTS // len(counts), LEAST_PER_LANGUAGE))
    # Twice the texts needed are drawn, so that enough are left where the count is too high.
    shares = labelled.sparkSession.createDataFrame(
        [(r["lang"], int(min(1.0, 2 * per_language / max(r["n"], 1)) * (1 << 30))) for r in counts], "lang string, share long")
    place = F.pmod("order", F.lit(1 << 30))
    drawn = (known.withColumn("order", order).join(F.broadcast(shares), "lang").where(place < F.col("share"))
             .select("lang", "order", "text").mapInArrow(_counted, "lang string, order long, examples array<binary>")
             .dropDuplicates(["lang", "order"]))
    first = Window.partitionBy("lang").orderBy(place, "order")
    rows = (drawn.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)
            .select("lang", "order", "examples").toArrow().sort_by([("lang", "ascending"), ("order", "ascending")]))
    return fit([tuple(e) for e in rows["examples"].to_pylist()], rows["lang"].to_pylist())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The examples of each text, once for all copies that a task reads."""
    seen: set[tuple[str, int]] = set()
    for batch in batches:
        fresh = []
        for i, key in enumerate(zip(batch["lang"].to_pylist(), batch["order"].to_pylist())):
            if key not in seen:
                seen.add(key)
                fresh.append(i)
        rows = batch.take(pa.array(fresh, pa.int64()))
        found = pa.array([examples_of(t.as_py()) for t in rows["text"]], pa.list_(pa.binary()))
        yield pa.RecordBatch.from_arrays([rows["lang"], rows["order"], found], ["lang", "order", "examples"])


def training_part(doc_id: str = "doc_id") -> F.Column:
    """True for the four fifths of the ids that may be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 != 0, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns in ``carry`` and ``lang_pred, score, rejected``.  A null
    text or one without a letter is ``und`` with score 0 and rejected; other texts
    are rejected when their score lies under the model's threshold.  Only ``text``
    is looked at.
    """
    names = model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["lang_text"].to_pylist()
            best, chance = model.likeliest([t or "" for t in texts])
            lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
            score = np.where(lettered, chance, 0.0).clip(0, 1)
            named = pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], pa.string())
            kept = [batch[c] for c in carry]
            yield pa.RecordBatch.from_arrays(
                [*kept, named, pa.array(score), pa.array(~lettered | (score < model.threshold))],
                [*carry, "lang_pred", "score", "rejected"])

    rows = docs.select(*carry, F.col("text").alias("lang_text"))
    schema = rows.select(*carry, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected")).schema
    return rows.mapInArrow(run, schema)


def recognised_documents(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, unchanged."""
    model = train_on(docs, per_language)
    row = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return identify(row, model, ("document",)).where("not rejected").select("document.*")
