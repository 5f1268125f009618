"""Text quality rules and a likelihood-ratio filter against a trusted target.

Words and word pairs are hashed into a fixed number of buckets.  Two multinomials
over the buckets are estimated, one from trusted documents and one from the whole
corpus.  A document's score is the mean, over its words and pairs, of the log
ratio of the two, so length does not matter.  Every document at or above one
threshold is kept; nothing is drawn at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sessionlab.llm.columns import let, words
from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir

BUCKETS = 1 << 14
SMOOTHING = 1.0
TRUSTED_REJECTED = 0.005
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SCORE_STEPS = 1000  # per unit of score; the threshold lies on a step
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def grams(found: Column) -> Column:
    """Bucket of every word and of every pair of neighbours."""
    def pair(w: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(w, F.get(found, i + 1)), F.lit(BUCKETS)).cast("int")

    single = F.transform(found, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, F.slice(F.transform(found, pair), F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))))


def repeated_words(found: Column) -> Column:
    """Words inside a window of three that occurs at least twice in the text.

    Most texts repeat no window, which the number of distinct hashes tells.  In the
    others, windows are sorted by hash, equal neighbours mark their places, and the
    places in order give the words covered, each counted once.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(found) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)]))

    def places(by_hash: Column) -> Column:
        return F.sort_array(F.transform(F.filter(by_hash, lambda w, k: (
            F.coalesce(F.get(by_hash, k - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(by_hash, k + 1)["h"] == w["h"], F.lit(False)))),
            lambda w: w["i"]))

    def covered(h: Column) -> Column:
        windows = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        counted = F.aggregate(
            let(windows, places), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda so_far, i: F.struct((i + WINDOW).alias("end"), (so_far["n"] + i + WINDOW - F.greatest(so_far["end"], i)).alias("n")),
            lambda so_far: so_far["n"])
        return F.when(F.size(F.array_distinct(h)) < F.size(h), counted).otherwise(F.lit(0))

    return F.when(F.size(found) > WINDOW, let(hashes, covered)).otherwise(F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def measures(text: Column, table: Column) -> Column:
    """All measures of one text; ``table`` holds the log ratio of each bucket."""
    def of_words(found: Column) -> Column:
        total = let(grams(found), lambda g: F.aggregate(g, F.lit(0.0), lambda s, b: s + F.get(table, b)) / F.greatest(F.size(g), F.lit(1)))
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.aggregate(found, F.lit(0), lambda n, w: n + F.length(w)).cast("long").alias("word_chars"),
            repeated_words(found).alias("n_repeat_words"), total.alias("score"))

    return let(words(text), of_words)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row, one array: per bucket the log ratio of trusted to corpus frequency.

    Counts cover all documents; the array has ``BUCKETS`` entries at any size.
    """
    def gram_rows(source: DataFrame, column: str) -> DataFrame:
        return (source.select(F.explode(let(words(F.col("text")), grams)).alias("bucket"))
                .groupBy("bucket").agg(F.count("*").alias(column)))

    counts = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
              .join(gram_rows(docs, "raw"), "bucket", "left").join(gram_rows(trusted, "good"), "bucket", "left"))
    pairs = F.array_sort(F.collect_list(F.struct("bucket", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("good", F.lit(0)).alias("good"))))
    one = counts.agg(pairs.alias("counts"), F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    spread = SMOOTHING * BUCKETS
    ratio = F.transform("counts", lambda c: F.log((c["good"] + SMOOTHING) / (F.coalesce("good", F.lit(0)) + spread))
                        - F.log((c["raw"] + SMOOTHING) / (F.coalesce("raw", F.lit(0)) + spread)))
    return one.select(ratio.alias("ratios"))


def score_step() -> Column:
    return F.floor(F.col("score") * SCORE_STEPS)


def least_step(scores: DataFrame, share: float) -> int | None:
    """The step of ``score`` that ``share`` of the rows don't exceed; None without rows.

    Rows are counted per step, so the result is exact and the rows ranked are as few
    as there are steps, at any number of documents.
    """
    counts = scores.groupBy(score_step().alias("step")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy("step"))
    return counts.select("step", upto.alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all")).where(
        F.col("upto") >= F.lit(share) * F.col("all")).agg(F.min("step")).first()[0]


def of_ids(texts: DataFrame, ids: DataFrame, path: str) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``ids``, which moves no text where ids are dense.

    64 neighbouring ids are the bits of one long.  The longs are stored at ``path``, so
    that Spark knows how few they are and takes them to the texts.
    """
    if not isinstance(ids.schema["doc_id"].dataType, IntegralType) or not isinstance(texts.schema["doc_id"].dataType, IntegralType):
        return texts.join(ids, "doc_id", "left_semi")
    number = F.col("doc_id").cast("long")
    block, place = F.shiftright(number, 6), F.pmod(number, F.lit(64)).cast("int")
    bits = ids.groupBy(block.alias("block")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    found = texts.withColumn("block", block).join(stored(bits, path), "block").where(F.getbit("bits", place) == 1)
    return found.select(*texts.columns)


def judge_quality(docs: DataFrame, labels: DataFrame, trusted_rejected: float = TRUSTED_REJECTED) -> DataFrame:
    """Measures and verdict of every document, one row per row of ``docs`` (``doc_id, text``).

    Documents that ``labels`` (``doc_id, quality, toxic``) calls good and not toxic
    are the trusted target.  A fifth of them is left out of its counts; the threshold
    is the score, in thousandths, that a share of ``trusted_rejected`` of that fifth
    falls short of.  ``base_failed`` marks texts of under 50 words or with more than
    half their words repeated; they are not kept.
    A null text has no words.  Without a trusted document only the base rules
    decide.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality")
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(
        "doc_id", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held")).distinct()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ratios = stored(log_ratios(texts, of_ids(texts, good.where("not held"), f"{folder}/trusted")), f"{folder}/ratios")
    measured = texts.join(F.broadcast(ratios)).select(
        "doc_id", measures(F.col("text"), F.col("ratios")).alias("m"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"))
    scores = stored(measured.select("doc_id", "m.*", "n_symbols", "n_dup_lines").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))),
        f"{folder}/scores")
    bound = least_step(scores.where("not base_failed").join(good.where("held"), "doc_id", "left_semi"), trusted_rejected)
    passed = F.lit(True) if bound is None else score_step() >= F.lit(bound)
    return scores.withColumn("kept", ~F.col("base_failed") & passed)
