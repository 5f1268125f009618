"""Personal data by pattern rules and boosted trees over high-recall candidates.

Base rules find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  Wider generators propose overlapping candidates: anything around an
``@``, solid numbers, grouped numbers.  Each candidate is described by how it is
written and by the words before it, in a few features with a fixed number of levels.
The corpus so reduces to one table of counts per feature combination, whose size does
not depend on the input, and boosted trees are fitted to that table.

The label is whether a base rule accepts the candidate.  What the rules test, a plus
sign or a checksum, is no feature: the trees learn where and in what shape personal
data stands, and find it there in forms that the rules miss, such as a phone number
without its country.  The threshold is the lowest score at which the held-out counts
reach the wanted precision.  Accepted candidates are added where no other span is;
numbers as long as a card's must pass its checksum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlab.llm.columns import let, running
from sessionlab.llm.spans import SPAN, matches, ordered, spans
from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
ADDED = "likely"

GENERATORS = {
    "at": r"[^\x20\x09-\x0D@]{1,64}+@[^\x20\x09-\x0D@]{1,255}+",
    "solid": r"(?<![0-9])[0-9]{7,19}+(?![0-9])",
    "grouped": r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,22}",
}
CONTEXTS = (r"(?i)(phone|tel|fax|call|mobile)", r"(?i)(card|visa|account)", r"(?i)(mail|contact|address|\bip\b)")
CARD_DIGITS = 13
LEVELS = {"generator": 3, "digits": 7, "dots": 3, "bracket": 2, "letter": 2, "context": 4}
TREES = 20
RATE = 0.4
PRECISION = 0.95


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of payment cards: from the right, every second digit doubled, the sum divisible by 10."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 1, (d.cast("int") * 2) % 10 + F.when(d.cast("int") > 4, 1).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def valid_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                    & (F.coalesce(F.try_to_number(F.right(part, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))


def valid_card(found: Column) -> Column:
    return let(digits(found), lambda d: F.length(d).between(16, 19) & passes_luhn(d))


def valid_phone(found: Column) -> Column:
    return F.length(digits(found)).between(8, 15)


def base_spans(text: Column) -> Column:
    """Spans of the base rules; a match that fails its check is dropped, not retried."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(
        F.when(F.contains(text, F.lit("@")), spans(text, "email", EMAIL)).otherwise(none),
        spans(text, "ip", IP, valid_ip),
        F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), spans(text, "card", CARD, valid_card)).otherwise(none),
        spans(text, "phone", PHONE, valid_phone))


def candidates(text: Column) -> Column:
    """Candidates of all generators: ``start, end``, one field per feature, ``label`` and ``possible``."""
    def described(generator: int, m: Column) -> Column:
        found, number, before = m["match"], digits(m["match"]), m["before"]
        size = F.length(number)
        level = sum(F.when(size >= n, 1).otherwise(0) for n in (4, 8, 13, 16, 17, 20))
        dots = F.size(F.split(found, r"\.")) - 1
        context = F.coalesce(*[F.when(before.rlike(words), i) for i, words in enumerate(CONTEXTS, 1)], F.lit(0))
        label = (found.rlike(EMAIL) | (found.rlike(f"^{IP}$") & valid_ip(found)) | (found.rlike(f"^{CARD}$") & valid_card(found))
                 | (found.rlike(f"^{PHONE}$") & valid_phone(found)))
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(generator).alias("generator"), level.alias("digits"),
            F.when(dots == 3, 2).when(dots > 0, 1).otherwise(0).alias("dots"), F.contains(found, F.lit("(")).cast("int").alias("bracket"),
            before.rlike(r"\p{L}$").cast("int").alias("letter"), context.alias("context"),
            F.coalesce(label, F.lit(False)).alias("label"), ((size < CARD_DIGITS) | passes_luhn(number)).alias("possible"))

    return F.concat(*[F.transform(matches(text, pattern), lambda m, i=i: described(i, m)) for i, pattern in enumerate(GENERATORS.values())])


def free_spans(base: Column, more: Column) -> Column:
    """The spans of ``more`` that touch no span of ``base``; of overlapping ones the first, at one place the longest."""
    def item(s: Column, added: int) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(added).alias("added"), (-s["end"]).alias("minus_end"))

    def chosen(every: Column) -> Column:
        # Where the next base span starts, seen from each item.
        following = F.reverse(running(F.reverse(every), F.lit(2**31 - 1), lambda next_start, s: F.when(s["added"] == 0, s["start"]).otherwise(next_start)))
        paired = F.zip_with(every, following, lambda s, limit: F.struct(
            s["start"].alias("start"), (-s["minus_end"]).alias("end"), s["added"].alias("added"), limit.alias("limit")))
        states = running(paired, F.struct(F.lit(0).alias("reach"), F.lit(False).alias("taken")), lambda last, s: let(
            (s["added"] == 1) & (s["start"] >= last["reach"]) & (s["end"] <= s["limit"]), lambda taken: F.struct(
                F.when(taken | (s["added"] == 0), F.greatest(last["reach"], s["end"])).otherwise(last["reach"]).alias("reach"), taken.alias("taken"))))
        return F.transform(F.filter(F.zip_with(paired, states, lambda s, state: F.struct(s.alias("s"), state["taken"].alias("taken"))),
                                    lambda x: x["taken"]), lambda x: F.struct(F.lit(ADDED).alias("kind"), x["s"]["start"].alias("start"), x["s"]["end"].alias("end")))

    every = F.array_sort(F.concat(F.transform(base, lambda s: item(s, 0)), F.transform(more, lambda s: item(s, 1))))
    return F.when(F.size(more) > 0, let(every, chosen)).otherwise(F.array().cast(f"array<{SPAN}>"))


@dataclass(frozen=True)
class Tree:
    """Two levels: a first test, then one test on either side; a test asks for ``feature >= level``."""

    tests: tuple[tuple[str, int], tuple[str, int], tuple[str, int]]
    leaves: tuple[float, float, float, float]

    def score(self, values: dict[str, Column]) -> Column:
        first, low, high = [values[name] >= level for name, level in self.tests]
        a, b, c, d = map(F.lit, self.leaves)
        return F.when(first, F.when(high, d).otherwise(c)).otherwise(F.when(low, b).otherwise(a))

    def values(self, cells: dict[str, np.ndarray]) -> np.ndarray:
        first, low, high = [cells[name] >= level for name, level in self.tests]
        a, b, c, d = self.leaves
        return np.where(first, np.where(high, d, c), np.where(low, b, a))


def _best_test(cells: dict[str, np.ndarray], gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[str, int]:
    def gain(part: np.ndarray) -> float:
        return gradient[part].sum() ** 2 / (weight[part].sum() + 1.0)

    tests = [(name, level) for name, count in LEVELS.items() for level in range(1, count)]
    return max(tests, key=lambda t: gain(rows & (cells[t[0]] >= t[1])) + gain(rows & (cells[t[0]] < t[1])))


def boost(cells: dict[str, np.ndarray], n: np.ndarray, positive: np.ndarray, trees: int = TREES) -> list[Tree]:
    """Logistic boosting on counts: ``n`` candidates per feature combination, ``positive`` of them labelled."""
    score, grown = np.zeros(len(n)), []
    for _ in range(trees if len(n) else 0):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = positive - n * chance, n * chance * (1 - chance)
        every = np.ones(len(n), bool)
        first = _best_test(cells, gradient, weight, every)
        side = cells[first[0]] >= first[1]
        low, high = _best_test(cells, gradient, weight, ~side), _best_test(cells, gradient, weight, side)
        parts = [~side & (cells[low[0]] < low[1]), ~side & (cells[low[0]] >= low[1]), side & (cells[high[0]] < high[1]), side & (cells[high[0]] >= high[1])]
        leaves = tuple(float(RATE * gradient[p].sum() / (weight[p].sum() + 1.0)) for p in parts)
        grown.append(Tree((first, low, high), leaves))
        score += grown[-1].values(cells)
    return grown


def calibrated_threshold(score: np.ndarray, n: np.ndarray, positive: np.ndarray, precision: float = PRECISION) -> float:
    """The lowest score at which those at or above it reach ``precision``; infinite if none does."""
    bound = float("inf")
    for value in np.unique(score)[::-1]:
        above = score >= value
        if n[above].sum() and positive[above].sum() >= precision * n[above].sum():
            bound = float(value)
    return bound


def find_personal_data(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``carry`` and ``spans`` of every row, by kind as listed and then by place.

    Kinds are ``email, ip, card, phone`` and ``likely`` for what the trees add.
    Null and empty texts have no spans; repeated rows are all returned; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    fold = (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_out")
    found = stored(docs.select(*carry, fold, base_spans(text).alias("base"), candidates(text).alias("candidates")),
                   f"{run_dir(docs.sparkSession, 'personal')}/candidates")
    one = found.select("held_out", F.explode("candidates").alias("c"))
    rows = (one.groupBy("held_out", *[F.col(f"c.{name}") for name in LEVELS])
            .agg(F.count("*").alias("n"), F.sum(F.col("c.label").cast("int")).alias("positive")).collect())
    held = np.array([bool(r["held_out"]) for r in rows], bool)
    cells = {name: np.array([r[name] for r in rows], int) for name in LEVELS}
    n, positive = np.array([r["n"] for r in rows], float), np.array([r["positive"] for r in rows], float)
    trees = boost({k: v[~held] for k, v in cells.items()}, n[~held], positive[~held])
    score = sum((t.values(cells) for t in trees), np.zeros(len(n)))
    threshold = calibrated_threshold(score[held], n[held], positive[held])

    def accepted(c: Column) -> Column:
        total = sum((t.score({name: c[name] for name in LEVELS}) for t in trees), F.lit(0.0))
        return (total >= F.lit(threshold - 1e-9)) & c["possible"]

    learned = trees and np.isfinite(threshold)
    every = F.concat("base", free_spans(F.col("base"), F.filter("candidates", accepted))) if learned else F.col("base")
    return found.select(*carry, ordered(every, [*KINDS, ADDED], by_kind=True).alias("spans"))
