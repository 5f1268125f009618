"""Finding every match of a pattern in a text, with its place, in Spark's own functions.

Places are code-point offsets, end exclusive.  Patterns are written with
possessive repeats and boundary look-behinds where a plain repeat would try a
long run again from each of its characters; the matches are the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlab.llm.columns import let, running

SPAN = "struct<kind:string,start:int,end:int>"
MATCHES = "array<struct<start:int,end:int,match:string,before:string>>"
BLOCK = 4096
CONTEXT = 24


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches in order: an array of ``start, end, match, before``.

    The pieces between matches and the matches alternate, so their lengths add up
    to the places.  ``before`` is the end of the piece before a match.
    """
    pairs = F.filter(F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                                lambda m, gap: F.struct(m.alias("match"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"))),
                     lambda p: p["match"].isNotNull())

    def placed(found: Column) -> Column:
        ends = running(found, F.lit(0), lambda end, p: end + p["gap"] + F.length(p["match"]))
        return F.zip_with(found, ends, lambda p, end: F.struct(
            (end - F.length(p["match"])).alias("start"), end.alias("end"), p["match"].alias("match"), p["before"].alias("before")))

    return F.when(text.rlike(pattern), let(pairs, placed)).otherwise(F.array().cast(MATCHES))


def spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """The matches that pass ``valid`` (a test of the matched text) as an array of ``kind, start, end``."""
    found = matches(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda m: valid(m["match"]))
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def written(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in the array's order."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(found: Column, kinds: list[str], by_kind: bool) -> Column:
    """Spans sorted by place and then kind, or by kind and then place; kinds as listed."""
    rank = F.create_map(*[F.lit(v) for i, k in enumerate(kinds) for v in (k, i)])
    keyed = F.transform(found, lambda s: F.struct(
        *([rank[s["kind"]].alias("a"), s["start"].alias("b")] if by_kind else [s["start"].alias("a"), rank[s["kind"]].alias("b")]),
        s["end"].alias("end"), s["kind"].alias("kind"), s["start"].alias("start")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def replaced(text: Column, found: Column, mark: str) -> Column:
    """``text`` with each span of ``found`` (any order) replaced by ``mark``; overlapping spans by one.

    A place in a long text is found by counting its characters, so the text is cut into
    blocks first and each piece to keep is taken from its own.
    """
    in_order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("kept_from"), F.lit(0).alias("kept_to"), F.lit(0).alias("at"))
    states = running(in_order, start, lambda last, s: F.struct(
        last["at"].alias("kept_from"), s["start"].alias("kept_to"), F.greatest(last["at"], s["end"]).alias("at")))

    def piece(blocks: Column, a: Column, b: Column) -> Column:
        first, last = F.floor(a / BLOCK).cast("int"), F.floor(b / BLOCK).cast("int")
        head = F.coalesce(F.get(blocks, first), F.lit(""))
        return F.when(first == last, F.substring(head, a % BLOCK + 1, b - a)).otherwise(F.concat(
            F.substring(head, a % BLOCK + 1, F.lit(BLOCK)), F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
            F.substring(F.coalesce(F.get(blocks, last), F.lit("")), F.lit(1), b % BLOCK)))

    def whole(blocks: Column) -> Column:
        kept = let(states, lambda all_states: F.concat(
            F.array_join(F.transform(all_states, lambda s: F.when(s["kept_to"] >= s["kept_from"], F.concat(
                piece(blocks, s["kept_from"], s["kept_to"]), F.lit(mark))).otherwise("")), ""),
            piece(blocks, F.element_at(all_states, -1)["at"], F.length(text))))
        return kept

    return F.when(F.size(found) > 0, let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), whole)).otherwise(text)
