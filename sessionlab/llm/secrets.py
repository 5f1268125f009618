"""Secret scanning with an incremental ledger of text versions.

Texts are addressed by their SHA-256, so a version that appears under many
documents, or comes back in a later delivery, is one blob.  The ledger records
for every blob which rule versions have scanned it and what they found.  A run
scans only pairs of blob and rule version that the ledger lacks and joins the
findings back to all documents that hold the blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlab.llm.spans import SPAN, ordered, replaced, spans
from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir


@dataclass(frozen=True)
class SecretRule:
    """``least`` is the least length of ``group``; shorter matches are dropped, not retried."""

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def find(self, text: Column) -> Column:
        if self.least <= 1:
            return spans(text, self.kind, self.pattern)
        return spans(text, self.kind, self.pattern,
                     lambda match: F.length(F.regexp_extract(match, self.pattern, self.group)) >= self.least)


# Credentials assigned to a telling name, cloud access keys, long hex strings.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", group=2, least=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
)
# A private key in text armour reaches to its END line.  If that is missing, it
# takes the header fields and base64 lines that follow, the last of which may be short.
_GAP = r"(?:\\[nrt]|[\s\p{Punct}&&[^-]])"
_ARMOURED_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:(?:{_GAP}++[A-Za-z-]++:[^\r\n\\]*+)*+(?:{_GAP}*+[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:{_GAP}*+[A-Za-z0-9+/]{{1,15}}+(?:=++|(?![^\r\n\\\"'])))?+)?+)")
# Private keys in text armour, signed web tokens, code-host tokens.
MORE_RULES = (
    SecretRule("private_key", _ARMOURED_KEY, version=2),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
)
RULES = BASE_RULES + MORE_RULES


def blob_of(text: Column) -> Column:
    """Content address; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """New ledger entries for the texts of ``docs``: ``blob, scanned, found``.

    ``ledger`` holds the entries of earlier runs.  ``scanned`` lists the rules
    applied now, as ``kind@version``; ``found`` their spans.  Blobs that all rules
    have seen give no entry.
    """
    texts = docs.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    seen = F.array().cast("array<string>")
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        texts, seen = texts.join(known, "blob", "left"), F.coalesce("seen", seen)

    def fresh(rule: SecretRule) -> Column:
        return ~F.array_contains(seen, rule.key)

    scanned = F.array_compact(F.array(*[F.when(fresh(r), F.lit(r.key)) for r in rules]))
    found = F.concat(*[F.when(fresh(r), r.find(F.col("text"))).otherwise(F.array().cast(f"array<{SPAN}>")) for r in rules])
    return texts.select("blob", scanned.alias("scanned"), found.alias("found")).where(F.size("scanned") > 0)


def findings(ledger: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``blob, spans`` for blobs with a finding under the current versions of ``rules``."""
    kinds = [r.kind for r in rules]
    current = ledger.select("blob", F.explode(F.array_intersect("scanned", F.array(*[F.lit(r.key) for r in rules]))).alias("key"), "found")
    kept = F.filter("found", lambda s: s["kind"] == F.substring_index("key", "@", 1))
    spans_of = (current.select("blob", "key", kept.alias("found")).where(F.size("found") > 0)
                .groupBy("blob", "key").agg(F.first("found").alias("found"))
                .groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found")))
    return spans_of.select("blob", ordered(F.col("found"), kinds, by_kind=False).alias("spans"))


def find_secrets(docs: DataFrame, ledger_path: str | None = None, carry: Sequence[str] = ("doc_id",),
                 rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """The columns in ``carry`` and ``spans`` (``kind, start, end``; empty if none) of every row.

    New entries are appended to the Parquet ledger at ``ledger_path``, which the
    caller has created with ``scan``; without a path the run keeps a ledger of its
    own.  Null and empty texts have no findings; equal rows are all returned.
    """
    spark = docs.sparkSession
    earlier = spark.read.parquet(ledger_path) if ledger_path else None
    added = stored(scan(docs, earlier, rules), f"{run_dir(spark, 'secrets')}/ledger")
    if ledger_path:
        added.write.mode("append").parquet(ledger_path)
    ledger = added if earlier is None else earlier.unionByName(added)
    rows = docs.select(*carry, blob_of(F.col("text")).alias("secret_blob"))
    found = findings(ledger, rules).withColumnRenamed("blob", "secret_blob")
    return rows.join(found, "secret_blob", "left").select(*carry, F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def redacted_documents(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` brought up to date."""
    rows = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    found = find_secrets(rows, carry=["document"])
    text = replaced(F.col("document.text"), F.col("spans"), mark)
    changed = {"text": text, "n_chars": F.when(F.size("spans") > 0, F.length(text).cast("long")).otherwise(F.col("document.n_chars"))}
    return found.select(*[changed[c].alias(c) if c in changed else F.col(f"document.`{c}`") for c in docs.columns])
