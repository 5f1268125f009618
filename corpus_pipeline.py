"""From raw documents to packed training sequences.

Stages, in order: drop documents whose language isn't recognised, keep one
document of each near-duplicate group, redact secrets, mix the sources to their
target weights in training order, pack into fixed-length sequences.  Each stage is
a function of (spark, docs, tables folder); its result is written as Parquet and
read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlab.llm.jobs import tokenizer_definition
from sessionlab.llm.language import recognised_documents
from sessionlab.llm.mixing import in_stored_order, mixed_documents
from sessionlab.llm.packing import pack
from sessionlab.llm.secrets import redacted_documents
from sessionlab.llm.simhash import keep_one_per_group
from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir
from sessionlab.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognised language."""
    return recognised_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, secrets replaced by a mark."""
    return redacted_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of packed sequences with their token ids; sequences are numbered in training order."""
    return pack(in_stored_order(docs), tokenizer_definition())


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mix", mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs, results = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{results}/{name}")
    return docs
