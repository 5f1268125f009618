"""Writing result tables and reading them back.

Writing a table to the shared folder and reading it back both keeps the
result and cuts the lineage: later reports read the stored table instead of
recomputing the whole plan, and a lost executor costs only its tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionlab.runtime import run_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table, columns in order."""
    write_table(df, path, partition_by)
    return read_stored(df, path)


def read_stored(df: DataFrame, path: str) -> DataFrame:
    """The table written from ``df`` at ``path``; also when it has no rows and so no files."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_in_run(spark: SparkSession, df: DataFrame, job: str, table: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as ``table`` in a new run folder of ``job`` under the shared folder."""
    return stored(df, f"{run_dir(spark, job)}/{table}", partition_by)
