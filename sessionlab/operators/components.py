"""Connected components of a large undirected graph, as Spark joins.

Alternates two contractions until nothing changes.  In the large-star step
every node links its greater neighbours to the least node it sees; in the
small-star step it links its lesser neighbours to the least of them.  Both keep
the components and end in one star per component around its least node.
Rounds are logarithmic in practice; each is written to the shared folder, which
cuts the lineage and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlab.plans.storage import stored
from sessionlab.runtime import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with the edges ``links`` (columns ``a``, ``b``, of one sortable type).

    Returns ``node, root`` for every linked node, ``root`` being the least node
    reachable.  Self-links, repeated links and null ends are ignored; an empty
    graph gives an empty table.
    """
    folder = run_dir(links.sparkSession, "components")
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{folder}/0",
    )
    seen, turn = _checksum(edges), 0
    while True:
        turn += 1
        edges = stored(_small_star(_large_star(edges)), f"{folder}/{turn}")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _checksum(edges: DataFrame) -> tuple:
    """Edge count and an order-free hash sum; equal only when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u")).toDF("n", "m")
    least = both.groupBy("n").agg(F.min("m").alias("least")).select("n", F.least("n", "least").alias("least"))
    return both.where("m > n").join(least, "n").select(F.col("m").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least).distinct()
