"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    A component is named after its smallest node.  Links are rewired until
    every component is a star around that node: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  This takes
    about log(n) rounds for any shape, chains included.  Every round writes
    its links to the shared checkpoint folder, so a lost executor repeats one
    round at most.  Nodes without a link to another node are left out.
    """
    links, now = _staged(_downward(links))
    before = None
    while now != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links, _ = _staged(_downward(_to_smallest(both, F.col("b") > F.col("a"))))
        links, now = _staged(_downward(_to_smallest(links, F.lit(True))))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _staged(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links, stored, with their number and a sum of hashes that tells two states apart."""
    state = Observation()
    hashes = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")
    stored = stage(links.observe(state, F.count(F.lit(1)).alias("links"), hashes), "links")
    return stored, state.get


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _to_smallest(links: DataFrame, passed_on) -> DataFrame:
    """Link every node ``a``, and those of its neighbours that are ``passed_on``,
    to the smallest of ``a`` and its neighbours."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))
    neighbours = links.where(passed_on).join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return neighbours.unionByName(smallest.select("a", F.col("smallest").alias("b")))
