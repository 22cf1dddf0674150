"""Parent-child hierarchies (for example employees and their managers).

Chains are followed with distributed joins, never by collecting the tree:

* :func:`chain_tops` uses pointer jumping: each round joins the current
  jump table with itself, doubling the distance covered, so a chain of
  length d needs about log2(d) rounds.  Rows whose chain has not ended
  after enough rounds for any acyclic chain are on a cycle; only those are
  walked step by step while remembering their path.
* :func:`ancestor_pairs` expands (descendant, ancestor) pairs one level per
  round and stops when no new pair appears, so cycles terminate.

Each round is staged as parquet in the checkpoint folder to cut lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import stage

OPEN, TOP, BROKEN = "open", "top", "broken"


def _edges(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, parent, parent_known) with the parent's existence resolved."""
    known = nodes.select(F.col(node).alias("_known_id")).distinct()
    edges = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    joined = edges.join(known, edges["p"] == known["_known_id"], "left")
    return joined.select("n", "p", F.col("_known_id").isNotNull().alias("p_known"))


def chain_tops(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For every node: the last node of its parent chain, links followed, and
    whether the chain ended at a missing parent or a revisit (``broken``).

    A chain stops at a node whose parent is NULL (``broken`` false), at a
    node whose parent does not exist (``broken`` true), or before a link
    that would revisit a node already on the chain (``broken`` true).
    Returns ``(node, top, depth, broken)``.
    """
    edges = _edges(nodes, node, parent)
    state = edges.select(
        F.col("n"),
        F.when(F.col("p").isNull() | ~F.col("p_known"), F.col("n")).otherwise(F.col("p")).alias("anc"),
        F.when(F.col("p").isNull() | ~F.col("p_known"), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("p").isNull(), F.lit(TOP))
        .when(~F.col("p_known"), F.lit(BROKEN))
        .otherwise(F.lit(OPEN))
        .alias("st"),
    )
    state = stage(state)
    n_nodes = state.count()
    rounds = max(1, math.ceil(math.log2(max(n_nodes, 2)))) + 1
    for _ in range(rounds):
        if state.where(F.col("st") == OPEN).limit(1).count() == 0:
            break
        jump = state.select(
            F.col("n").alias("_j"), F.col("anc").alias("_janc"),
            F.col("dist").alias("_jdist"), F.col("st").alias("_jst"),
        )
        joined = state.join(jump, (state["st"] == OPEN) & (state["anc"] == jump["_j"]), "left")
        state = stage(
            joined.select(
                "n",
                F.when(F.col("st") == OPEN, F.col("_janc")).otherwise(F.col("anc")).alias("anc"),
                F.when(F.col("st") == OPEN, F.col("dist") + F.col("_jdist")).otherwise(F.col("dist")).alias("dist"),
                F.when(F.col("st") == OPEN, F.col("_jst")).otherwise(F.col("st")).alias("st"),
            )
        )
    done = state.where(F.col("st") != OPEN).select(
        F.col("n").alias(node), F.col("anc").alias("top"),
        F.col("dist").cast("int").alias("depth"), (F.col("st") == BROKEN).alias("broken"),
    )
    cyclic = state.where(F.col("st") == OPEN).select("n")
    if cyclic.limit(1).count() == 0:
        return done
    return done.unionByName(_walk_cycles(cyclic, edges, node))


def _walk_cycles(starts: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    """Step-by-step walk, with the path kept, for chains that run into a cycle."""
    parents = edges.select(F.col("n").alias("_c"), F.col("p").alias("_next"))
    walk = starts.select("n", F.array(F.col("n")).alias("path"), F.col("n").alias("cur"))
    finished = []
    while walk.limit(1).count() > 0:
        stepped = walk.join(parents, walk["cur"] == parents["_c"]).select(
            "n", "path", "cur", F.col("_next").alias("nxt")
        )
        stepped = stage(stepped)
        ends = stepped.where(F.array_contains("path", F.col("nxt")))
        finished.append(
            ends.select(
                F.col("n").alias(node), F.col("cur").alias("top"),
                (F.size("path") - 1).cast("int").alias("depth"), F.lit(True).alias("broken"),
            )
        )
        walk = stepped.where(~F.array_contains("path", F.col("nxt"))).select(
            "n", F.concat("path", F.array("nxt")).alias("path"), F.col("nxt").alias("cur")
        )
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out


def ancestor_pairs(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Distinct (descendant, ancestor) pairs over existing nodes, self excluded.

    Ancestors are the nodes reached by following parent links through
    existing nodes.  Each round extends the newest pairs by one link and
    keeps only pairs not seen before, so a cycle ends the expansion.
    """
    edges = _edges(nodes, node, parent).where(F.col("p_known") & (F.col("n") != F.col("p")))
    links = edges.select(F.col("n").alias("_c"), F.col("p").alias("_up"))
    found = stage(edges.select(F.col("n").alias("d"), F.col("p").alias("a")).distinct())
    frontier = found
    while frontier.limit(1).count() > 0:
        step = (
            frontier.join(links, frontier["a"] == links["_c"])
            .select("d", F.col("_up").alias("a"))
            .where(F.col("d") != F.col("a"))
            .distinct()
        )
        new = stage(step.join(found, ["d", "a"], "left_anti"))
        found = stage(found.unionByName(new))
        frontier = new
    return found


def rollup_to_ancestors(nodes: DataFrame, node: str, parent: str, values: DataFrame, value: str) -> DataFrame:
    """Each node's own value, its subtree total and subtree size.

    ``values`` holds ``(node, value)`` rows (several per node are summed;
    missing nodes count 0).  Returns ``(node, own, team, team_size)``.
    """
    own = values.groupBy(F.col(node).alias("_v")).agg(F.sum(value).alias("_own"))
    ids = nodes.select(F.col(node).alias("id"))
    own_per = ids.join(own, ids["id"] == own["_v"], "left").select(
        "id", F.coalesce(F.col("_own"), F.lit(0)).alias("own")
    )
    pairs = ancestor_pairs(nodes, node, parent)
    down = pairs.join(own_per.select(F.col("id").alias("d"), F.col("own").alias("_down")), "d")
    below = down.groupBy("a").agg(F.sum("_down").alias("_below"), F.count(F.lit(1)).alias("_n"))
    joined = own_per.join(below, own_per["id"] == below["a"], "left")
    return joined.select(
        F.col("id").alias(node), "own",
        (F.col("own") + F.coalesce(F.col("_below"), F.lit(0))).alias("team"),
        (F.lit(1) + F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("team_size"),
    )
