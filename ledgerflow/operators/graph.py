"""Graph algorithms as iterated DataFrame joins: connected components and PageRank.

Both iterate on the driver only over *rounds*; every round is a distributed join and
aggregate, and lineage is cut with checkpoints and stored tables in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stage_table, work_root

ROUNDS_PER_JOB = 10


def _connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                          max_rounds: int = 1000) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` holds undirected edges. Each round, a node takes the smallest label among itself
    and its neighbours, and then jumps to its label's label (pointer jumping), so the number of
    rounds grows with the logarithm of the component diameter rather than the diameter. Every
    round is checkpointed to the shared folder, which keeps each round's plan small.
    Returns ``(node, component)``.
    """
    work_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    e = e.checkpoint(eager=True)
    labels = e.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("c")).select(
        F.col("a").alias("node"), "c").checkpoint(eager=True)
    for _ in range(max_rounds):
        # neighbour minimum, then pointer jumping: take the label of my label
        nb = (e.join(labels.select(F.col("node").alias("b"), F.col("c").alias("cb")), "b")
              .groupBy("a").agg(F.min("cb").alias("m")))
        step = (labels.join(nb.select(F.col("a").alias("node"), "m"), "node", "left")
                .select("node", F.col("c").alias("old"), F.least("c", F.coalesce("m", "c")).alias("c")))
        jump = step.join(step.select(F.col("node").alias("c"), F.col("c").alias("cc")), "c", "left")
        new = jump.select("node", "old", F.least("c", F.coalesce("cc", "c")).alias("c")).checkpoint(eager=True)
        changed = new.filter(F.col("c") != F.col("old")).limit(1).count()
        labels = new.drop("old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return labels.select("node", F.col("c").alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 1000) -> DataFrame:
    """Connected components (see ``_connected_components``), with shuffles sized by the edges."""
    from ledgerflow.session import sized_shuffles
    edges = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    work_root(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    with sized_shuffles(edges.sparkSession, edges.count()):
        out = _connected_components(edges, "src", "dst", max_rounds)
        return out.checkpoint(eager=True)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85,
             tol: float = 1e-10, max_rounds: int = 1000, nodes: DataFrame | None = None) -> DataFrame:
    """Weighted PageRank with uniform teleport; dangling nodes spread their rank uniformly.

    What teleport and dangling nodes hand out is the same for every node, so it only scales the ranks. The
    rounds therefore leave it out: each node starts with a visit of its own and passes ``damping`` of all its
    visits along its edges. At the end the visits are divided by their total. Visits only ever grow, so
    their total tells how much the rounds still change, and no round needs a figure from the one before it:
    ``ROUNDS_PER_JOB`` rounds run as one job, whose result is stored. Stops when the L1 change of the ranks is
    below ``tol``. ``nodes`` (one column, ``node``) adds nodes that may have no edge. Returns ``(node, rank)``.
    """
    e = stage_table(edges.groupBy(F.col(src).alias("s"), F.col(dst).alias("d")).agg(F.sum(weight).alias("w")), "flows")
    ends = e.select(F.explode(F.array("s", "d")).alias("node"))
    nodes = (ends if nodes is None else ends.unionByName(nodes.select("node"))).distinct()
    # the rounds sort and compare numbers, which is much faster than doing so with the nodes' names
    nodes = stage_table(nodes.select("node", F.monotonically_increasing_id().alias("number")), "nodes")
    # an edge without weight passes nothing on; a node with only such edges is dangling
    e = e.filter(F.col("w") > 0)
    shares = e.join(e.groupBy("s").agg(F.sum("w").alias("all")), "s").select("s", "d", (F.col("w") / F.col("all")).alias("p"))
    for end in ("s", "d"):
        named = nodes.select(F.col("node").alias("name"), F.col("number").alias("own"))
        shares = shares.join(named, F.col(end).eqNullSafe(F.col("name"))).withColumn(end, F.col("own")).drop("name", "own")
    shares = stage_table(shares, "flow-shares")
    count = nodes.count()
    received = stage_table(shares.select(F.col("d").alias("number"), F.lit(0.0).alias("visits")).distinct(), "visits")
    total = float(count)
    for _ in range(0, max_rounds, ROUNDS_PER_JOB):
        for _ in range(ROUNDS_PER_JOB):
            passed_on = F.col("p") * (1 + F.coalesce("visits", F.lit(0.0)))
            received = shares.join(received.withColumnRenamed("number", "s"), "s", "left").groupBy(F.col("d").alias("number")).agg(
                (damping * F.sum(passed_on)).alias("visits"))
        received = stage_table(received, "visits")
        before, total = total, count + received.agg(F.coalesce(F.sum("visits"), F.lit(0.0))).first()[0]
        # dividing by the total can at most double a change
        if 2 * (total - before) <= tol * total:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_rounds} rounds")
    return nodes.join(received, "number", "left").select(
        "node", ((1 + F.coalesce("visits", F.lit(0.0))) / F.lit(total)).alias("rank"))
