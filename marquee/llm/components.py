"""Connected components of an edge table, by repeated contraction.

Every round each node joins the neighbour (or itself) that comes first in a
pseudo-random order, and edges inside a merged node vanish. The order changes
every few rounds, so the graph shrinks by a constant factor on average, long
chains included. All work is grouping and joining of edge rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import scratch_path


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` from a table in the shared checkpoint folder: computed once, and safe from lost executors."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``edges`` has two columns of one type; direction, repeats, loops and null
    ends do not matter. ``component`` is some node of the component, the same
    for all of its members. An edge table without usable rows gives no rows.
    """
    a, b = edges.columns
    ordered = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    live = stored(edges.filter(F.col(a) != F.col(b)).select(*ordered(a, b)).distinct())
    merges, turn = [], 0
    while not live.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn // 3)).alias("rank"), F.col(c).alias("id"))
        best = live.union(live.select("b", "a")).groupBy("a").agg(F.min(order("b")).alias("best"))
        merged = stored(best.select(F.col("a").alias("node"), F.least("best", order("a"))["id"].alias("into")))
        merges.append(merged)
        live = stored(live.join(merged.toDF("a", "to_a"), "a").join(merged.toDF("b", "to_b"), "b")
                      .filter("to_a <> to_b").select(*ordered("to_a", "to_b")).distinct())
        turn += 1
    if not merges:
        return live.toDF("node", "component")
    found = merges.pop().toDF("node", "component")
    while merges:
        found = (merges.pop().join(found.toDF("into", "component"), "into", "left")
                 .select("node", F.coalesce("component", "into").alias("component")))
    return found
