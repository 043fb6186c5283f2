"""Connected components of a bipartite graph, by iterative minimum-label propagation.

Nodes on the left (brands) are linked through shared right-hand values (model
names). Each round sends the smallest label of a node to every value it
touches and back, as two grouped aggregates and two joins; the edge list is the
distinct (node, value) pairs, so no group ever emits all pairs of its members.
Lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.operators.modeling import assign_surrogate_key
from specmart.session import checkpoint_dir, materialize


def bipartite_components(edges: DataFrame, node: str, value: str,
                         checkpoint_every: int = 3) -> DataFrame:
    """Component label of every node: the smallest node in its component.

    ``edges`` holds (node, value) pairs. Returns ``node``, ``component``.
    """
    checkpoint_dir(edges.sparkSession)
    named = edges.select(F.col(node).alias("name"), F.col(value).alias("v")).distinct()
    # Integer ids in the nodes' own order make every round a hash aggregate of
    # longs; the smallest id is the smallest node.
    ids = materialize(assign_surrogate_key(named.select("name").distinct(), "n", ["name"]))
    pairs = materialize(named.join(ids, "name").select("n", "v"))
    labels = ids.select("n", F.col("n").alias("label"))
    cached = None
    for round_no in count(1):
        by_value = pairs.join(labels, "n").groupBy("v").agg(F.min("label").alias("vlabel"))
        candidate = pairs.join(by_value, "v").groupBy("n").agg(F.min("vlabel").alias("cand"))
        updated = labels.join(candidate, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
            F.coalesce(F.col("cand") < F.col("label"), F.lit(False)).alias("_changed"))
        if round_no % checkpoint_every == 0:
            updated = materialize(updated)
        else:
            updated = updated.cache()
        changed = updated.where(F.col("_changed")).limit(1).count()
        if cached is not None:
            cached.unpersist()
        cached = updated
        labels = updated.select("n", "label")
        if changed == 0:
            break
    names = ids.select(F.col("n").alias("label"), F.col("name").alias("component"))
    return labels.join(ids, "n").join(names, "label").select(
        F.col("name").alias(node), "component")
