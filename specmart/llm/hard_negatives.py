"""Hard negatives for contrastive training, found exactly with cover trees.

An anchor's positives are the rows of its label with the largest inner products. A
row of another label is a hard negative of a positive when its inner product comes
close to the positive's without exceeding it; rows above it may well be positives
with a wrong label.

Vectors are rounded down to whole multiples of 1 / ``scale``, so inner products are
whole numbers that do not depend on the order of summation (exactly up to 2**53).
Rows are dealt to blocks by their id, and each block becomes one cover tree that all
anchors search; no task holds more than one block and some anchors.

Rows take no part when their label or vector is null or the vector holds null or
non-finite numbers. Only vectors of equal length are compared. Ids must be unique.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.llm.cover_tree import CoverTree
from specmart.llm.tables import written
from specmart.llm.vectors import stack

#: Rows of one tree, and anchors that one task looks up in it.
BLOCK_ROWS, ANCHORS_AT_ONCE = 8_000, 2_000


def grow_trees(rows: DataFrame, block_rows: int) -> DataFrame:
    """One cover tree for every ``length`` and ``block`` of rows."""
    blocks = 1 + rows.count() // block_rows

    def grow(block: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree.build(block["id"].to_numpy(), block["label"].to_numpy(), stack(block["vector"]))
        return block[["length", "block"]].head(1).assign(tree=tree.to_bytes())

    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .groupBy("length", "block").applyInPandas(grow, "length int, block int, tree binary"))


def search_trees(trees: DataFrame, asked: DataFrame, same_label: bool, k: int, low_percent: int) -> DataFrame:
    """The best ``k`` rows of every tree for each anchor's ``limits``.

    Inner products are at most the limit, and at least ``low_percent`` of a finite one.
    Returns ``anchor``, ``limit``, ``id`` and ``score``.
    """
    blocks = (trees.agg(F.max("block")).first()[0] or 0) + 1
    parts = 1 + asked.count() // ANCHORS_AT_ONCE
    key = ["length", "block", "part"]
    dealt = (asked.withColumn("part", F.pmod(F.xxhash64("anchor", F.lit(3)), F.lit(parts)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(_: tuple, held: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0),) * 4]
        if len(held):
            tree = CoverTree.from_bytes(held["tree"].iloc[0])
            for anchor, label, vector, limits in anchors[["anchor", "label", "vector", "limits"]].itertuples(index=False):
                eligible = ((tree.labels == label) == same_label) & (tree.ids != anchor)
                windows = [(limit * low_percent / 100 if np.isfinite(limit) else -np.inf, limit) for limit in limits]
                for limit, (ids, scores) in zip(limits, tree.search(np.asarray(vector), eligible, windows, k)):
                    found.append((np.full(len(ids), anchor), np.full(len(ids), limit), ids, scores))
        return pd.DataFrame(dict(zip(("anchor", "limit", "id", "score"), map(np.concatenate, zip(*found)))))

    return (trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy(*key)
            .cogroup(dealt.groupBy(*key))
            .applyInPandas(search, "anchor long, limit double, id long, score double"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                        positives: int = 5, negatives: int = 5, low_percent: int = 80,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The hardest ``negatives`` of each anchor and positive.

    Their inner products are at least ``low_percent`` of the positive's and at most equal.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``; larger scores first, ties by the smaller id.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(vectors.where(finite & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.size(vector_col).alias("length"), is_anchor.alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    trees = written(grow_trees(rows, block_rows))
    anchors = rows.where("asks").select(F.col("id").alias("anchor"), "label", "length", "vector")

    def best(found: DataFrame, key: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    unlimited = anchors.withColumn("limits", F.array(F.lit(float("inf"))))
    near = written(best(search_trees(trees, unlimited, True, positives, low_percent), ["anchor"], positives)
                   .select("anchor", F.col("id").alias("positive"), F.col("score").alias("limit")))
    # A window below a negative limit is empty.
    limits = near.where("limit >= 0").groupBy("anchor").agg(F.collect_set("limit").alias("limits"))
    hard = best(search_trees(trees, anchors.join(limits, "anchor"), False, negatives, low_percent),
                ["anchor", "limit"], negatives)
    return near.join(hard, ["anchor", "limit"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("limit").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))
