"""Hard negatives against comparing everything with everything. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from specmart.llm.cover_tree import CoverTree
from specmart.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, vector string"


def brute_force(rows, anchors, scale=256):
    rows = [(i, np.floor(scale * np.array(v, dtype=float)), label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in (r for r in rows if r[0] in anchors):
        near = sorted((-int(v @ vector), i, own) for i, v, own in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [r for r in near if r[2] == label][:5]:
            hard = [(i, -s) for s, i, own in near if own != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(hard[:5], 1)}
    return found


@pytest.mark.parametrize("block_rows", [50, 10_000])
def test_equals_brute_force(spark, block_rows):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    table = [centres[i % 12] + rng.normal(size=8) * rng.choice([0.02, 0.3]) for i in range(400)]
    table += [table[0]] * 150 + [np.zeros(8)] * 3 + [table[5] * 20]
    rows = [(i, [float(x) for x in v], int(rng.integers(4))) for i, v in enumerate(table)]
    rows += [(1000, None, 1), (1001, [float("nan")] * 8, 1), (1002, [None] * 8, 1), (1003, table[0].tolist(), None),
             (1004, [float("inf")] * 8, 0), (1005, [], 1), (1006, [], 2), (1007, [1.0, 2.0], 1), (1008, [1.0, 1.9], 1),
             (1009, [1.0, 1.8], 0)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    anchors = {i for i, _, _ in rows if i % 20 == 0 or i in (550, 1005, 1007)}
    found = mine_hard_negatives(vectors, F.col("vec_id").isin(list(anchors)), block_rows=block_rows).collect()
    expected = brute_force(rows, anchors)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_nodes_outside_the_window_stay_closed():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 16))
    table = np.repeat(centres, 150, axis=0) + 0.01 * rng.normal(size=(9000, 16))
    tree = CoverTree.from_bytes(CoverTree.build(np.arange(9000), np.zeros(9000), table, leaf_rows=200).to_bytes())
    products = tree.vectors @ table[0]
    lower, upper = tree.bounds(table[0])
    for node in np.flatnonzero(tree.leaves):
        own = products[slice(*tree.spans[node])]
        assert lower[node] <= own.min() and own.max() <= upper[node]
    high = 0.5 * products.max()
    inside = tree.leaves & (upper >= 0.8 * high) & (lower <= high)
    assert inside.sum() < 0.3 * tree.leaves.sum()
    ids, scores = tree.search(table[0], np.ones(9000, bool), [(0.8 * high, high)], 5)[0]
    assert np.allclose(scores, np.sort(products[products <= high])[::-1][:5])


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
