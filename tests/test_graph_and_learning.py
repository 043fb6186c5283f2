"""Brand components against union-find, and the learning queries' sanity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from specmart.plans.profiles import brand_model_name_components
from specmart.plans.snapshots import all_clean


def test_components_match_union_find(spark, tables):
    pairs = {(r["brand"], r["model"]) for r in all_clean(spark, tables)
             .where(F.col("model") != "Unknown").select("brand", "model").distinct().collect()}
    by_model = {}
    for b, m in pairs:
        by_model.setdefault(m, set()).add(b)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for brands in by_model.values():
        if len(brands) >= 2:
            first, *rest = sorted(brands)
            linked |= brands
            for b in rest:
                ra, rb = find(first), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for b in linked:
        groups.setdefault(find(b), set()).add(b)
    expected = {b: (min(g), len(g)) for g in groups.values() for b in g}
    got = {r["brand"]: (r["component"], r["component_size"])
           for r in brand_model_name_components(spark, tables).collect()}
    assert got == expected
