"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from specmart.plans import profiles
from specmart.plans.snapshots import all_clean


@pytest.fixture(scope="module")
def clean_pdf(spark, tables):
    return all_clean(spark, tables).select("brand", "model", "range_km").toPandas()


def test_distinct_models_within_five_percent(spark, tables, clean_pdf):
    exact = clean_pdf.groupby("brand")["model"].nunique().to_dict()
    got = {r["brand"]: r["approx_models"] for r in profiles.approx_distinct_models_by_brand(spark, tables).collect()}
    assert set(got) == set(exact)
    for brand, n in exact.items():
        assert abs(got[brand] - n) <= max(1, 0.05 * n), brand


def test_range_quantiles_within_one_percent_of_rank(spark, tables, clean_pdf):
    got = {r["brand"]: r for r in profiles.approx_range_quantiles_by_brand(spark, tables).collect()}
    for brand, group in clean_pdf.groupby("brand"):
        values = sorted(group["range_km"])
        n = len(values)
        slack = max(1, 0.01 * n)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            v = got[brand][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - slack <= target <= hi + slack, (brand, col)


def test_heavy_hitter_brands(spark, tables):
    import pyarrow.parquet as pq
    brands = pq.read_table(f"{tables}/spec_rows.parquet", columns=["brand"]).column(0).to_pylist()
    total = len(brands)
    share = {}
    for b in brands:
        share[b] = share.get(b, 0) + 1
    got = {r["brand"]: r["est_share"] for r in profiles.approx_top_brands(spark, tables).collect()}
    for b, c in share.items():
        if b is None:
            continue
        s = c / total
        if s >= 0.02:
            assert b in got
        if s < 0.01:
            assert b not in got
        if b in got:
            assert abs(got[b] - s) <= 0.005


def test_brand_variant_map_matches_python(spark, tables):
    import unicodedata

    from specmart.plans.snapshots import latest_clean
    pdf = latest_clean(spark, tables).select("brand").toPandas()
    counts = pdf["brand"].value_counts().to_dict()

    def normal(b):
        n = unicodedata.normalize("NFC", b).strip().lower()
        return n if n else b

    groups = {}
    for b, c in counts.items():
        groups.setdefault(normal(b), []).append((b, c))
    expected = {}
    for n, variants in groups.items():
        best = sorted(variants, key=lambda v: (-v[1], v[0]))[0][0]
        for b, c in variants:
            expected[b] = (n, best, c)
    got = {r["brand"]: (r["normal_brand"], r["canonical_brand"], r["variant_rows"])
           for r in profiles.brand_variant_map(spark, tables).collect()}
    assert got == expected


def test_row_fingerprint_null_nan_and_zero(spark):
    # Made-up rows: equal pairs must share a fingerprint, different ones must not.
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (2, "a", None), (2, None, None),
         (3, "x", -0.0), (3, "x", 0.0), (4, "a", 1.0), (4, "b", 1.0)],
        "k int, s string, d double")
    h1, h2 = profiles.row_fingerprint(df, exclude=("k",))
    fps = {}
    for r in df.select("k", h1.alias("a"), h2.alias("b")).collect():
        fps.setdefault(r["k"], set()).add((r["a"], r["b"]))
    assert len(fps[1]) == 1 and len(fps[3]) == 1
    assert len(fps[2]) == 2 and len(fps[4]) == 2
