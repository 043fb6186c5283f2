"""Rounding, exact means and correlation."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from specmart.functions.numeric import exact_mean, pearson, round_half_away


def exact_round(x: float, digits: int) -> float:
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(x).quantize(q, rounding=ROUND_HALF_UP))


def test_round_half_away_on_binary_value(spark):
    cases = [(1.005, 2, 1.0), (206.25, 1, 206.3), (-206.25, 1, -206.3), (0.285, 2, 0.28),
             (2.675, 2, 2.67), (1.115, 2, 1.11), (0.125, 2, 0.13), (81.75, 1, 81.8)]
    df = spark.createDataFrame([(x, d) for x, d, _ in cases], "x double, d int")
    for x, d, expected in cases:
        got = df.where(F.col("x") == x).select(round_half_away(F.col("x"), d)).first()[0]
        assert got == expected == exact_round(x, d), (x, d, got)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round_half_away_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [exact_round(v, 2) for v in values]


def test_round_passes_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1e300,)], "x double")
    out = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert out[0] is None and math.isnan(out[1]) and out[2] == 1e300


def test_exact_mean_does_not_depend_on_partitioning(spark):
    values = [(0.1 * i + 0.01,) for i in range(1000)]
    base = spark.createDataFrame(values, "x double")
    means = {base.repartition(n).agg(exact_mean("x")).first()[0] for n in (1, 3, 7, 16)}
    assert len(means) == 1


def test_exact_mean_nan_null_and_empty(spark):
    df = spark.createDataFrame([(1, 1.0), (1, float("nan")), (2, None), (3, 2.0), (3, 4.0)],
                               "g int, x double")
    out = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    assert math.isnan(out[1]) and out[2] is None and out[3] == 3.0


def test_pearson_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.5), (3.0, None), (4.0, 5.0)], "x double, y double")
    assert round(df.agg(pearson("x", "y")).first()[0], 6) == 0.848555
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert constant.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None
    none = spark.createDataFrame([], "x double, y double")
    assert none.agg(pearson("x", "y")).first()[0] is None
    nan = spark.createDataFrame([(1.0, 2.0), (float("nan"), 3.0), (2.0, 5.0)], "x double, y double")
    assert math.isnan(nan.agg(pearson("x", "y")).first()[0])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=400))
def test_round_one_decimal_of_integer_means(spark, values, n):
    # Means of integer speeds over n rows: exact halves such as 206.25 occur.
    means = [v / n for v in values]
    df = spark.createDataFrame([(m,) for m in means], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 1)).collect()]
    assert got == [exact_round(m, 1) for m in means]
