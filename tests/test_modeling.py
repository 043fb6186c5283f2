"""Dense first-seen keys, dimensions, the fact and its joins."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from specmart.operators.modeling import (
    assign_surrogate_key,
    build_dim_brand,
    build_dim_model,
    build_fact,
    denormalize,
)
from specmart.plans.snapshots import latest_clean


def test_first_seen_order(spark):
    df = spark.createDataFrame([(1, "B", "X"), (2, "A", "Y"), (3, "B", "Z")],
                               "line_no long, brand string, model string")
    assert {r["brand"]: r["brand_id"] for r in build_dim_brand(df).collect()} == {"B": 1, "A": 2}


def test_fact_rows_full_key_and_model_only(spark):
    df = spark.createDataFrame([(1, "A", "X", 100), (2, "B", "X", 200)],
                               "line_no long, brand string, model string, range_km int")
    dim = build_dim_model(df, build_dim_brand(df))
    assert build_fact(df, dim, ("model", "brand"), "model_id", ["range_km"]).count() == 2
    assert build_fact(df, dim, ("model",), "model_id", ["range_km"]).count() == 4


def test_bucketed_keys_equal_global_row_number(spark):
    rows = [(i * 7 % 1013, f"k{i}") for i in range(1013)]
    df = spark.createDataFrame(rows, "first long, k string")
    for buckets in (1, 5, 64):
        keyed = assign_surrogate_key(df, "id", ["first", "k"], buckets=buckets)
        expected = df.withColumn("id", F.row_number().over(Window.orderBy("first", "k")).cast("long"))
        assert sorted(keyed.collect()) == sorted(expected.collect())


def test_star_round_trip_restores_cleaned_rows(spark, tables):
    clean = latest_clean(spark, tables)
    dim_brand = build_dim_brand(clean)
    dim_model = build_dim_model(clean, dim_brand)
    measures = ["top_speed_kmh", "battery_capacity_kWh", "range_km", "cargo_volume_l",
                "towing_capacity_kg"]
    fact = build_fact(clean, dim_model, ("model", "brand"), "model_id", measures)
    view = denormalize(fact, dim_model, dim_brand, ["model", "brand", *measures])
    ids = [r[0] for r in dim_model.select("model_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert fact.where(F.col("model_id").isNull()).count() == 0
    left = clean.select("model", "brand", *measures).exceptAll(view)
    right = view.exceptAll(clean.select("model", "brand", *measures))
    assert left.count() == 0 and right.count() == 0


def test_keys_do_not_depend_on_partitioning(spark, tables):
    clean = latest_clean(spark, tables).select("line_no", "brand", "model").cache()
    seen = set()
    for n in (1, 5, 17):
        parts = clean.repartition(n)
        dim_brand = build_dim_brand(parts)
        dim_model = build_dim_model(parts, dim_brand)
        seen.add((tuple(sorted(tuple(r) for r in dim_brand.collect())),
                  tuple(sorted(tuple(r) for r in dim_model.collect()))))
    clean.unpersist()
    assert len(seen) == 1


def test_keys_with_clustered_and_null_order_values(spark):
    rows = [(None, "n1"), (None, "n2")] + [(1, f"a{i}") for i in range(50)] + \
        [(1000 + i, f"b{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "first long, k string")
    keyed = assign_surrogate_key(df, "id", ["first", "k"], buckets=8)
    expected = df.withColumn("id", F.row_number().over(
        Window.orderBy(F.col("first").asc_nulls_first(), "k")).cast("long"))
    assert sorted(keyed.collect(), key=str) == sorted(expected.collect(), key=str)
    empty = assign_surrogate_key(df.limit(0), "id", ["first", "k"])
    assert empty.count() == 0 and "id" in empty.columns


def test_keys_in_text_order(spark):
    words = [f"w{i * 37 % 101:03d}" for i in range(101)] + [None, "Ä", "a", "Z"]
    df = spark.createDataFrame([(w,) for w in words], "name string")
    keyed = assign_surrogate_key(df, "id", ["name"], buckets=7)
    expected = df.withColumn("id", F.row_number().over(
        Window.orderBy(F.col("name").asc_nulls_first())).cast("long"))
    assert sorted(keyed.collect(), key=str) == sorted(expected.collect(), key=str)
