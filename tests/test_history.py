"""The star schema over all deliveries: lasting keys and releases that switch together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from specmart.plans.history import brand_keys_by_release, load_history, release_deliveries
from specmart.plans.snapshots import all_clean
from specmart.sinks.releases import Releases

TABLES = ("dim_brand", "dim_model", "fact_vehicle_spec")


def contents(star, number=None):
    return {name: rows_of(star.read(name, number).collect()) for name in TABLES}


def test_loading_in_steps_gives_the_same_tables(spark, small_tables, scratch):
    rows = all_clean(spark, small_tables)
    whole = contents(load_history(spark, rows, f"{scratch}/whole"))
    cuts = rows.select(F.unix_micros("landed_at").cast("double").alias("t")).approxQuantile("t", [0.3, 0.7], 0)
    landed = F.unix_micros("landed_at")
    load_history(spark, rows.where(landed <= cuts[0]), f"{scratch}/steps")
    star = load_history(spark, rows.where(landed <= cuts[1]), f"{scratch}/steps")  # some rows come again
    early = contents(star)
    star = load_history(spark, rows.where(landed > cuts[1]), f"{scratch}/steps")
    assert contents(star) == whole
    assert contents(load_history(spark, rows, f"{scratch}/steps")) == whole
    # Keys stay, and the earlier release is still there.
    assert contents(star, 2) == early
    assert set(early["dim_model"]) < set(whole["dim_model"]) and set(early["dim_brand"]) <= set(whole["dim_brand"])
    assert [r[-1] for r in sorted(whole["dim_model"], key=lambda r: r[-1])] == list(range(1, len(whole["dim_model"]) + 1))


def test_a_stopped_release_leaves_the_earlier_one(spark, scratch):
    star = Releases(spark, scratch)
    assert star.read("a") is None and star.numbers() == []
    first = spark.createDataFrame([(1,)], "x int")
    assert star.release({"a": first}, {"b": first}) == 1
    broken = spark.createDataFrame([(0,)], "x int").select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        star.release({"a": first.select(F.col("x") + 1)}, {"b": broken})
    assert star.numbers() == [1] and star.read("a").collect()[0][0] == 1
    star.release({"a": first.select((F.col("x") + 1).alias("x"))}, {"b": first})
    assert star.read("a").collect()[0][0] == 2 and star.read("b").count() == 2
    assert star.read("a", 1).collect()[0][0] == 1 and star.read("b", 1).count() == 1


def test_each_delivery_is_one_release(spark, small_tables, scratch):
    rows = all_clean(spark, small_tables)
    nothing = brand_keys_by_release(release_deliveries(spark, rows, [], scratch))
    assert nothing.count() == 0
    names = ["ev_specs_v2.parquet", "ev_specs_v1.parquet", "ev_specs_v3.parquet"]
    star = release_deliveries(spark, rows, names[:2], scratch)
    early = contents(star, 1), contents(star, 2)
    star = release_deliveries(spark, rows, names, scratch)  # only the third is new
    assert star.numbers() == [1, 2, 3] and (contents(star, 1), contents(star, 2)) == early
    found = brand_keys_by_release(star)
    assert found.dtypes == nothing.dtypes
    keys = found.collect()
    assert {(r["version"], r["source_file"]) for r in keys} == set(enumerate(names, 1))
    held = {(r["version"], r["brand"]): r["brand_id"] for r in keys}
    assert all(r["previous_brand_id"] == held.get((r["version"] - 1, r["brand"])) for r in keys)
    for version, name in enumerate(names, 1):
        assert sum(r["row_count"] for r in keys if r["version"] == version) == rows.where(F.col("source_file") == name).count()
