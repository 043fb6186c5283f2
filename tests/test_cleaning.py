"""Value edge cases of the cleaning recipe."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from specmart.functions.text import extract_number, quantity_from_text
from specmart.operators.cleaning import (
    clean_specs,
    convert_units,
    fill_blank,
    fill_missing,
    filter_positive,
    normalize_quantity,
)

CARGO_CASES = [
    ("490", 490.0, 490.0),
    ("10 banana boxes", 200.0, 200.0),
    ("10 Banana Boxes", 10.0, 200.0),
    ("1,200 l", 1200.0, 1200.0),
    ("-5", 5.0, 5.0),
    ("300-450", 300450.0, 300450.0),
    ("1e3", 13.0, 13.0),
    (".5", 0.5, 0.5),
    ("5.", 5.0, 5.0),
    ("1.2.3", None, None),
    (".", None, None),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
    ("７９８", None, None),
    ("250 L", 250.0, 250.0),
]


def test_cargo_text_to_litres(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CARGO_CASES], "t string")
    rows = df.select("t", quantity_from_text(F.col("t")).alias("l"),
                     quantity_from_text(F.col("t"), ignore_case=True).alias("li")).collect()
    got = {r["t"]: (r["l"], r["li"]) for r in rows}
    for text, litres, any_case in CARGO_CASES:
        assert got[text] == (litres, any_case), text


def test_extract_number_never_throws_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("abc",), ("..",), ("1..2",)], "t string")
    assert [r[0] for r in df.select(extract_number(F.col("t"))).collect()] == [None, None, None]


def test_fill_blank_keeps_tabs_and_padding(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("\t",), (" Volt ",)], "b string")
    out = [r[0] for r in fill_blank(df, ["b"]).collect()]
    assert out == ["Unknown", "Unknown", "Unknown", "\t", " Volt "]


def test_filter_positive_drops_zero_negative_null_keeps_nan(spark):
    rows = [(1, 1.0, 1), (0, 1.0, 1), (1, -1.0, 1), (1, 1.0, None), (None, 1.0, 1),
            (1, float("nan"), 1)]
    df = spark.createDataFrame(rows, "s int, b double, r int")
    kept = filter_positive(df, ["s", "b", "r"]).collect()
    assert len(kept) == 2
    assert any(math.isnan(r["b"]) for r in kept)


def test_convert_units_divides_and_appends(spark):
    df = spark.createDataFrame([(1, 4673), (2, None)], "id int, length_mm int")
    out = convert_units(df, [("length_mm", "length_m")])
    assert out.columns == ["id", "length_m"]
    assert [r["length_m"] for r in out.orderBy("id").collect()] == [4.673, None]


def test_fill_missing_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), 1), (750.0, 750)], "d double, i int")
    out = fill_missing(df, {"d": 0.0, "i": 0}).collect()
    assert [(r["d"], r["i"]) for r in out] == [(0.0, 0), (0.0, 1), (750.0, 750)]


def test_numeric_quantity_column_keeps_absolute_value(spark):
    df = spark.createDataFrame([(1e7,), (-5.0,)], "cargo_volume_l double")
    out = [r[0] for r in normalize_quantity(df, "cargo_volume_l").collect()]
    assert out == [1e7, 5.0]


@pytest.fixture()
def raw_row_schema():
    return ("source_file string, line_no bigint, brand string, model string, top_speed_kmh int, "
            "battery_capacity_kWh double, battery_type string, range_km int, length_mm int, "
            "width_mm int, height_mm int, cargo_volume_l string, towing_capacity_kg int, "
            "drivetrain string")


def test_clean_specs_column_order_and_values(spark, raw_row_schema):
    # Made-up rows for the test.
    rows = [("v1.parquet", 2, "  ", None, 200, 80.0, "Li", 400, 4500, 1800, 1500,
             "12 banana boxes", None, "AWD"),
            ("v1.parquet", 3, "Volt", "X", 0, 80.0, "Li", 400, 4500, 1800, 1500, "400", 0, "FWD")]
    out = clean_specs(spark.createDataFrame(rows, raw_row_schema))
    assert out.columns == ["source_file", "line_no", "brand", "model", "top_speed_kmh",
                           "battery_capacity_kWh", "range_km", "cargo_volume_l",
                           "towing_capacity_kg", "drivetrain", "length_m", "width_m", "height_m"]
    (row,) = out.collect()
    assert (row["brand"], row["model"], row["cargo_volume_l"], row["towing_capacity_kg"]) == \
        ("Unknown", "Unknown", 240.0, 0)
    assert (row["length_m"], row["width_m"], row["height_m"]) == (4.5, 1.8, 1.5)
