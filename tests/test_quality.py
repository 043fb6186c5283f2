"""Every rule passes and fails on cue; the gate rejects whole batches."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from specmart.operators.quality import ValidationError, quarantine, spec_rules, validate
from specmart.plans.quality import write_if_valid

SCHEMA = ("source_file string, line_no bigint, brand string, model string, top_speed_kmh int, "
          "battery_capacity_kWh double, range_km int, drivetrain string, length_m double, "
          "cargo_volume_l double")
GOOD = ("v1", 1, "Volt", "X", 200, 80.0, 400, "AWD", 4.5, 400.0)


def results(spark, rows, schema=SCHEMA):
    df = spark.createDataFrame(rows, schema)
    return {r["rule_id"]: r for r in validate(df, spec_rules()).collect()}


def test_clean_batch_passes_every_rule(spark):
    out = results(spark, [GOOD, ("v1", 2, "Volt", "Y", 1, 5.0, 20, None, None, None),
                          ("v1", 3, "Volt", "Z", 500, 300.0, 2000, "4WD", 4.0, 1.0)])
    assert all(r["success"] for r in out.values())
    assert out[6]["missing_count"] == 1 and out[8]["missing_count"] == 1


@pytest.mark.parametrize("rule_id, bad", [
    (1, ("v1", 1, None, "X", 200, 80.0, 400, "AWD", 4.5, 400.0)),
    (2, ("v1", 1, "Volt", None, 200, 80.0, 400, "AWD", 4.5, 400.0)),
    (3, ("v1", 1, "Volt", "X", 501, 80.0, 400, "AWD", 4.5, 400.0)),
    (4, ("v1", 1, "Volt", "X", 200, float("nan"), 400, "AWD", 4.5, 400.0)),
    (4, ("v1", 1, "Volt", "X", 200, 4.9, 400, "AWD", 4.5, 400.0)),
    (5, ("v1", 1, "Volt", "X", 200, 80.0, 10, "AWD", 4.5, 400.0)),
    (6, ("v1", 1, "Volt", "X", 200, 80.0, 400, "awd", 4.5, 400.0)),
])
def test_each_rule_fails_on_cue(spark, rule_id, bad):
    out = results(spark, [GOOD, bad])
    assert not out[rule_id]["success"] and out[rule_id]["unexpected_count"] == 1
    assert all(r["success"] for k, r in out.items() if k != rule_id)


def test_type_rules_fail_for_text_cargo(spark):
    schema = SCHEMA.replace("cargo_volume_l double", "cargo_volume_l string")
    out = results(spark, [("v1", 1, "Volt", "X", 200, 80.0, 400, "AWD", 4.5, "400")], schema)
    assert out[7]["success"] and not out[8]["success"] and out[8]["unexpected_count"] is None


def test_empty_table_passes_row_rules(spark):
    out = results(spark, [])
    assert all(out[i]["success"] and out[i]["element_count"] == 0 for i in range(1, 7))


def test_quarantine_lists_broken_rules(spark):
    df = spark.createDataFrame([GOOD, ("v1", 2, "Volt", "X", 999, 4.0, 400, "awd", 4.5, 1.0)], SCHEMA)
    (row,) = quarantine(df, spec_rules(), ["line_no"]).collect()
    assert row["line_no"] == 2 and row["failed_rules"] == [3, 4, 6]


def test_gate_writes_report_and_keeps_earlier_output_on_failure(spark, scratch):
    target, report = f"{scratch}/processed", f"{scratch}/report.json"
    good = spark.createDataFrame([GOOD], SCHEMA)
    write_if_valid(good, target, report)
    assert spark.read.parquet(target).count() == 1
    bad = spark.createDataFrame([GOOD, ("v1", 2, "Volt", "X", 200, 80.0, 10, "AWD", 4.5, 1.0),
                                 ("v1", 3, "Volt", "Y", 200, 80.0, 400, "AWD", 4.5, 1.0)], SCHEMA)
    with pytest.raises(ValidationError):
        write_if_valid(bad, target, report)
    assert spark.read.parquet(target).count() == 1
    doc = json.loads(open(report).read())
    assert doc["success"] is False and doc["evaluated"] == 8 and doc["successful"] == 7
    assert [r["rule_id"] for r in doc["results"]] == list(range(1, 9))
    write_if_valid(spark.createDataFrame([GOOD, GOOD], SCHEMA), target, report)
    assert spark.read.parquet(target).count() == 2
    assert not [n for n in os.listdir(scratch) if "staging" in n]


def test_transform_job_writes_quarantine_beside_report(spark, tables, scratch):
    from specmart.plans.quality import transform_and_validate
    report = f"{scratch}/expectations/validation_report.json"
    with pytest.raises(ValidationError):
        transform_and_validate(spark, tables, f"{scratch}/processed", report)
    assert os.path.exists(report)
    quarantined = spark.read.parquet(f"{scratch}/expectations/quarantine")
    assert quarantined.count() > 0
    assert not os.path.exists(f"{scratch}/processed")
