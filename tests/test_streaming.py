"""Streaming jobs: the drained result equals the batch result, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from specmart.plans.snapshots import all_clean
from specmart.streaming import jobs


def land_in_parts(spark, tables: str, folder: str, snapshots: list[str], start: int) -> None:
    """Copy the rows of each snapshot into ``folder`` as its own Parquet file."""
    os.makedirs(folder, exist_ok=True)
    rows = spark.read.parquet(f"{tables}/spec_rows.parquet")
    for i, name in enumerate(snapshots, start=start):
        tmp = tempfile.mkdtemp(prefix="specmart-part-")
        rows.where(F.col("source_file") == name).coalesce(1).write.mode("overwrite").parquet(tmp)
        (data,) = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
        shutil.copy(f"{tmp}/{data}", f"{folder}/spec_rows-{i:03d}.parquet")


def same(a, b) -> bool:
    return rows_of([tuple(r) for r in a.collect()]) == rows_of([tuple(r) for r in b.collect()])


def test_restart_resumes_without_loss_or_duplicates(spark, tables, scratch):
    names = sorted(r[0] for r in spark.read.parquet(f"{tables}/spec_rows.parquet")
                   .select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    land_in_parts(spark, tables, landing, names[:5], 0)
    out = f"{scratch}/out"
    first = jobs.clean_landed_rows(spark, landing, f"{out}/clean", max_files=2)
    assert first.count() > 0
    avg_first = jobs.brand_running_averages(spark, landing, f"{out}/avg", max_files=2).count()
    assert avg_first > 0
    land_in_parts(spark, tables, landing, names[5:], 5)
    cleaned = jobs.clean_landed_rows(spark, landing, f"{out}/clean", max_files=2)
    assert same(cleaned, all_clean(spark, tables))
    again = jobs.clean_landed_rows(spark, landing, f"{out}/clean", max_files=2)
    assert again.count() == cleaned.count()
    averages = jobs.brand_running_averages(spark, landing, f"{out}/avg", max_files=2)
    expected = all_clean(spark, tables).groupBy("brand").agg(F.count(F.lit(1)).alias("row_count"))
    assert same(averages.select("brand", "row_count"), expected)
    current = jobs.current_spec_by_model(spark, landing, f"{out}/cur", max_files=3)
    assert current.count() == all_clean(spark, tables).select("brand", "model").distinct().count()


def test_monitors_survive_a_restart(spark, tables, scratch):
    from specmart.operators.quality import spec_rules, validate
    names = sorted(r[0] for r in spark.read.parquet(f"{tables}/spec_rows.parquet")
                   .select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    land_in_parts(spark, tables, landing, names[:4], 0)
    jobs.validation_by_file(spark, landing, f"{scratch}/val", max_files=2)
    jobs.landing_counts_by_day(spark, landing, f"{scratch}/day", max_files=2)
    land_in_parts(spark, tables, landing, names[4:], 4)
    checks = jobs.validation_by_file(spark, landing, f"{scratch}/val", max_files=3)
    rules = [r for r in spec_rules() if not r.is_type_check]
    expected = validate(all_clean(spark, tables), rules, ["source_file"]).select(
        "source_file", "rule_id", "element_count", "missing_count", "unexpected_count", "success")
    assert same(checks, expected)
    days = jobs.landing_counts_by_day(spark, landing, f"{scratch}/day", max_files=3)
    raw = spark.read.parquet(f"{tables}/spec_rows.parquet")
    expected_days = raw.groupBy(jobs.utc_day(F.col("landed_at")).alias("landing_day"), "source_file") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    assert same(days, expected_days)


def test_ingest_logs_files_that_could_not_be_written(spark, tables, scratch, monkeypatch):
    write, lost = jobs.StagedDrops.land, []

    def lose_one(staged, out_dir):
        errors = write(staged, out_dir)
        lost.append(staged.landed.agg(F.min("stem")).first()[0])
        return errors | {lost[-1]: "no space left"}

    monkeypatch.setattr(jobs.StagedDrops, "land", lose_one)
    rows = {r["stem"]: r for r in jobs.ingest_raw_drops(spark, tables, f"{scratch}/stream").collect()}
    assert lost and all(rows[stem]["status"] == "failed" and rows[stem]["row_count"] is None for stem in lost)
    assert any(r["status"] == "landed" for r in rows.values())


@pytest.mark.parametrize("max_files", [1, 3, None])
def test_drops_whose_lines_arrive_apart_are_whole(spark, scratch, max_files):
    # Made-up drops; each part holds some lines of both, and b.csv's header comes last.
    landed = dt.datetime(2026, 1, 1)
    rows = [("a.csv", 1, b"brand,model", landed), *[("a.csv", i, b"A,%d" % i, landed) for i in range(2, 9)],
            *[("b.csv", i, b"%d" % i, landed) for i in range(8, 0, -1)]]
    for part in range(4):
        spark.createDataFrame(rows[part * 4:part * 4 + 4], "file_name string, line_no int, line binary, "
                              "file_modified_at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/in/spec_lines.parquet")
    for _ in range(2):  # the second run finds nothing new
        status = jobs.stream_ingest_raw_drops(spark, f"{scratch}/in", f"{scratch}/out") if max_files is None else \
            jobs.ingest_raw_drops(spark, f"{scratch}/in", f"{scratch}/out", max_files)
        assert {(r["file_name"], r["status"], r["row_count"]) for r in status.collect()} == {
            ("a.csv", "landed", 7), ("b.csv", "landed", 7)}
    assert spark.read.parquet(f"{scratch}/out/raw_parquet/raw_a.parquet").count() == 7
