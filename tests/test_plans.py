"""Physical plans: filters reach the scan, columns are pruned, no Python runs in
the hot path, per-group top-k limits before the shuffle, and results do not
depend on how the input is partitioned."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from compare import rows_of
from specmart.plans import profiles, quality, reports
from specmart.plans.reports import top_avg_battery
from specmart.plans.snapshots import latest_clean


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_latest_snapshot_filter_is_pushed_and_columns_pruned(spark, tables):
    text = plan(reports.top_avg_battery(latest_clean(spark, tables)))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert all(f in pushed for f in ("EqualTo(source_file,", "GreaterThan(top_speed_kmh,0)", "GreaterThan(range_km,0)"))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("source_url" not in line and "cargo_volume_l" not in line
                               for line in read_schema)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_suite_counts_in_one_scan(spark, tables):
    text = plan(quality.run_suite(latest_clean(spark, tables)))
    tree = text.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_per_brand_top3_limits_before_shuffle(spark, tables):
    text = plan(profiles.top3_range_per_brand(spark, tables))
    assert "WindowGroupLimit" in text


def test_reports_do_not_depend_on_partitioning(spark, tables):
    clean = latest_clean(spark, tables).cache()
    results = {tuple(rows_of([tuple(r) for r in top_avg_battery(clean.repartition(n)).collect()]))
               for n in (1, 4, 13)}
    clean.unpersist()
    assert len(results) == 1


def test_landing_summary_groups_neighbouring_lines(spark, scratch):
    lines = [*range(1, 6401), 64, 64, 1 << 40, (1 << 40) + 64]  # two repeated, two far off
    rows = spark.createDataFrame([("a", n) for n in lines] + [("b", 7)], "source_file string, line_no long")
    rows.selectExpr("*", "timestamp'2026-01-01' as landed_at").write.parquet(f"{scratch}/spec_rows.parquet")
    found = profiles.snapshot_landing_summary(spark, scratch)
    got = {r["source_file"]: (r["row_count"], r["distinct_lines"], r["repeated_rows"], r["is_current"]) for r in found.collect()}
    assert got == {"a": (6404, 6402, 2, False), "b": (1, 1, 0, True)}
    assert "bit_or" in plan(found)
