"""Top-k reports, their ties and the saved CSV files."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from specmart.plans.reports import REPORT_LAYOUT, longest_range, report_lines, save_reports, top_avg_battery
from specmart.sinks.files import csv_report_lines, write_csv_report


def test_tie_across_tenth_place_keeps_ten_rows(spark):
    rows = [(f"B{i:02d}", f"M{i}", 500 if i >= 8 else 600 - i) for i in range(14)]
    df = spark.createDataFrame(rows, "brand string, model string, range_km int")
    out = longest_range(df).orderBy("rank_no").collect()
    assert [r["rank_no"] for r in out] == list(range(1, 11))
    assert [r["brand"] for r in out[-3:]] == ["B07", "B08", "B09"]


def test_average_ranks_by_rounded_value_then_brand(spark):
    rows = [("b", 1.004), ("a", 1.0), ("c", float("nan")), ("d", 2.0)]
    df = spark.createDataFrame(rows, "brand string, battery_capacity_kWh double")
    out = [(r["brand"], r["avg_battery"]) for r in top_avg_battery(df).orderBy("rank_no").collect()]
    assert out[0][0] == "c" and out[1] == ("d", 2.0) and out[2:] == [("a", 1.0), ("b", 1.0)]


def test_csv_report_round_trips_commas_and_quotes(spark, scratch):
    # Made-up brand and model names for the test.
    rows = [(1, 'Volt, "Prime"', " padded ", 600), (2, "Plain", "X", 500)]
    df = spark.createDataFrame(rows, "rank_no int, brand string, model string, range_km int")
    path = f"{scratch}/top_longest_range.csv"
    write_csv_report(csv_report_lines(df, ["brand", "model", "range_km"]), path)
    text = open(path, encoding="utf-8").read()
    assert text.splitlines()[0] == "brand,model,range_km"
    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[1:] == [['Volt, "Prime"', " padded ", "600"], ["Plain", "X", "500"]]
    write_csv_report(csv_report_lines(df.limit(1), ["brand", "model", "range_km"]), path)
    assert len(open(path).read().splitlines()) == 2


def test_number_format_of_averages(spark, scratch):
    df = spark.createDataFrame([(1, "A", 102.0), (2, "B", 103.95), (3, "C", float("nan")),
                                (4, "D", 12345678.5)], "rank_no int, brand string, avg_battery double")
    lines = [r["line"] for r in csv_report_lines(df, ["brand", "avg_battery"], {"avg_battery": 2})
             .orderBy("line_no").collect()]
    assert lines == ["brand,avg_battery", "A,102.0", "B,103.95", "C,", "D,12345678.5"]


def test_saved_files_equal_report_lines(spark, tables, scratch):
    from specmart.plans.reports import report_tables
    from specmart.plans.snapshots import latest_clean
    reports = report_tables(latest_clean(spark, tables))
    paths = save_reports(reports, scratch)
    lines = report_lines(reports).collect()
    for name in REPORT_LAYOUT:
        expected = [r["line"] for r in sorted((r for r in lines if r["report"] == name),
                                               key=lambda r: r["line_no"])]
        assert open(paths[name], encoding="utf-8").read().splitlines() == expected
