"""The analysis job: three top-ten reports, the battery–range correlation and the
CSV files that BI tools read.

Reports are computed from the analysis view (fact joined to both dimensions),
which holds exactly the cleaned rows of the latest snapshot with their names.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from specmart.functions.numeric import exact_mean, round_half_away
from specmart.operators.analytics import correlation, top_groups_by_average, top_k
from specmart.session import new_run_dir
from specmart.sinks.files import csv_report_lines, write_text_files
from specmart.plans.snapshots import latest_clean
from specmart.sources.files import register_views

log = logging.getLogger(__name__)

# Report name -> (output columns, decimals of the rounded value column).
REPORT_LAYOUT = {
    "top_longest_range": (["brand", "model", "range_km"], {}),
    "avg_battery_by_brand": (["brand", "avg_battery"], {"avg_battery": 2}),
    "avg_speed_by_brand": (["brand", "avg_speed"], {"avg_speed": 1}),
}


def longest_range(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the longest range; ties by brand, then model, ascending."""
    order = [F.col("range_km").desc_nulls_last(), F.col("brand").asc(), F.col("model").asc()]
    return top_k(rows, order, ["brand", "model", "range_km"], k)


def top_avg_battery(rows: DataFrame, k: int = 10) -> DataFrame:
    """Brands with the largest mean battery, rounded to two decimals."""
    return top_groups_by_average(rows, ["brand"], "battery_capacity_kWh", 2, "avg_battery", k)


def top_avg_speed(rows: DataFrame, k: int = 10) -> DataFrame:
    """Brands with the highest mean top speed, rounded to one decimal."""
    return top_groups_by_average(rows, ["brand"], "top_speed_kmh", 1, "avg_speed", k)


def battery_range(rows: DataFrame) -> DataFrame:
    """One row: Pearson correlation of battery capacity and range."""
    return correlation(rows, "battery_capacity_kWh", "range_km")


REPORT_INPUT = ("brand", "model", "range_km", "battery_capacity_kWh", "top_speed_kmh")


def report_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The three ranked reports. Both brand reports come from one grouped
    aggregate, so the rows are grouped by brand once."""
    per_brand = rows.groupBy("brand").agg(
        round_half_away(exact_mean("battery_capacity_kWh"), 2).alias("avg_battery"),
        round_half_away(exact_mean("top_speed_kmh"), 1).alias("avg_speed"))
    return {
        "top_longest_range": longest_range(rows),
        "avg_battery_by_brand": top_k(per_brand, [F.col("avg_battery").desc_nulls_last(),
                                                  F.col("brand").asc()], ["brand", "avg_battery"]),
        "avg_speed_by_brand": top_k(per_brand, [F.col("avg_speed").desc_nulls_last(),
                                                F.col("brand").asc()], ["brand", "avg_speed"]),
    }


def report_lines(reports: dict[str, DataFrame]) -> DataFrame:
    """Text lines of every report file: ``report``, ``line_no`` (1 = header), ``line``."""
    out = None
    for name, df in reports.items():
        cols, decimals = REPORT_LAYOUT[name]
        lines = csv_report_lines(df, cols, decimals).select(
            F.lit(name).alias("report"), "line_no", "line")
        out = lines if out is None else out.unionByName(lines)
    return out


def save_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as ``<name>.csv`` in ``out_dir``, replacing earlier files.

    The report lines are bounded (a header and ten rows each), so they are
    computed once and all files are written by one job.
    """
    lines = report_lines(reports)
    local = lines.sparkSession.createDataFrame(lines.collect(), lines.schema)
    return save_report_lines(local, out_dir, list(reports))


def save_report_lines(lines: DataFrame, out_dir: str, names: list[str]) -> dict[str, str]:
    """Write already computed report lines as one CSV file per report."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}.csv" for name in names}
    return write_text_files(lines, "report", "line_no", paths)


def log_correlation(value: float | None) -> None:
    """Log the correlation to three decimals; NULL or NaN never stops the job."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        log.info("battery capacity and range: no correlation defined (%s)", value)
    else:
        log.info("battery capacity and range correlate at %.3f", value)


def analyze(spark: SparkSession, vehicle_full: DataFrame, out_dir: str) -> DataFrame:
    """Run the analysis job on the joined view and save the report files.

    Returns every report row as (report, rank_no, brand, model, report_value).
    """
    register_views(spark, {"vehicle_full": vehicle_full})
    # Four results read the same view: keep its report columns once (spilling to
    # disk if needed) instead of repeating the star join for each of them.
    view = spark.table("vehicle_full").select(*REPORT_INPUT).persist(StorageLevel.MEMORY_AND_DISK)
    reports = report_tables(view)
    save_reports(reports, out_dir)
    corr = battery_range(view)
    value = corr.first()["correlation"]
    log_correlation(value)
    rows = [
        reports["top_longest_range"].select(
            F.lit("top_longest_range").alias("report"), "rank_no", "brand", "model",
            F.col("range_km").cast("double").alias("report_value")),
        reports["avg_battery_by_brand"].select(
            F.lit("avg_battery_by_brand").alias("report"), "rank_no", "brand",
            F.lit(None).cast("string").alias("model"), F.col("avg_battery").alias("report_value")),
        reports["avg_speed_by_brand"].select(
            F.lit("avg_speed_by_brand").alias("report"), "rank_no", "brand",
            F.lit(None).cast("string").alias("model"), F.col("avg_speed").alias("report_value")),
        corr.select(F.lit("correlation").alias("report"), F.lit(1).cast("int").alias("rank_no"),
                    F.lit(None).cast("string").alias("brand"), F.lit(None).cast("string").alias("model"),
                    F.col("correlation").alias("report_value")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    # The result holds at most 31 rows; keep it and release the view.
    result = spark.createDataFrame(out.collect(), out.schema)
    view.unpersist()
    return result


# Entry points over a folder of input tables ---------------------------------

def _saved(spark: SparkSession, name: str, report: DataFrame, out_dir: str | None) -> DataFrame:
    """The ten rows of a report, also saved as ``<name>.csv``."""
    rows = spark.createDataFrame(report.collect(), report.schema)
    save_reports({name: rows}, out_dir or new_run_dir(spark, "analysis"))
    return rows


def top10_longest_range(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten longest-range vehicles of the latest cleaned snapshot, saved as CSV too."""
    return _saved(spark, "top_longest_range", longest_range(latest_clean(spark, tables_dir)), out_dir)


def top10_avg_battery_by_brand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten brands with the largest average battery of the latest cleaned snapshot, saved as CSV too."""
    return _saved(spark, "avg_battery_by_brand", top_avg_battery(latest_clean(spark, tables_dir)), out_dir)


def top10_avg_speed_by_brand(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten brands with the highest average top speed of the latest cleaned snapshot, saved as CSV too."""
    return _saved(spark, "avg_speed_by_brand", top_avg_speed(latest_clean(spark, tables_dir)), out_dir)


def battery_range_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery–range correlation of the latest cleaned snapshot; the value is logged."""
    found = battery_range(latest_clean(spark, tables_dir))
    found = spark.createDataFrame(found.collect(), found.schema)
    log_correlation(found.first()["correlation"])
    return found


def report_csv_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the three report files and return their lines."""
    reports = report_tables(latest_clean(spark, tables_dir).select(*REPORT_INPUT))
    lines = report_lines(reports)
    # Three bounded reports: at most 33 lines, computed once, then saved.
    result = spark.createDataFrame(lines.collect(), lines.schema)
    save_report_lines(result, out_dir or new_run_dir(spark, "analysis"), list(reports))
    return result


def analyze_vehicle_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model the latest cleaned snapshot, then run the analysis job on the view."""
    from specmart.plans.star import build_star, vehicle_full
    out = out_dir or new_run_dir(spark, "analysis")
    tables = build_star(spark, latest_clean(spark, tables_dir), f"{out}/modeled")
    register_views(spark, tables)
    return analyze(spark, vehicle_full(tables), f"{out}/analysis")
