"""Audits of the cleaned rows: what broke a check, what changed between deliveries,
which spellings belong together and where a report's cut is arbitrary.

Each is a chain of grouped aggregates; windows run over rows already reduced to
one per snapshot, brand, or model and snapshot.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.functions.numeric import exact_mean, round_half_away
from specmart.operators.modeling import assign_surrogate_key
from specmart.operators.quality import spec_rules
from specmart.plans.profiles import SPEC_TRIPLE, normal_text, snapshot_first_landing
from specmart.plans.quality import run_suite
from specmart.plans.reports import REPORT_INPUT, report_tables
from specmart.plans.snapshots import all_clean, latest_clean
from specmart.session import new_run_dir
from specmart.settings import VEHICLE_SPECS
from specmart.sinks.files import write_parquet
from specmart.sources.tables import spec_rows


def breaking_values(clean: DataFrame) -> DataFrame:
    """Each distinct value that breaks a range or set check, with its number of rows."""
    found = []
    for rule in spec_rules():
        if rule.low is None and not rule.allowed:
            continue
        value, other = F.col(rule.column), F.lit(None)
        number, text = (value, other) if rule.low is not None else (other, value)
        found.append(F.when(rule.breaks(), F.struct(
            F.lit(rule.rule_id).alias("rule_id"), number.cast("double").alias("number_value"),
            text.cast("string").alias("text_value"), F.lit(rule.column).alias("column_name"))))
    broken = clean.select(F.explode(F.array_compact(F.array(*found))).alias("broken")).select("broken.*")
    return broken.groupBy(*broken.columns).agg(F.count(F.lit(1)).alias("row_count"))


def failed_check_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The values of the latest cleaned snapshot that break a check, read back from its JSON report.

    The report is a folder of JSON lines, since the number of values has no bound: one
    line for each check and value that breaks it, and one for each check that none breaks.
    """
    path = f"{out_dir or new_run_dir(spark, 'validation')}/validation_report_with_values.json"
    clean = latest_clean(spark, tables_dir)
    found = breaking_values(clean)
    report = run_suite(clean).join(found.drop("column_name"), "rule_id", "left")
    report.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return spark.read.schema(report.schema).json(path).where(F.col("row_count").isNotNull()).select(*found.columns)


def delivery_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_file`` and its first landing time, which order the deliveries."""
    return snapshot_first_landing(spec_rows(spark, tables_dir))


def spec_revisions_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new speed, battery and range wherever a model changed since its last delivery."""
    distinct = all_clean(spark, tables_dir).select("source_file", "brand", "model", *SPEC_TRIPLE).distinct()
    specs = distinct.groupBy("brand", "model", "source_file").agg(
        F.sort_array(F.collect_set(F.struct(*SPEC_TRIPLE))).alias("new_specs"))
    by_delivery = Window.partitionBy("brand", "model").orderBy("snapshot_landed_at", "source_file")
    return (specs.join(delivery_order(spark, tables_dir), "source_file")
            .withColumns({"old_source_file": F.lag("source_file").over(by_delivery),
                          "old_specs": F.lag("new_specs").over(by_delivery)})
            .where(F.col("old_source_file").isNotNull() & (F.col("old_specs") != F.col("new_specs")))
            .select("brand", "model", F.col("source_file").alias("new_source_file"), "old_source_file",
                    "old_specs", "new_specs"))


def measure_drift_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kolmogorov–Smirnov distance of each measure between a snapshot and the one before.

    Rows are reduced to counts per value first. The running shares go over the
    distinct values of two snapshots, of which a measure with fixed precision has few.
    """
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                         for c in SPEC_TRIPLE])
    counts = (all_clean(spark, tables_dir).select("source_file", F.inline(measures))
              .groupBy("source_file", "measure", "value").agg(F.count(F.lit(1)).alias("n")))
    order = Window.orderBy("snapshot_landed_at", "source_file")  # one row per snapshot
    steps = (counts.select("source_file").distinct().join(delivery_order(spark, tables_dir), "source_file")
             .withColumn("previous_source_file", F.lag("source_file").over(order))
             .where(F.col("previous_source_file").isNotNull()).select("source_file", "previous_source_file"))
    totals = counts.groupBy("source_file", "measure").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, ["source_file", "measure"])
    sides = []
    for side, new in (("source_file", 1), ("previous_source_file", 0)):
        own = shares.withColumnRenamed("source_file", "own")
        sides.append(steps.join(own, F.col(side) == F.col("own")).select(
            *steps.columns, "measure", "value",
            *[(F.col(c) * is_own).alias(f"{prefix}_{c}") for prefix, is_own in (("new", new), ("old", 1 - new))
              for c in ("n", "total")]))
    key = ["source_file", "measure", "previous_source_file"]
    values = sides[0].unionByName(sides[1]).groupBy(*key, "value").agg(
        *[F.sum(f"{side}_n").alias(f"{side}_n") for side in ("new", "old")],
        *[F.max(f"{side}_total").alias(f"{side}_total") for side in ("new", "old")])
    upto = Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*key)

    def share(side: str) -> Column:
        return F.sum(f"{side}_n").over(upto) / F.max(f"{side}_total").over(whole)

    return (values.withColumn("gap", F.abs(share("new") - share("old")))
            .groupBy(*key).agg(F.max("gap").alias("distance")))


def report_rank_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked reports with the rows that tie the tenth place, and how many ties were left out."""
    clean = latest_clean(spark, tables_dir).select(*REPORT_INPUT)
    reports = report_tables(clean)
    brands = clean.groupBy("brand")
    no_model = F.lit(None).cast("string")
    candidates = {
        "top_longest_range": ("range_km", F.col("model"), clean.select(F.col("range_km").cast("double").alias("value"))),
        "avg_battery_by_brand": ("avg_battery", no_model, brands.agg(
            round_half_away(exact_mean("battery_capacity_kWh"), 2).alias("value"))),
        "avg_speed_by_brand": ("avg_speed", no_model, brands.agg(
            round_half_away(exact_mean("top_speed_kmh"), 1).alias("value"))),
    }
    found = []
    for name, (column, model, values) in candidates.items():
        rows = reports[name].select(F.lit(name), "rank_no", "brand", model, F.col(column).cast("double")).collect()
        tenth = [r[4] for r in rows if r[1] == 10]
        ties = [bool(tenth) and (r[4] == tenth[0] or r[4] != r[4] and tenth[0] != tenth[0]) for r in rows]
        tied = values.where(F.col("value").eqNullSafe(F.lit(tenth[0]))).count() if tenth else 0
        found += [(*r, tie, tied - sum(ties)) for r, tie in zip(rows, ties)]
    return spark.createDataFrame(found, "report string, rank_no int, brand string, model string, "
                                        "report_value double, ties_tenth boolean, tied_left_out long")


def canonical_brand_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per maker under its most frequent spelling, numbered in first-seen order."""
    texts = latest_clean(spark, tables_dir).groupBy("brand").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no"))
    # The least of (-rows, text) is the most frequent spelling, ties to the smallest text.
    makers = texts.groupBy(normal_text("brand").alias("normal_brand")).agg(
        F.min(F.struct(-F.col("n"), "brand"))["brand"].alias("brand"), F.min("line_no").alias("line_no"))
    keyed = assign_surrogate_key(makers, "brand_id", ["line_no", "normal_brand"])
    path = f"{out_dir or new_run_dir(spark, 'modeled')}/canonical_brands.parquet"
    write_parquet(keyed.select("brand", "normal_brand", "brand_id"), path)
    return spark.read.parquet(path)


def vehicle_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per vehicle over all snapshots; each attribute holds its newest known value.

    Names are normalised once per distinct (brand, model), after a first aggregate.
    """
    # Cleaning turns an unknown towing capacity into 0, so that step is left out here.
    rows = all_clean(spark, tables_dir, replace(VEHICLE_SPECS, fill_defaults=()))
    key = ["source_file", "line_no", "landed_at", "brand", "model"]
    attributes = [c for c in rows.columns if c not in key]
    place = [F.col(c) for c in ("landed_at", "source_file", "line_no")]

    def newest(column: str) -> Column:
        value = F.col(column)
        known = value.isNotNull() & (~F.isnan(value) if dict(rows.dtypes)[column] == "double" else F.lit(True))
        return F.max(F.when(known, F.struct(*place, value.alias("value")))).alias(column)

    exact = rows.groupBy("brand", "model").agg(F.max(F.struct(*place)).alias("_place"), *map(newest, attributes))
    named = exact.withColumns({"brand_key": normal_text("brand"), "model_key": normal_text("model")})
    merged = named.groupBy("brand_key", "model_key").agg(
        F.max(F.struct("_place", "brand", "model")).alias("_names"), *[F.max(c).alias(c) for c in attributes])
    return merged.select(
        "brand_key", "model_key", "_names.brand", "_names.model",
        *[(F.coalesce(F.col(c)["value"], F.lit(0)) if c == "towing_capacity_kg" else F.col(c)["value"]).alias(c)
          for c in attributes])
