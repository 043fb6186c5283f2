"""Profiles and monitors of the landed snapshots and the cleaned rows.

Each query is one or two grouped aggregates with map-side partial aggregation.
Per-snapshot facts that rows need (first landing time, the current name) come
from a metadata-sized aggregate joined back, never from a window that would put
a whole snapshot into one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from specmart.functions.numeric import exact_mean
from specmart.operators.analytics import correlation, measure_summary, top_n_per_group
from specmart.operators.graph import bipartite_components
from specmart.plans.snapshots import all_clean, latest_clean
from specmart.settings import VEHICLE_SPECS
from specmart.sources.tables import latest_source_file, previous_source_files, spec_rows

SPEC_TRIPLE = ("top_speed_kmh", "battery_capacity_kWh", "range_km")


def brand_measure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand of the latest cleaned snapshot: rows, means and range extremes."""
    clean = latest_clean(spark, tables_dir)
    return measure_summary(
        clean, ["brand"],
        {"avg_top_speed": "top_speed_kmh", "avg_battery": "battery_capacity_kWh",
         "avg_range": "range_km"},
        [F.min("range_km").alias("min_range_km"), F.max("range_km").alias("max_range_km"),
         exact_mean("cargo_volume_l").alias("avg_cargo_l")])


def avg_by_brand_drivetrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean battery and range per exact (brand, drivetrain)."""
    return measure_summary(latest_clean(spark, tables_dir), ["brand", "drivetrain"],
                           {"avg_battery": "battery_capacity_kWh", "avg_range": "range_km"})


def correlation_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery–range correlation and pair count per brand of the latest snapshot."""
    return correlation(latest_clean(spark, tables_dir), "battery_capacity_kWh", "range_km",
                       group_cols=["brand"])


def top3_range_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three longest-range rows of each brand of the latest cleaned snapshot."""
    order = [F.col("range_km").desc(), F.col("model").asc(), F.col("line_no").asc()]
    top = top_n_per_group(latest_clean(spark, tables_dir), ["brand"], order, 3)
    return top.select("brand", "rank_no", "model", "range_km", "line_no")


def snapshot_first_landing(rows: DataFrame) -> DataFrame:
    """Earliest landing time of each snapshot (one row per snapshot)."""
    return rows.groupBy("source_file").agg(F.min("landed_at").alias("snapshot_landed_at"))


def brand_trend_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand averages per snapshot, with the time the snapshot first landed."""
    raw = spec_rows(spark, tables_dir)
    per_brand = measure_summary(
        all_clean(spark, tables_dir), ["source_file", "brand"],
        {"avg_battery": "battery_capacity_kWh", "avg_range": "range_km",
         "avg_top_speed": "top_speed_kmh"})
    return per_brand.join(snapshot_first_landing(raw), "source_file").select(
        "source_file", "brand", "snapshot_landed_at", "row_count", "avg_battery", "avg_range",
        "avg_top_speed")


def snapshot_model_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each (brand, model) of the current and previous snapshot as added,
    removed, changed or unchanged, by comparing the sets of distinct
    (speed, battery, range) triples.

    Sets are compared with a full outer join of distinct triples, so no set is
    ever collected into one row.
    """
    raw = spec_rows(spark, tables_dir)
    names = previous_source_files(raw, 2)
    current = names[0] if names else None
    previous = names[1] if len(names) > 1 else None
    clean = all_clean(spark, tables_dir).where(F.col("source_file").isin(
        [n for n in (current, previous) if n is not None]))
    side = F.when(F.col("source_file") == F.lit(current), F.lit("c")).otherwise(F.lit("p"))
    tagged = clean.withColumn("_side", side)
    counts = tagged.groupBy("brand", "model").agg(
        F.count_if(F.col("_side") == "c").alias("current_rows"),
        F.count_if(F.col("_side") == "p").alias("previous_rows"))
    triples = tagged.select("_side", "brand", "model", *SPEC_TRIPLE).distinct()
    cur = triples.where(F.col("_side") == "c").drop("_side").withColumn("_c", F.lit(True))
    prev = triples.where(F.col("_side") == "p").drop("_side").withColumn("_p", F.lit(True))
    keys = ["brand", "model", *SPEC_TRIPLE]
    joined = cur.join(prev, keys, "full_outer")
    mismatch = joined.groupBy("brand", "model").agg(
        F.count_if(F.col("_c").isNull() | F.col("_p").isNull()).alias("_diff"))
    change = (F.when(F.col("previous_rows") == 0, "added")
              .when(F.col("current_rows") == 0, "removed")
              .when(F.col("_diff") > 0, "changed")
              .otherwise("unchanged"))
    return counts.join(mismatch, ["brand", "model"]).select(
        "brand", "model", change.alias("change"), "current_rows", "previous_rows")


def row_fingerprint(df: DataFrame, exclude: tuple[str, ...] = ()) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit hashes of every column of a row, NULL-aware.

    Equal rows always have equal fingerprints; different rows collide with
    probability about 2**-128. NaN has one bit pattern in the hash, and -0.0 is
    folded into 0.0, so values that compare equal hash equally.
    """
    parts = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = c + F.lit(0.0)
        parts += [c, c.isNull()]
    return F.xxhash64(*parts), F.xxhash64(F.lit("second-seed"), *parts)


def repeated_spec_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(snapshot, line) pairs landed more than once, and whether all copies are equal.

    Only a fingerprint of each row is shuffled, not the row itself.
    """
    rows = spec_rows(spark, tables_dir)
    h1, h2 = row_fingerprint(rows)
    # Fixed-width buffers keep this a hash aggregate with map-side combining.
    return rows.select("source_file", "line_no", h1.alias("_h1"), h2.alias("_h2")) \
        .groupBy("source_file", "line_no") \
        .agg(F.count(F.lit(1)).alias("copies"),
             F.min("_h1").alias("_lo1"), F.max("_h1").alias("_hi1"),
             F.min("_h2").alias("_lo2"), F.max("_h2").alias("_hi2")) \
        .where(F.col("copies") > 1) \
        .select("source_file", "line_no", "copies",
                ((F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))).alias("all_equal"))


def model_presence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cleaned (brand, model): snapshots holding it, rows, first and last
    landing, and whether the current snapshot holds it."""
    current = latest_source_file(spec_rows(spark, tables_dir))
    return all_clean(spark, tables_dir).groupBy("brand", "model").agg(
        F.count_distinct("source_file").alias("snapshot_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.coalesce(F.max(F.col("source_file") == F.lit(current)), F.lit(False)).alias("in_current"))


def snapshot_landing_summary(spark: SparkSession, tables_dir: str,
                             late_after: str = "24 hours") -> DataFrame:
    """Per snapshot: rows, distinct and repeated lines, landing window, late rows,
    and whether it is the current snapshot."""
    rows = spec_rows(spark, tables_dir)
    current = latest_source_file(rows)
    first = snapshot_first_landing(rows)
    late = F.col("landed_at") > F.col("snapshot_landed_at") + F.expr(f"INTERVAL {late_after}")
    # One group and one long hold 64 neighbouring line numbers, each as a bit. Lines are grouped
    # where they are read: ``first`` has one row per snapshot, so it goes to them.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_no").bitwiseAND(F.lit(63)).cast("int"))
    per_stretch = rows.join(F.broadcast(first), "source_file").groupBy("source_file", F.shiftright("line_no", 6).alias("_stretch")).agg(
        F.bit_or(bit).alias("_lines"), F.count(F.lit(1)).alias("_rows"), F.count_if(late).alias("_late"),
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))
    return per_stretch.groupBy("source_file").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.sum(F.bit_count("_lines")).cast("long").alias("distinct_lines"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
        F.sum("_late").cast("long").alias("late_rows"),
    ).select("source_file", "row_count", "distinct_lines",
             (F.col("row_count") - F.col("distinct_lines")).alias("repeated_rows"),
             "first_landed_at", "last_landed_at", "late_rows",
             (F.col("source_file") == F.lit(current)).alias("is_current"))


@F.pandas_udf(StringType())
def normal_text(s: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def brand_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised brand names that appear under two or more raw spellings.

    Raw texts are counted first, so normalisation runs once per distinct text.
    """
    texts = spec_rows(spark, tables_dir).where(F.col("brand").isNotNull()) \
        .groupBy("brand").agg(F.count(F.lit(1)).alias("_rows"))
    normal = texts.withColumn("normal_brand", normal_text("brand")).where(F.col("normal_brand") != "")
    return normal.groupBy("normal_brand").agg(
        F.count(F.lit(1)).cast("int").alias("variant_count"),
        F.array_sort(F.collect_list("brand")).alias("variants"),
        F.sum("_rows").cast("long").alias("row_count"),
    ).where(F.col("variant_count") >= 2)


def shared_model_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model names that two or more brands share in the latest cleaned snapshot.

    The brand list of a model is bounded by the number of distinct brands.
    """
    pairs = latest_clean(spark, tables_dir).groupBy("model", "brand").agg(
        F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("brand_count"),
        F.array_sort(F.collect_list("brand")).alias("brands"),
        F.sum("_rows").cast("long").alias("row_count"),
    ).where(F.col("brand_count") >= 2).withColumn(
        "extra_fact_rows", (F.col("row_count") * (F.col("brand_count") - 1)).cast("long"))


def approx_distinct_models_by_brand(spark: SparkSession, tables_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct model names per brand, all snapshots.

    Sketches merge map-side, so a hot brand never ships its model names.
    """
    return all_clean(spark, tables_dir).groupBy("brand").agg(
        F.approx_count_distinct("model", rsd).cast("double").alias("approx_models"))


def approx_range_quantiles_by_brand(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of range per brand, all snapshots."""
    q = F.percentile_approx("range_km", [0.1, 0.5, 0.9], accuracy)
    return all_clean(spark, tables_dir).groupBy("brand").agg(q.alias("_q")).select(
        "brand", F.col("_q")[0].cast("int").alias("p10"), F.col("_q")[1].cast("int").alias("p50"),
        F.col("_q")[2].cast("int").alias("p90"))


def approx_top_brands(spark: SparkSession, tables_dir: str, threshold: float = 0.015) -> DataFrame:
    """Brands holding at least ``threshold`` of all landed rows, with their share.

    One pass: counts are combined map-side per brand, so the shuffle carries one
    row per brand and partition, and the total is summed over those counts.
    Shares are exact, so every brand at 2 % or more is reported and none below 1 %.
    """
    counts = spec_rows(spark, tables_dir).groupBy("brand").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per distinct brand: the total over them needs no second scan.
    total = F.sum("_rows").over(Window.partitionBy())
    return counts.select("brand", (F.col("_rows") / total).alias("est_share")) \
        .where(F.col("brand").isNotNull() & (F.col("est_share") >= F.lit(threshold)))


def brand_model_name_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands linked by shared model names (other than 'Unknown'), grouped into
    connected components named by their smallest brand."""
    pairs = all_clean(spark, tables_dir).where(F.col("model") != F.lit(VEHICLE_SPECS.blank_value)) \
        .select("brand", "model").distinct()
    shared = pairs.groupBy("model").agg(F.count(F.lit(1)).alias("_brands")) \
        .where(F.col("_brands") >= 2).select("model")
    edges = pairs.join(shared, "model", "left_semi")
    labels = bipartite_components(edges, "brand", "model")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("brand", "component", "component_size")


def brand_variant_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every brand text of the latest cleaned snapshot to a canonical spelling.

    Texts with the same normal form (NFC, trimmed, lower-cased) are variants of
    one brand; the canonical spelling is the variant with the most rows, ties
    going to the smallest text in code-point order. Joining this map to the
    cleaned rows lets the brand dimension and the brand reports merge variants
    that exact matching keeps apart. Blank normal forms map to themselves.
    """
    texts = latest_clean(spark, tables_dir).groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
    normal = texts.withColumn("normal_brand", normal_text("brand"))
    normal = normal.withColumn("normal_brand", F.when(F.col("normal_brand") == "", F.col("brand"))
                               .otherwise(F.col("normal_brand")))
    # One row per distinct brand text: ranking variants within a normal form is small.
    best = Window.partitionBy("normal_brand").orderBy(F.col("rows").desc(), F.col("brand").asc())
    ranked = normal.withColumn("_rank", F.row_number().over(best))
    canonical = ranked.where(F.col("_rank") == 1).select(
        "normal_brand", F.col("brand").alias("canonical_brand"))
    return normal.join(canonical, "normal_brand").select(
        "brand", "normal_brand", "canonical_brand", F.col("rows").cast("long").alias("variant_rows"))
