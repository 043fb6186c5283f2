"""Jobs that follow the deliveries: each one handles only what a delivery changed.

Snapshots are ordered by their first landing. What a job has seen so far is kept next
to its output, one row per snapshot with its rows and landing times; a snapshot is
handled again only when these have changed. That record is written last, so a job that
stopped midway does the same work again and leaves no row missing or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart import fs
from specmart.operators.cleaning import clean_specs
from specmart.operators.quality import failed_rules, spec_rules
from specmart.plans.snapshots import all_clean
from specmart.session import lake_root, new_run_dir
from specmart.settings import DATASET, VEHICLE_SPECS, SpecConfig
from specmart.sinks.files import write_parquet
from specmart.sinks.lake import lake_path
from specmart.sources.tables import spec_rows


def snapshot_catalogue(rows: DataFrame) -> DataFrame:
    """Rows and landing times of every snapshot, from two columns."""
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


def changes_since(now: DataFrame, seen_path: str) -> DataFrame:
    """``now`` (a catalogue) with ``action``: 'added', 'replaced' or 'kept' since the record at ``seen_path``."""
    spark = now.sparkSession
    seen = spark.read.schema(now.schema).parquet(seen_path) if fs.exists(spark, seen_path) else now.limit(0)
    before = seen.select("source_file", F.struct(*now.columns).alias("before"))
    same = F.col("before").eqNullSafe(F.struct(*now.columns))
    return now.join(before, "source_file", "left").select(*now.columns, F.when(F.col("before").isNull(), "added").when(
        same, "kept").otherwise("replaced").alias("action"))


# Reports over all snapshots so far ------------------------------------------

def summarize_brands(cleaned: DataFrame, config: SpecConfig = VEHICLE_SPECS) -> DataFrame:
    """Sums of the valid rows per snapshot and brand, from which reports over any snapshots follow.

    Batteries count with nine decimals, so that sums are exact in any order.
    """
    battery, reach = F.col("battery_capacity_kWh").cast("decimal(12,9)"), F.col("range_km").cast("decimal(10,0)")
    return cleaned.where(F.size(failed_rules(spec_rules(config))) == 0).groupBy("source_file", "brand").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("top_speed_kmh").cast("long")).alias("speed"),
        F.sum(battery).cast("decimal(38,9)").alias("battery"), F.sum(F.col("range_km").cast("long")).alias("reach"),
        F.sum(battery * battery).cast("decimal(38,18)").alias("battery2"),
        F.sum(reach * reach).cast("decimal(38,0)").alias("reach2"),
        F.sum(battery * reach).cast("decimal(38,9)").alias("both"),
        *[f("battery_capacity_kWh").alias(f"{name}_battery") for name, f in (("least", F.min), ("most", F.max))],
        *[f("range_km").alias(f"{name}_reach") for name, f in (("least", F.min), ("most", F.max))])


def update_summaries(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Summarise the snapshots that are new or have new rows; returns the catalogue and all summaries."""
    spark, seen_path, path = rows.sparkSession, f"{folder}/seen", f"{folder}/summaries"
    found = changes_since(snapshot_catalogue(rows), seen_path).collect()  # one row per snapshot
    changed = [r["source_file"] for r in found if r["action"] != "kept"]
    empty = summarize_brands(clean_specs(rows.limit(0)))
    if changed:
        new = summarize_brands(clean_specs(rows.where(F.col("source_file").isin(changed))))
        write_parquet(new, path, partition_by=["source_file"], dynamic_partitions=True)
        catalogue = spark.createDataFrame([r[:4] for r in found], snapshot_catalogue(rows).schema)
        write_parquet(catalogue, seen_path)
    if not fs.exists(spark, seen_path):
        return snapshot_catalogue(rows), empty
    return spark.read.parquet(seen_path), spark.read.schema(empty.schema).parquet(path).select(*empty.columns)


def running_reports(catalogue: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per snapshot and brand (NULL: all brands), the report over it and all snapshots before it."""
    order = Window.orderBy("first_landed_at", "source_file")  # one row per snapshot
    places = catalogue.select("source_file", F.row_number().over(order).alias("place"))
    sums = [c for c in summaries.columns if c not in ("source_file", "brand")]
    own = summaries.join(places, "source_file").select("place", "brand", *sums)
    nothing = [F.lit(0 if c == "n" else None).cast(summaries.schema[c].dataType).alias(c) for c in sums]
    per_brand = own.groupBy("brand").agg(F.min("place").alias("first"))
    last = places.agg(F.max("place").alias("last"))
    # A brand has a report for every snapshot from its first one on, also where it is missing.
    later = per_brand.crossJoin(F.broadcast(last)).select(
        F.explode(F.sequence("first", "last")).alias("place"), "brand", *nothing)
    everything = own.withColumn("brand", F.lit(None).cast("string")).unionByName(
        places.select("place", F.lit(None).cast("string").alias("brand"), *nothing))

    def combined(name: str) -> F.Column:
        return (F.min if name.startswith("least") else F.max if name.startswith("most") else F.sum)(name)

    steps = own.unionByName(later).unionByName(everything).groupBy("brand", "place").agg(
        *[combined(c).cast(summaries.schema[c].dataType).alias(c) for c in sums])
    upto = Window.partitionBy("brand").orderBy("place")
    so_far = steps.select("brand", "place", *[combined(c).over(upto).alias(c) for c in sums])
    n, x, y = (F.col(c).cast("double") for c in ("n", "battery", "reach"))
    spread = [n * F.col(square).cast("double") - total * total for square, total in (("battery2", x), ("reach2", y))]
    varied = (F.col("least_battery") < F.col("most_battery")) & (F.col("least_reach") < F.col("most_reach"))
    r = F.try_divide(n * F.col("both").cast("double") - x * y, F.sqrt(spread[0]) * F.sqrt(spread[1]))
    return so_far.join(places, "place").select(
        "source_file", "brand", F.col("n").alias("row_count"), F.try_divide(x, n).alias("avg_battery"),
        F.try_divide(F.col("speed").cast("double"), n).alias("avg_speed"), F.col("most_reach").alias("max_range_km"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def reports_after_each_delivery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brand reports after each delivery; summaries of an earlier run in ``out_dir`` are used again."""
    folder = out_dir or new_run_dir(spark, "running_reports")
    return running_reports(*update_summaries(spec_rows(spark, tables_dir), folder))


# The processed history in the lake ------------------------------------------

def sync_partitions(cleaned: DataFrame, folder: str, manifest_path: str) -> list[tuple[str, str, int]]:
    """Copy the snapshots that are new or changed to ``folder``; returns snapshot, action and rows of all.

    The files of the others stay untouched.
    """
    found = changes_since(snapshot_catalogue(cleaned), manifest_path).collect()  # one row per snapshot
    changed = [r["source_file"] for r in found if r["action"] != "kept"]
    if changed:
        write_parquet(cleaned.where(F.col("source_file").isin(changed)), folder, partition_by=["source_file"],
                      dynamic_partitions=True)
        manifest = cleaned.sparkSession.createDataFrame([r[:4] for r in found], snapshot_catalogue(cleaned).schema)
        write_parquet(manifest, manifest_path)
    return [(r["source_file"], r["action"], r["row_count"]) for r in found]


def sync_lake_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sync the lake after every delivery with the rows landed by then; one row per sync and snapshot.

    The lake is ``specmart.lake.root`` when configured, else a folder of this run.
    """
    out = out_dir or new_run_dir(spark, "lake_sync")
    lake = lake_root(spark) or f"{out}/lake"
    folder, manifest = lake_path(lake, "processed", DATASET, "history"), lake_path(lake, "manifests", DATASET, "history")
    cleaned, landed = all_clean(spark, tables_dir), F.unix_micros("landed_at")
    deliveries = spec_rows(spark, tables_dir).groupBy("source_file").agg(F.min(landed).alias("first")) \
        .orderBy("first", "source_file").collect()
    done = []
    for delivery, following in zip(deliveries, [*deliveries[1:], None]):
        visible = cleaned if following is None else cleaned.where(landed < following["first"])
        done += [(delivery["source_file"], *row) for row in sync_partitions(visible, folder, manifest)]
    return spark.createDataFrame(done, "synced_after string, source_file string, action string, row_count long")
