"""Snapshot selection and cleaning jobs over the landed specification rows.

Every stage treats the snapshot whose name sorts last (code-point order) as
current. The name is found with a metadata-sized aggregate and then used as a
literal filter, so the Parquet scan skips the other snapshots.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart import fs
from specmart.functions.text import extract_number, quantity_from_text
from specmart.operators.cleaning import clean_specs, cleaning_outcome_columns
from specmart.session import new_run_dir
from specmart.settings import VEHICLE_SPECS, SpecConfig
from specmart.sinks.files import write_parquet
from specmart.sources.files import HIDDEN_PREFIXES
from specmart.sources.tables import (
    latest_source_file,
    snapshot_listing,
    snapshot_rows,
    spec_rows,
)

SUPPORTED_SUFFIXES = (".csv", ".parquet")


def classify_entries(listing: DataFrame) -> DataFrame:
    """Reader, visibility and name rank of every folder entry.

    ``name_rank`` is 1 for the greatest name. A listing is metadata-sized, so
    ranking it with one window is cheap.
    """
    name = F.col("entry_name")
    fmt = (F.when(name.endswith(".csv"), "csv")
           .when(name.endswith(".parquet"), "parquet")
           .when(F.col("is_dir"), "folder")
           .otherwise("unsupported"))
    hidden = name.startswith(".") | name.startswith("_")
    ranked = listing.select(
        "entry_name", fmt.alias("format"), hidden.alias("is_hidden"), "is_dir",
        F.row_number().over(Window.orderBy(name.desc())).cast("int").alias("name_rank"))
    candidate = ~F.col("is_hidden") & ~F.col("is_dir")
    best = F.min(F.when(candidate, F.col("name_rank"))).over(Window.partitionBy())
    return ranked.select("entry_name", "format", "is_hidden", "name_rank",
                         F.coalesce(candidate & (F.col("name_rank") == best), F.lit(False))
                         .alias("is_current"))


def current_snapshot_name(listing: DataFrame) -> str:
    """Name of the current snapshot: the greatest visible non-folder entry.

    Raises on an empty listing and on a name that neither CSV nor Parquet
    readers accept.
    """
    visible = listing.where(~F.col("is_dir")
                            & ~F.col("entry_name").startswith(HIDDEN_PREFIXES[0])
                            & ~F.col("entry_name").startswith(HIDDEN_PREFIXES[1]))
    row = visible.agg(F.max("entry_name").alias("name")).first()
    name = row["name"] if row else None
    if name is None:
        raise FileNotFoundError("the snapshot folder holds no snapshot")
    if not name.endswith(SUPPORTED_SUFFIXES):
        raise ValueError(f"snapshot {name!r} cannot be read: its name must end in {' or '.join(SUPPORTED_SUFFIXES)}")
    return name


def latest_clean(spark: SparkSession, tables_dir: str, config: SpecConfig = VEHICLE_SPECS,
                 name: str | None = None) -> DataFrame:
    """Cleaned rows of the snapshot ``name``, or else of the one whose name sorts last."""
    rows = spec_rows(spark, tables_dir)
    return clean_specs(snapshot_rows(rows, name or latest_source_file(rows)), config)


def all_clean(spark: SparkSession, tables_dir: str,
              config: SpecConfig = VEHICLE_SPECS) -> DataFrame:
    """Cleaned rows of every snapshot; row-local, so no shuffle."""
    return clean_specs(spec_rows(spark, tables_dir), config)


def stem(name: str) -> str:
    """File name without its last suffix."""
    return name.rsplit(".", 1)[0] if "." in name else name


# Entry points over a folder of input tables ---------------------------------

def read_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the current snapshot, chosen by name from the folder listing."""
    name = current_snapshot_name(snapshot_listing(spark, tables_dir))
    return snapshot_rows(spec_rows(spark, tables_dir), name)


def classify_folder_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader, hidden flag, name rank and current flag of each raw-folder entry."""
    return classify_entries(snapshot_listing(spark, tables_dir))


def clean_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning step of the transform job on the latest snapshot."""
    return latest_clean(spark, tables_dir)


def clean_all_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every snapshot and write one processed table partitioned by snapshot.

    Dynamic partition overwrite replaces only the snapshots being written, so a
    backfill of one snapshot leaves the others alone. A snapshot that keeps no row
    any more is emptied. Returns the written rows.
    """
    out = out_dir or new_run_dir(spark, "processed_all") + "/processed"
    cleaned = all_clean(spark, tables_dir)
    earlier = [e for e in fs.list_entries(spark, out) if "=" in e.name] if fs.exists(spark, out) else []
    write_parquet(cleaned, out, partition_by=["source_file"], dynamic_partitions=True)
    if earlier:  # one folder per snapshot
        read = {r[0] for r in spec_rows(spark, tables_dir).select("source_file").distinct().collect()}
        kept = {r[0] for r in cleaned.select("source_file").distinct().collect()}
        for entry in earlier:
            if unquote(entry.name.split("=", 1)[1]) in read - kept:
                cleaned.drop("source_file").limit(0).write.mode("overwrite").parquet(entry.path)
    return spark.read.schema(cleaned.schema).parquet(out).select(*cleaned.columns)


def cleaning_funnel_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: raw, dropped and kept rows, and what cleaning filled or failed to parse."""
    flags = cleaning_outcome_columns(VEHICLE_SPECS)
    kept = flags["kept"]
    return spec_rows(spark, tables_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~kept).alias("dropped_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & flags["unknown_brand"]).alias("unknown_brand"),
        F.count_if(kept & flags["unknown_model"]).alias("unknown_model"),
        F.count_if(kept & flags["null_cargo"]).alias("null_cargo"),
        F.count_if(kept & flags["filled_towing"]).alias("filled_towing"),
    )


def cargo_litres_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct cargo text converts to litres, case-sensitive and not.

    Texts are counted first (map-side combined), so the conversion runs once
    per distinct text.
    """
    texts = spec_rows(spark, tables_dir).groupBy(F.col("cargo_volume_l").alias("cargo_text")) \
        .agg(F.count(F.lit(1)).alias("row_count"))
    c = F.col("cargo_text")
    return texts.select(
        "cargo_text", "row_count",
        extract_number(c).alias("number"),
        quantity_from_text(c).alias("litres"),
        quantity_from_text(c, ignore_case=True).alias("litres_any_case"),
    )
