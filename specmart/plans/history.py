"""Star schemas over all deliveries: one whose keys last, or one release for each delivery.

In the first, brands and models keep the key they got when they first landed. A load numbers only
names that have no key yet, after the largest one given, and adds only lines that are
not in the fact; so a late snapshot changes no earlier key, loading in steps gives the
same tables as loading at once, and a rerun adds nothing.

The second numbers every delivery's names anew, as the daily model job does, and keeps
each release readable, so that report owners see which keys have moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart import fs
from specmart.operators.modeling import assign_surrogate_key, null_safe_condition
from specmart.plans.audits import delivery_order
from specmart.plans.snapshots import all_clean, clean_all_snapshots
from specmart.plans.star import build_star
from specmart.session import new_run_dir
from specmart.settings import VEHICLE_SPECS, SpecConfig
from specmart.sinks.releases import Releases

#: Order of first landing.
LANDING = ("landed_at", "source_file", "line_no")


def extend_keys(known: DataFrame | None, rows: DataFrame, names: Sequence[str], key: str) -> DataFrame:
    """``names`` and ``key`` of all names known before and of the new ones in ``rows``."""
    first = rows.groupBy(*names).agg(F.min(F.struct(*LANDING)).alias("_first"))
    start = 0
    if known is not None:
        known = known.select(*names, key)
        start = known.agg(F.max(key)).first()[0] or 0
        first = first.join(known, null_safe_condition(first, known, names), "left_anti")
    new = assign_surrogate_key(first.select(*names, "_first.*"), key, [*LANDING, *names]).select(
        *names, (F.col(key) + start).alias(key))
    return new if known is None else known.unionByName(new)


def load_history(spark: SparkSession, cleaned: DataFrame, folder: str,
                 config: SpecConfig = VEHICLE_SPECS) -> Releases:
    """Add cleaned rows of any deliveries to the star schema in ``folder``.

    ``source_file`` and ``line_no`` tell a line; its copies must come in the same load.
    """
    star = Releases(spark, folder)
    fact = star.read("fact_vehicle_spec")
    if fact is not None:
        cleaned = cleaned.join(fact.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    brands = extend_keys(star.read("dim_brand"), cleaned, ["brand"], "brand_id")
    pairs = extend_keys(star.read("dim_model"), cleaned, ["model", "brand"], "model_id")
    owners = brands.withColumnRenamed("brand", "_owner")
    models = pairs.join(owners, F.col("brand").eqNullSafe(F.col("_owner"))).select("model", "brand", "brand_id", "model_id")
    keys = models.select(F.col("model").alias("_model"), F.col("brand").alias("_brand"), "brand_id", "model_id")
    keyed = cleaned.join(keys, F.col("model").eqNullSafe(F.col("_model")) & F.col("brand").eqNullSafe(F.col("_brand")))
    star.release({"dim_brand": brands, "dim_model": models}, {"fact_vehicle_spec": keyed.select(
        "source_file", "line_no", "brand_id", "model_id", *config.fact_measures)})
    return star


def release_deliveries(spark: SparkSession, cleaned: DataFrame, names: Sequence[str], folder: str) -> Releases:
    """Release the star schema of each snapshot in ``names``, in that order, unless it has been released."""
    star = Releases(spark, folder)
    done = {r[0] for r in star.read_all("delivery").select("source_file").collect()} if star.numbers() else set()
    for name in names:
        if name not in done:
            own = f"tables/{fs.uuid_hex()}"
            tables = build_star(spark, cleaned.where(F.col("source_file") == name), f"{folder}/{own}")
            spark.createDataFrame([(name,)], "source_file string").write.parquet(f"{folder}/{own}/delivery.parquet")
            star.switch({table: [f"{own}/{table}.parquet"] for table in [*tables, "delivery"]})
    return star


def brand_keys_by_release(star: Releases) -> DataFrame:
    """Every release's brands with their key, the one they had in the release before, and their models and rows."""
    if not star.numbers():
        return star.spark.createDataFrame([], "version int, brand string, source_file string, brand_id long, "
                                              "previous_brand_id long, model_count long, row_count long")
    brands = star.read_all("dim_brand")
    before = brands.select((F.col("version") + 1).alias("version"), "brand", F.col("brand_id").alias("previous_brand_id"))
    rows = star.read_all("fact_vehicle_spec").groupBy("version", "model_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = (star.read_all("dim_model").join(rows, ["version", "model_id"]).groupBy("version", "brand_id")
             .agg(F.count(F.lit(1)).alias("model_count"), F.sum("n").alias("row_count")))
    return (brands.join(star.read_all("delivery"), "version").join(before, ["version", "brand"], "left")
            .join(sizes, ["version", "brand_id"])
            .select("version", "brand", "source_file", "brand_id", "previous_brand_id", "model_count", "row_count"))


# Entry points over a folder of input tables ----------------------------------

def release_star_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brand keys of all releases; ``out_dir`` keeps those of earlier runs, and only new snapshots are released."""
    folder = out_dir or new_run_dir(spark, "releases")
    cleaned = clean_all_snapshots(spark, tables_dir, f"{folder}/cleaned")
    order = delivery_order(spark, tables_dir).join(cleaned.select("source_file").distinct(), "source_file", "left_semi")
    names = [r["source_file"] for r in order.orderBy("snapshot_landed_at", "source_file").collect()]  # one row per delivery
    return brand_keys_by_release(release_deliveries(spark, cleaned, names, folder))


def star_history_all_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fact of all snapshots with lasting keys; the keys of an earlier run in ``out_dir`` are kept."""
    folder = out_dir or new_run_dir(spark, "history")
    return load_history(spark, all_clean(spark, tables_dir), folder).read("fact_vehicle_spec")
