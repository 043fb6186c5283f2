"""The model job: brand and model dimensions with first-seen keys, the vehicle
fact, and the analysis view that joins them back.

Dimensions are written before the fact is keyed and read back from storage, so
keying the fact never recomputes them and a lost executor only repeats the
fact's own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators.modeling import (
    build_dim_brand as dim_brand_of,
    build_dim_model as dim_model_of,
    build_fact,
    denormalize,
)
from specmart.plans.snapshots import latest_clean
from specmart.session import new_run_dir
from specmart.settings import VEHICLE_SPECS, SpecConfig
from specmart.sinks.files import write_parquet

FACT_KEY = "model_id"


def build_star(spark: SparkSession, clean: DataFrame, modeled_dir: str,
               config: SpecConfig = VEHICLE_SPECS, fact_on: tuple[str, ...] = ("model", "brand")
               ) -> dict[str, DataFrame]:
    """Write ``dim_brand``, ``dim_model`` and ``fact_vehicle_spec`` under
    ``modeled_dir`` (each replacing the earlier table) and return them as read back."""
    base = modeled_dir.rstrip("/")
    paths = {name: f"{base}/{name}.parquet"
             for name in ("dim_brand", "dim_model", "fact_vehicle_spec")}
    write_parquet(dim_brand_of(clean, order_by=config.order_column), paths["dim_brand"])
    dim_brand = spark.read.parquet(paths["dim_brand"])
    write_parquet(dim_model_of(clean, dim_brand, config.order_column), paths["dim_model"])
    dim_model = spark.read.parquet(paths["dim_model"])
    fact = build_fact(clean, dim_model, fact_on, FACT_KEY, config.fact_measures)
    write_parquet(fact, paths["fact_vehicle_spec"])
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def vehicle_full(tables: dict[str, DataFrame]) -> DataFrame:
    """The analysis view over the three modelled tables."""
    return denormalize(tables["fact_vehicle_spec"], tables["dim_model"], tables["dim_brand"])


# Entry points over a folder of input tables ---------------------------------

def build_dim_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand dimension of the latest cleaned snapshot."""
    return dim_brand_of(latest_clean(spark, tables_dir))


def build_dim_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model dimension of the latest cleaned snapshot, with brand keys."""
    clean = latest_clean(spark, tables_dir)
    return dim_model_of(clean, dim_brand_of(clean))


def model_star_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three modelled tables and return the fact."""
    out = out_dir or new_run_dir(spark, "modeled")
    return build_star(spark, latest_clean(spark, tables_dir), out)["fact_vehicle_spec"]


def build_fact_model_only_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact keyed on model name alone: a row is repeated for every brand that
    shares its model name."""
    clean = latest_clean(spark, tables_dir)
    dim_model = dim_model_of(clean, dim_brand_of(clean))
    return build_fact(clean, dim_model, ("model",), FACT_KEY, VEHICLE_SPECS.fact_measures)


def denormalize_vehicle_full(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Fact rows joined back to model and brand names."""
    out = out_dir or new_run_dir(spark, "modeled")
    return vehicle_full(build_star(spark, latest_clean(spark, tables_dir), out))


def star_row_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts of cleaned rows, dimensions, fact, model-only fact and view."""
    out = out_dir or new_run_dir(spark, "modeled")
    clean = latest_clean(spark, tables_dir)
    tables = build_star(spark, clean, out)
    # A join on the model name alone repeats each row for every brand of that name.
    per_model = clean.groupBy("model", "brand").agg(F.count(F.lit(1)).alias("n")).groupBy("model").agg(
        (F.sum("n") * F.count(F.lit(1))).alias("n"))
    counts = {
        "cleaned_rows": clean,
        "dim_brand_rows": tables["dim_brand"],
        "dim_model_rows": tables["dim_model"],
        "fact_rows": tables["fact_vehicle_spec"],
        "fact_rows_model_only": per_model,
        "vehicle_full_rows": vehicle_full(tables),
    }
    stacked = None
    for name, df in counts.items():
        rows = F.coalesce(F.sum("n"), F.lit(0)) if df is per_model else F.count(F.lit(1))
        c = df.agg(F.lit(name).alias("table"), rows.cast("long").alias("rows"))
        stacked = c if stacked is None else stacked.unionByName(c)
    # Six one-row counts turned into the columns of one row.
    return stacked.groupBy().pivot("table", list(counts)).agg(F.first("rows"))
