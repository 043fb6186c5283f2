"""Dimensional modelling: dense first-seen surrogate keys, dimensions, fact, view.

Keys number the distinct values 1..N in the order in which they first occur.
A global ``row_number()`` would run in one task, so numbering is split into
range buckets of the order column (cut at its approximate quantiles): each
bucket is counted, a prefix sum over the small count table gives its offset, and
``row_number()`` runs within each bucket in parallel. The result equals a global
``row_number()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from specmart.session import materialize


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def distinct_keys(df: DataFrame, keys: Sequence[str], order_by: str | None = None,
                  first_col: str = "_first") -> DataFrame:
    """Distinct key combinations; with ``order_by``, also the smallest order value."""
    if order_by is None:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.min(order_by).alias(first_col))


def assign_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str],
                         buckets: int | None = None) -> DataFrame:
    """Add ``name``: 1..N without gaps in the order of ``order_by`` (ascending,
    NULL first). Ties must be broken by the later columns for the numbering to
    be deterministic.

    A numeric first column is cut at its approximate quantiles; any other order
    is range-partitioned. Either way the bucketed rows are checkpointed before
    they are counted, so counts and numbering see the same buckets.
    """
    lead = order_by[0]
    nb = max(1, buckets or _shuffle_partitions(df))
    if isinstance(df.schema[lead].dataType, NumericType):
        # The keys are read several times (boundaries, counts, numbering): write
        # them once. Buckets then follow from fixed cut points.
        df = materialize(df)
        with_bucket = _quantile_buckets(df, lead, nb)
        if with_bucket is None:
            return df.withColumn(name, F.lit(None).cast("long"))
    else:
        # Range boundaries are sampled, so the bucket of a row is fixed by
        # writing the bucketed rows before anything counts them.
        order = [F.col(c).asc_nulls_first() for c in order_by]
        with_bucket = materialize(df.repartitionByRange(nb, *order)
                                  .withColumn("_bucket", F.spark_partition_id().cast("long")))
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_count"))
    # At most ``nb`` rows: the running sum over them is tiny, and the table is
    # broadcast with a size bound known before the job runs.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_count").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    local = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return (with_bucket.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.row_number().over(local) + F.col("_offset")).cast("long"))
            .drop("_bucket", "_offset"))


def _quantile_buckets(df: DataFrame, lead: str, nb: int) -> DataFrame | None:
    """Range buckets of a numeric column cut at its approximate quantiles; None if empty.

    Boundaries only affect balance: offsets come from exact counts, so the
    numbering is exact whatever the boundaries.
    """
    probs = [i / nb for i in range(1, nb)]
    cuts = df.approxQuantile(lead, probs, 0.001) if probs else []
    if not cuts and df.limit(1).count() == 0:
        return None
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    if len(splits) < 3:
        return df.withColumn("_bucket", F.lit(0).cast("long"))
    bucketizer = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket_d",
                            handleInvalid="keep")
    # NULL sorts first, so it joins the first bucket.
    order_value = F.coalesce(F.col(lead).cast("double"), F.lit(float("-inf")))
    return bucketizer.transform(df.withColumn("_order", order_value)) \
        .withColumn("_bucket", F.col("_bucket_d").cast("long")).drop("_order", "_bucket_d")


def build_dim_brand(clean: DataFrame, brand: str = "brand", order_by: str = "line_no",
                    key: str = "brand_id") -> DataFrame:
    """Each distinct brand text with a dense key in order of its first row."""
    firsts = distinct_keys(clean, [brand], order_by)
    return assign_surrogate_key(firsts, key, ["_first", brand]).select(brand, key)


def build_dimension(clean: DataFrame, keys: Sequence[str], name: str,
                    parent: DataFrame | None = None, parent_on: Sequence[str] = (),
                    order_by: str = "line_no") -> DataFrame:
    """Distinct ``keys`` in first-seen order with key ``name``; an inner join to
    ``parent`` on ``parent_on`` (NULL matching NULL) adds the parent's key first."""
    firsts = distinct_keys(clean, keys, order_by)
    if parent is not None:
        cond = None
        for c in parent_on:
            eq = firsts[c].eqNullSafe(parent[c])
            cond = eq if cond is None else cond & eq
        parent_cols = [c for c in parent.columns if c not in parent_on]
        firsts = firsts.join(parent, cond, "inner").select(*[firsts[c] for c in firsts.columns],
                                                           *[parent[c] for c in parent_cols])
    keyed = assign_surrogate_key(firsts, name, ["_first", *keys])
    return keyed.drop("_first")


def build_dim_model(clean: DataFrame, dim_brand: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Each distinct (model, brand) with its brand key and a dense first-seen model key."""
    dim = build_dimension(clean, ["model", "brand"], "model_id", dim_brand, ["brand"], order_by)
    return dim.select("model", "brand", "brand_id", "model_id")


def null_safe_condition(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Equality of the columns ``on``, with NULL equal to NULL."""
    cond = None
    for c in on:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def build_fact(clean: DataFrame, dim: DataFrame, on: Sequence[str] = ("model", "brand"),
               key: str = "model_id", measures: Sequence[str] = ()) -> DataFrame:
    """Left join to fetch the dimension key, then project to the key and measures.

    With the full key every row finds exactly one key. Joining on ``model``
    alone repeats a row once per brand that shares its model name.
    """
    right = dim.select(*on, key)
    joined = clean.join(right, null_safe_condition(clean, right, on), "left")
    return joined.select(right[key].alias(key), *[clean[m] for m in measures])


def denormalize(fact: DataFrame, dim_model: DataFrame, dim_brand: DataFrame,
                columns: Sequence[str] = ("model_id", "model", "brand", "top_speed_kmh",
                                          "battery_capacity_kWh", "range_km",
                                          "cargo_volume_l", "towing_capacity_kg")) -> DataFrame:
    """Fact joined to the model then the brand dimension (inner joins)."""
    joined = fact.join(dim_model.drop("brand"), "model_id").join(dim_brand, "brand_id")
    return joined.select(*columns)
