"""Aggregations and ranked reports over cleaned specification rows.

Grouped averages use an exact decimal sum, so reports do not change with the
partitioning; top-k reports use ``orderBy().limit()``, which Spark runs as a
per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.functions.numeric import exact_mean, pearson, round_half_away


def with_rank(top: DataFrame, order: Sequence[Column], name: str = "rank_no") -> DataFrame:
    """Number the rows of an already limited result 1..k in ``order``.

    Only for bounded results (a top-k): the window has no partition key.
    """
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], columns: Sequence[str], k: int = 10,
          rank_col: str | None = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank."""
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top.select(*columns)
    return with_rank(top, order, rank_col).select(rank_col, *columns)


def group_average(df: DataFrame, keys: Sequence[str], col: str, digits: int | None,
                  alias: str) -> DataFrame:
    """Mean of ``col`` per group (NULL ignored), rounded when ``digits`` is given."""
    mean = exact_mean(col)
    value = round_half_away(mean, digits) if digits is not None else mean
    return df.groupBy(*keys).agg(value.alias(alias))


def top_groups_by_average(df: DataFrame, keys: Sequence[str], col: str, digits: int,
                          alias: str, k: int = 10) -> DataFrame:
    """Groups ranked by their rounded mean, highest first (NaN above any number),
    ties broken by the keys ascending; the first ``k`` with their rank."""
    averaged = group_average(df, keys, col, digits, alias)
    order = [F.col(alias).desc_nulls_last(), *[F.col(c).asc() for c in keys]]
    return top_k(averaged, order, [*keys, alias], k)


def correlation(df: DataFrame, x: str, y: str, alias: str = "correlation",
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` over complete pairs (per group)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    aggs = [pearson(x, y).alias(alias)]
    if group_cols:
        aggs = [F.count_if(both).cast("long").alias("pair_count"), *aggs]
    return df.groupBy(*group_cols).agg(*aggs)


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before the
    shuffle, so a hot group ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def measure_summary(df: DataFrame, keys: Sequence[str], means: dict[str, str],
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Row count and unrounded means per group, plus extra aggregates."""
    aggs = [F.count(F.lit(1)).cast("long").alias("row_count")]
    aggs += [exact_mean(src).alias(alias) for alias, src in means.items()]
    return df.groupBy(*keys).agg(*aggs, *extra)
