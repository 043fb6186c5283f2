"""Nearest neighbours by cross-polytope hashing with exact reranking.

Fast Hadamard pseudo-rotations turn each vector; its bucket is the signed axis it
is nearest to. A query looks into the buckets of its ``PROBES`` nearest axes in
every table, and the exact inner products of the original vectors decide. On
random 64-dimensional vectors, the hardest case, a query meets about 39 % of the
vectors and finds 95 % of its true 20 nearest; more tables or probes find more.

Buckets tell directions only, and a long vector can have a large inner product at a
wide angle. So vectors that are more than ``LONG`` times as long as half of all are
compared with every query. A query for which hashing finds fewer than ``k``
neighbours is compared with all vectors.

Vectors that are null, zero or hold null or non-finite numbers take no part, and
only vectors of equal length are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.llm.vectors import stack, usable
from specmart.session import materialize

TABLES, PROBES = 10, 7
#: Length of the vectors that hashing does not find, by the median length.
LONG = 1.2
#: Largest numbers of vectors and of queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 40_000, 20_000
#: Bucket of the vectors that every query is compared with.
ALL = -1


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation: three times random signs and a Hadamard transform."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    turned = np.zeros((len(rows), size))
    turned[:, :rows.shape[1]] = rows
    rng = np.random.default_rng([table, size])
    for _ in range(3):
        turned *= rng.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = turned.reshape(len(rows), -1, 2, step)
            turned = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]),
                              axis=2).reshape(len(rows), size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def nearest_axes(rows: np.ndarray, probes: int, tables: int) -> np.ndarray:
    """The ``probes`` nearest signed axes in every table, as bucket numbers."""
    found = []
    for table in range(tables):
        turned = rotate(rows, table)
        axes = np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")[:, :probes]
        found.append(axes + table * 2 * turned.shape[1])
    return np.concatenate(found, axis=1)


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of a block for each of its queries; ties to the smaller id."""
    found: list[pd.DataFrame] = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id", ignore_index=True)
        ids, vectors = rows["id"].to_numpy(), stack(rows["vector"])
        for start in range(0, len(queries), 256):
            asked = queries.iloc[start:start + 256]
            wanted = stack(asked["wanted"])
            for query, vector, near in zip(asked["query"], wanted, wanted @ vectors.T):
                near[ids == query] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                slack = 1e-9 * (1 + abs(least)) if np.isfinite(least) else 0
                at = np.flatnonzero((near >= least - slack) & (near > -np.inf))
                # Summed alike for every pair, so that equal vectors score equally.
                exact = (vectors[at] * vector).sum(axis=1)
                best = np.argsort(-exact, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def compare(asked: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest stored vectors of each query in every block of their common buckets."""
    parts = (stored.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("row_parts"))
             .join(asked.groupBy("bucket").agg(
                 F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_parts")), "bucket"))

    def dealt(side: DataFrame, member: str, own: str, other: str) -> DataFrame:
        return (side.join(F.broadcast(parts), "bucket")  # one row per bucket
                .withColumn(own, F.pmod(F.xxhash64(member), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .groupBy("bucket", "row_parts", "query_parts"))

    return dealt(asked, "query", "query_parts", "row_parts").cogroup(
        dealt(stored, "id", "row_parts", "query_parts")).applyInPandas(
            lambda queries, others: best_in_block(queries, others, k),
            "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest of each query row."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = materialize(vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
        .withColumn("norm", norm))
    medians = rows.groupBy(F.size("vector").alias("length")).agg(F.percentile_approx("norm", 0.5).alias("norm")).collect()

    def buckets(count: int) -> Column:
        @F.pandas_udf("array<int>")
        def hashed(batch: pd.Series) -> pd.Series:
            return pd.Series(list(nearest_axes(stack(batch), count, tables).astype(np.int32)), index=batch.index)
        return hashed("vector")

    found, to_all = None, F.lit(ALL).alias("bucket")
    for median in sorted(medians):
        same = rows.where(F.size("vector") == median["length"])
        is_long = F.col("norm") > LONG * median["norm"]
        queries = same.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("wanted"), "vector")
        stored = same.where(~is_long).select("id", "vector", F.explode(buckets(1)).alias("bucket")).unionByName(
            same.where(is_long).select("id", "vector", to_all))
        asked = queries.select("query", "wanted", F.explode(
            F.concat(buckets(probes), F.array(F.lit(ALL)))).alias("bucket"))
        best = materialize(compare(asked, stored, k).distinct())
        found = best if found is None else found.unionByName(best)
        enough = best.groupBy("query_id").count().where(F.col("count") >= k)
        missed = materialize(queries.join(enough, F.col("query") == F.col("query_id"), "left_anti"))
        if not missed.isEmpty():
            found = found.unionByName(compare(missed.select("query", "wanted", to_all), same.select("id", "vector", to_all), k))
    if found is None:
        found = rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
