"""Near-duplicate vectors by p-stable hashing with exact cosine checks.

Normalised vectors are projected on random normal directions; the quantised
projections of one table make a bucket. Vectors sharing a bucket in any table
are compared exactly, block by block, and a pair counts only in the first table
that joins it. The number of projections grows with the number of vectors, so that a
vector meets at most ``UNRELATED`` others by chance, however many there are; the number of
tables follows, so that two vectors at cosine 0.93 miss each other in all of them with
a probability of about 1 in 10,000, and far less when they are nearer.

Vectors only meet when their labels are equal and not null and their lengths
agree. Vectors that are null, zero or hold null or non-finite numbers link with
nothing. Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.llm.blocks import split_groups
from specmart.llm.components import connected_components
from specmart.llm.vectors import stack, unit, usable
from specmart.session import materialize

WIDTH = 2.5
#: Chances that two vectors share a cell of one projection, at cosine 0.93 and at a right angle.
NEAR_SHARE, FAR_SHARE = 0.88, 0.566
#: Vectors that share a bucket with another one by chance, in all tables.
UNRELATED = 2000
#: Vectors of one part of a bucket; a task compares two parts.
BLOCK_VECTORS = 10_000
ROWS_AT_ONCE = 512


def choose_tables(vectors: int) -> tuple[int, int]:
    """Numbers of tables and of projections in each for a number of vectors."""
    projections = 8
    while True:
        tables = ceil(9 / NEAR_SHARE**projections)  # a miss in all tables has a chance of exp(-9)
        if vectors * tables * FAR_SHARE**projections <= UNRELATED:
            return tables, projections
        projections += 1


def bucket_keys(vectors: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """One 32-bit bucket number per vector (row) and table (column)."""
    rng = np.random.default_rng(vectors.shape[1])
    directions = rng.normal(size=(vectors.shape[1], tables * projections))
    shifts, factors = rng.uniform(size=tables * projections), rng.integers(1, 2**62, size=projections) | 1
    keys = np.empty((len(vectors), tables), np.int32)
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        some = slice(start, start + ROWS_AT_ONCE)
        cells = np.floor(unit(vectors[some]) @ directions / WIDTH + shifts).astype(np.int64)
        keys[some] = (cells.reshape(-1, tables, projections) @ factors) >> 32
    return keys


def compare_block(units: np.ndarray, keys: np.ndarray, copies: np.ndarray, part: np.ndarray,
                  table: int, across: bool, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of each vector first met in this block, and the first vector of its component."""
    links, label = np.zeros(len(units), np.int64), np.arange(len(units))
    linked, counted = True, False
    while linked:
        linked = False
        for start in range(0, len(units), ROWS_AT_ONCE):
            at = np.arange(start, min(start + ROWS_AT_ONCE, len(units)))
            near = units[at] @ units.T >= least_cosine
            near[at - start, at] = False
            if not near.any():
                continue
            own = at[near.any(axis=1)]
            near = near[own - start]
            least = np.minimum(label[own], np.where(near, label, len(units)).min(axis=1))
            linked |= bool((least < label[own]).any())
            label[own] = least
            if not counted:
                others = np.flatnonzero(near.any(axis=0))
                new = near[:, others]
                if across:
                    new &= part[own][:, None] != part[others]
                for earlier in range(table):
                    new &= keys[own, earlier][:, None] != keys[others, earlier]
                links[own] = new @ copies[others]
        counted = True
    return links, label


def compare_blocks(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links counted in each block of ``rows``, with the first vector of the block's component."""
    rows = rows.sort_values(["key", "low", "high", "head"], ignore_index=True)
    units, keys = unit(stack(rows["embedding"])), np.stack(rows["buckets"].to_list())
    heads, copies, part, band = (rows[c].to_numpy() for c in ("head", "copies", "part", "band"))
    blocks = rows[["key", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], (blocks[1:] != blocks[:-1]).any(axis=1), [True])))
    found = []
    for start, end in zip(starts[:-1], starts[1:]):
        block = slice(start, end)
        links, label = compare_block(units[block], keys[block], copies[block], part[block], int(band[start]),
                                     blocks[start, 1] != blocks[start, 2], least_cosine)
        at = np.flatnonzero((links > 0) | (label != np.arange(len(label))))
        found.append((heads[start + at], links[at], heads[start + label[at]]))
    return pd.DataFrame(dict(zip(("head", "links", "other"), map(np.concatenate, zip(*found)))))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least_cosine: float = 0.93) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every vector."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("embedding"))
    classes = materialize(
        rows.where(F.col("label").isNotNull() & usable(F.col("embedding"))).groupBy("label", "embedding")
        .agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies")))

    tables, projections = choose_tables(classes.count())

    @F.pandas_udf("array<int>")
    def buckets(batch: pd.Series) -> pd.Series:
        found = pd.Series(index=batch.index, dtype=object)
        for _, same in batch.groupby(batch.map(len)):
            for at, keys in zip(same.index, bucket_keys(stack(same), tables, projections)):
                found[at] = keys
        return found

    hashed = materialize(classes.withColumn("buckets", buckets("embedding")))
    members = (hashed.select("head", "label", F.size("embedding").alias("length"),
                             F.posexplode("buckets").alias("band", "bucket"))
               .select("head", "band", F.lit(1).alias("weight"),
                       F.xxhash64("label", "length", "band", "bucket").alias("key")))
    blocks = split_groups(members, "key", "head", "head", "weight", BLOCK_VECTORS)
    # Most buckets are small, so a task takes many of them at once.
    tasks = 1 + hashed.count() * tables // (2 * BLOCK_VECTORS)
    found = materialize(
        blocks.join(hashed.select("head", "copies", "embedding", "buckets"), "head")
        .groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)).alias("task"))
        .applyInPandas(lambda rows: compare_blocks(rows, least_cosine), "head long, links long, other long"))
    counts = found.groupBy("head").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("head").alias("a"), F.col("other").alias("b")))
    per_class = (classes.join(counts, "head", "left")
                 .join(reached.withColumnRenamed("id", "head"), "head", "left")
                 .select("label", "embedding",
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                         F.coalesce("component", "head").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.join(per_class, ["label", "embedding"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
