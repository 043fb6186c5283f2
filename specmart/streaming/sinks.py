"""A keyed table that streaming aggregates upsert into, one version per micro-batch.

Without a table format that supports MERGE, an upsert is written as a new
Parquet version: the previous version minus the batch's keys, plus the batch's
rows. A version is committed when its ``_SUCCESS`` marker exists. Replaying a
micro-batch after a failure rewrites the same version from the same previous
version, so the sink is idempotent and a restart never loses or doubles a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart import fs

_VERSION_PREFIX = "version="


class KeyedTable:
    """Versioned Parquet table keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _versions(self, spark: SparkSession) -> list[int]:
        if not fs.exists(spark, self.path):
            return []
        out = []
        for e in fs.list_entries(spark, self.path):
            if e.is_dir and e.name.startswith(_VERSION_PREFIX) \
                    and fs.exists(spark, f"{e.path}/_SUCCESS"):
                out.append(int(e.name[len(_VERSION_PREFIX):]))
        return sorted(out)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:020d}"

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest committed version (below ``before`` when given), or None."""
        versions = [v for v in self._versions(spark) if before is None or v < before]
        if not versions:
            return None
        return spark.read.parquet(self._version_path(versions[-1]))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch holding at most one row per key."""
        spark = batch.sparkSession
        previous = self.read(spark, before=batch_id)
        merged = batch
        if previous is not None:
            cond = None
            for k in self.keys:
                eq = previous[k].eqNullSafe(batch[k])
                cond = eq if cond is None else cond & eq
            kept = previous.join(batch.select(*self.keys), cond, "left_anti")
            merged = kept.unionByName(batch.select(*previous.columns))
        merged.write.mode("overwrite").parquet(self._version_path(batch_id))

    def foreach_batch(self):
        """A ``foreachBatch`` function that merges each micro-batch."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch, batch_id)
        return write


class BatchLog:
    """Rows appended per micro-batch; a replayed batch overwrites its own part."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:020d}")

    def read(self, spark: SparkSession, schema: str, key: str) -> DataFrame:
        """Logged rows; a ``key`` logged by several batches keeps its latest row."""
        empty = spark.createDataFrame([], schema)
        if not fs.exists(spark, self.path):
            return empty
        rows = spark.read.parquet(self.path)
        latest = rows.groupBy(key).agg(F.max_by(F.struct(*empty.columns), "batch").alias("_row"))
        return latest.select("_row.*")
