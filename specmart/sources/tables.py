"""Readers of the landed input tables kept as Parquet in one folder.

``spec_rows`` holds every data line of every landed snapshot (``source_file``
names the snapshot), ``spec_lines`` holds raw CSV drops line by line as bytes,
and ``snapshot_listing`` lists the raw snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPEC_ROWS = "spec_rows"
SPEC_LINES = "spec_lines"
SNAPSHOT_LISTING = "snapshot_listing"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def spec_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, SPEC_ROWS)


def spec_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, SPEC_LINES)


def snapshot_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, SNAPSHOT_LISTING)


def latest_source_file(rows: DataFrame, column: str = "source_file") -> str | None:
    """Greatest snapshot name in code-point order, found with one column scan.

    Only this one name reaches the driver; filtering on it as a literal lets
    Parquet skip row groups of other snapshots.
    """
    row = rows.agg(F.max(column).alias("latest")).first()
    return row["latest"] if row else None


def previous_source_files(rows: DataFrame, n: int = 2, column: str = "source_file") -> list[str]:
    """The ``n`` greatest snapshot names, greatest first (a bounded top-n)."""
    names = rows.select(column).where(F.col(column).isNotNull()).distinct() \
        .orderBy(F.col(column).desc()).limit(n).collect()
    return [r[0] for r in names]


def snapshot_rows(rows: DataFrame, name: str | None, column: str = "source_file") -> DataFrame:
    """Rows of one snapshot, all columns unchanged, repeated rows kept."""
    if name is None:
        return rows.limit(0)
    return rows.where(F.col(column) == F.lit(name))
