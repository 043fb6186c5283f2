"""Writers of the jobs: Parquet tables, single-file reports and the JSON
validation report.

Tables are written by all tasks in parallel. Reports are bounded (ten rows, or
one row per quality rule), so they are written through one task and the part
file is renamed to the report's name with Hadoop's FileSystem, which works on
any cluster file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specmart import fs
from specmart.functions.text import csv_field, decimal_text


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  dynamic_partitions: bool = False) -> str:
    """Replace the table at ``path``. With ``dynamic_partitions`` only the
    partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def write_single_text_file(lines: DataFrame, order: Sequence[Column | str], path: str) -> str:
    """Write a bounded DataFrame of one string column as one text file at ``path``.

    The lines are written in ``order`` through one task into a fresh staging
    folder next to the target, and the single part file is then moved to
    ``path``, replacing an earlier file of that name.
    """
    spark = lines.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    single = lines.coalesce(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single.select(lines.columns[0]).write.mode("overwrite").text(staging)
    parts = [e.path for e in fs.list_entries(spark, staging)
             if not e.is_dir and e.name.startswith("part-")]
    if parts:
        fs.replace_file(spark, parts[0], path)
    fs.delete_own(spark, staging)
    return path


def csv_report_lines(df: DataFrame, columns: Sequence[str], decimals: dict[str, int] | None = None,
                     rank_col: str = "rank_no") -> DataFrame:
    """Lines of a CSV report: the header as line 1, then row ``rank`` as line ``rank + 1``.

    A text field is quoted only when it holds a comma, quote or line break;
    doubles in ``decimals`` are printed as plain decimals; NaN is empty.
    """
    decimals = decimals or {}
    fields = []
    for c in columns:
        value = decimal_text(F.col(c), decimals[c]) if c in decimals else F.col(c)
        fields.append(csv_field(value))
    spark = df.sparkSession
    header = spark.createDataFrame([(1, ",".join(columns))], "line_no int, line string")
    body = df.select((F.col(rank_col) + 1).cast("int").alias("line_no"),
                     F.concat_ws(",", *fields).alias("line"))
    return header.unionByName(body)


def write_text_files(lines: DataFrame, key: str, order: str, paths: dict[str, str]) -> dict[str, str]:
    """Write bounded text lines as one file per ``key`` value, in one Spark job.

    ``lines`` holds ``key``, ``order`` and one ``line`` column. Each file is written
    by one task, some hundred files by each, into a fresh staging folder, partitioned
    by ``key``; each part file is then moved to ``paths[value]``, replacing an earlier file.
    """
    spark = lines.sparkSession
    first = next(iter(paths.values()))
    staging = f"{first.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex[:12]}"
    lines = lines.select(key, order, "line")
    dealt = lines.repartition(-(-len(paths) // 100), key) if len(paths) > 100 else lines.coalesce(1)
    dealt.sortWithinPartitions(key, order).select(key, "line").write.mode("overwrite").partitionBy(key).text(staging)

    def place(value: str) -> None:
        folder = f"{staging}/{key}={value}"
        parts = [e.path for e in fs.list_entries(spark, folder)
                 if not e.is_dir and e.name.startswith("part-")] if fs.exists(spark, folder) else []
        if parts:
            fs.replace_file(spark, parts[0], paths[value])

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(place, paths))
    fs.delete_own(spark, staging)
    return paths


def write_csv_report(lines: DataFrame, path: str) -> str:
    """Save report lines (``line_no``, ``line``) as one CSV file at ``path``."""
    return write_single_text_file(lines.select("line", "line_no"), ["line_no"], path)


def write_json_report(doc: DataFrame, path: str) -> str:
    """Save a one-row DataFrame as one JSON document at ``path``."""
    as_text = doc.select(F.to_json(F.struct(*doc.columns)).alias("value"))
    return write_single_text_file(as_text, [], path)


def land_raw(datasets: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each raw dataset as ``<folder>/raw_<stem>.parquet``, values unchanged.

    One distributed write per dataset, each replacing its earlier copy. Returns
    stem -> path.
    """
    paths = {}
    for stem, df in datasets.items():
        paths[stem] = write_parquet(df, f"{folder.rstrip('/')}/raw_{stem}.parquet")
    return paths


def place_table(spark: SparkSession, source: str, target: str, schema: StructType) -> str | None:
    """Move a staged table to ``target``, replacing an earlier one; returns the error, if any.

    Without a staged table, ``target`` becomes an empty table.
    """
    try:
        if not fs.exists(spark, source):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(target)
        elif fs.exists(spark, target):
            # A rerun replaces the earlier dataset through Spark's overwrite.
            spark.read.schema(schema).parquet(source).write.mode("overwrite").parquet(target)
        else:
            fs.rename(spark, source, target)
    except Exception as err:  # the other tables are still placed
        return str(err)
    return None


def place_tables(spark: SparkSession, moves: Iterator[tuple[str, str, str, StructType]]) -> dict[str, str]:
    """Place many tables, given as (name, source, target, schema); returns the errors by name."""
    errors: dict[str, str] = {}
    # Renames are metadata calls (a copy on object stores): issue them in parallel, some at a time.
    with ThreadPoolExecutor(max_workers=16) as pool:
        while some := list(islice(moves, 1000)):
            found = pool.map(lambda move: place_table(spark, *move[1:]), some)
            errors |= {name: err for (name, *_), err in zip(some, found) if err}
    return errors
