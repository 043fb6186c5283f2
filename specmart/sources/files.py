"""File readers of the jobs: CSV and Parquet tables, the latest snapshot of a
folder, a folder of CSV drops, and SQL views over modelled tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart import fs
from specmart.functions.text import split_csv_line
from specmart.settings import MISSING_VALUE_TOKENS

log = logging.getLogger(__name__)

HIDDEN_PREFIXES = (".", "_")


def read_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """A CSV file or folder with a header; types are inferred unless a schema is given.

    Quotes inside quoted fields are doubled, as spreadsheet tools write them.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or a folder of part files."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """CSV or Parquet chosen by the case-sensitive suffix of the path."""
    name = path.rstrip("/")
    if name.endswith(".csv"):
        return read_csv(spark, path, **csv_options)
    if name.endswith(".parquet"):
        return read_parquet(spark, path)
    raise ValueError(f"{path} cannot be read: its name must end in .csv or .parquet")


def latest_entry_name(names: Iterable[str]) -> str:
    """Greatest visible name in code-point order; modification time plays no part."""
    visible = sorted(n for n in names if not n.startswith(HIDDEN_PREFIXES))
    if not visible:
        raise FileNotFoundError("the folder holds no snapshot")
    return visible[-1]


def read_latest(spark: SparkSession, folder: str, **csv_options) -> tuple[str, DataFrame]:
    """The folder entry whose name sorts last, read with ``read_table``."""
    entries = [e for e in fs.list_entries(spark, folder)
               if not (e.is_dir and not e.name.endswith((".csv", ".parquet")))]
    name = latest_entry_name(e.name for e in entries)
    return name, read_table(spark, f"{folder.rstrip('/')}/{name}", **csv_options)


def normalize_nulls(df: DataFrame, cols: Iterable[str] | None = None,
                    tokens: Iterable[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Turn exact missing-value tokens of string columns into NULL."""
    tokens = list(tokens)
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = [c for c in (cols or df.columns) if c in string_cols]
    if not tokens or not targets:
        return df
    return df.withColumns({
        c: F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c))
        for c in targets
    })


def read_csv_with_fallback(spark: SparkSession, path: str,
                           fallback: str = "ISO-8859-1") -> tuple[DataFrame, str]:
    """Read a CSV as UTF-8 when every line is valid UTF-8, else wholly as ``fallback``.

    Spark substitutes invalid bytes instead of failing, so validity is checked
    first with one distributed aggregate over the lines: read as Latin-1, every
    line maps back to its exact bytes.
    """
    valid = _latin1_lines(spark, path).select(F.is_valid_utf8(F.encode("value", "ISO-8859-1")).alias("ok")) \
        .agg(F.bool_and("ok")).first()[0]
    encoding = "UTF-8" if valid in (True, None) else fallback
    return read_csv(spark, path, encoding=encoding), encoding


def _latin1_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file, each decoded byte for byte as Latin-1."""
    return (spark.read.schema("value string")
            .option("encoding", "ISO-8859-1").option("sep", "\u0001")
            .option("quote", "\u0000").option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def has_extra_fields(spark: SparkSession, path: str) -> bool:
    """Whether a line of the CSV file has more fields than its header.

    Commas and quotes are ASCII bytes in UTF-8 and Latin-1 alike, so fields are
    counted on the Latin-1 reading of each line, in parallel.
    """
    header_count = len(spark.read.option("header", True).option("escape", '"').csv(path).columns)
    line = F.regexp_replace("value", r"\r\z", "")
    return _latin1_lines(spark, path).where(F.size(split_csv_line(line)) > header_count) \
        .limit(1).count() > 0


def isolate_bad_files(spark: SparkSession, paths: Iterable[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read each CSV file on its own; a file that cannot be read is logged and skipped.

    A file fails when a line has more fields than the header (short lines are
    padded) or when reading it raises. Returns the good datasets keyed by stem
    and one status row per file: ``file_name``, ``stem``, ``encoding``,
    ``status``, ``error``.
    """
    datasets, status = {}, []
    for path in paths:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        stem = name[: -len(".csv")] if name.endswith(".csv") else name
        try:
            if has_extra_fields(spark, path):
                raise ValueError("a line has more fields than the header")
            df, encoding = read_csv_with_fallback(spark, path)
            datasets[stem] = normalize_nulls(df)
            status.append((name, stem, encoding, "landed", None))
        except Exception as err:  # a bad file is reported and skipped
            log.error("%s was skipped: %s", path, err)
            status.append((name, stem, None, "failed", str(err)))
    schema = "file_name string, stem string, encoding string, status string, error string"
    return datasets, spark.createDataFrame(status, schema)


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every ``*.csv`` directly in ``folder`` as its own dataset, keyed by stem;
    unreadable files are skipped (see ``isolate_bad_files``)."""
    names = [e.name for e in fs.list_entries(spark, folder)
             if not e.is_dir and e.name.endswith(".csv")]
    if not names:
        raise FileNotFoundError(f"{folder} holds no file whose name ends in .csv")
    datasets, _ = isolate_bad_files(spark, [f"{folder.rstrip('/')}/{n}" for n in sorted(names)])
    return datasets


def profile_datasets(datasets: Mapping[str, DataFrame],
                     encodings: Mapping[str, str] | None = None) -> DataFrame:
    """Row and column counts of each dataset, with the encoding it was read in.

    One counting job per dataset; the result has one row per dataset.
    """
    encodings = encodings or {}
    parts = [df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).cast("long").alias("row_count"),
                    F.lit(len(df.columns)).cast("int").alias("column_count"),
                    F.lit(encodings.get(name)).cast("string").alias("encoding"))
             for name, df in datasets.items()]
    if not parts:
        raise ValueError("no dataset to profile")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """A temporary view per table; ``fact_vehicle_spec`` is also ``fact_vehicle``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        if name == "fact_vehicle_spec":
            df.createOrReplaceTempView("fact_vehicle")
