"""Row-local cleaning of specification rows.

Each step is a narrow projection or filter, so the whole recipe compiles into
one whole-stage-codegen span with the filter pushed into the Parquet scan; no
step shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from specmart.functions.text import (
    contains_pattern,
    extract_number,
    fill_blank_value,
    is_blank,
)
from specmart.settings import VEHICLE_SPECS, SpecConfig


def fill_blank(df: DataFrame, cols: Iterable[str], value: str = "Unknown") -> DataFrame:
    """Replace NULL, empty and spaces-only text by ``value``; other text is kept as is."""
    return df.withColumns({c: fill_blank_value(F.col(c), value) for c in cols})


def positive_condition(cols: Iterable[str]):
    """True when every column is > 0. NULL fails; NaN counts as above any number."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


def filter_positive(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose columns are all > 0."""
    # Plain comparisons, which reach the Parquet scan.
    for c in cols:
        df = df.where(F.col(c) > 0)
    return df


def convert_units(df: DataFrame, renames: Iterable[tuple[str, str]] | Mapping[str, str],
                  divisor: float = 1000.0) -> DataFrame:
    """Append ``new = old / divisor`` (true division) and drop the old columns."""
    pairs = list(renames.items()) if isinstance(renames, Mapping) else list(renames)
    out = df.withColumns({new: F.col(old) / F.lit(divisor) for old, new in pairs})
    return out.drop(*[old for old, _ in pairs])


def normalize_quantity(df: DataFrame, col: str, pattern: str = "banana", factor: float = 20.0,
                       ignore_case: bool = False) -> DataFrame:
    """Parse free text into a double: the number in it, times ``factor`` when the
    text contains ``pattern`` (case-sensitive unless ``ignore_case``).

    A column that is already numeric is not sent through the text rule: its
    absolute value is kept, matching the sign loss of the text rule.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, NumericType):
        return df.withColumn(col, F.abs(F.col(col).cast("double")))
    c = F.col(col) if isinstance(dtype, StringType) else F.col(col).cast("string")
    n = extract_number(c)
    return df.withColumn(col, F.when(contains_pattern(c, pattern, ignore_case), n * F.lit(factor))
                         .otherwise(n))


def fill_missing(df: DataFrame, defaults: Mapping[str, object] | Iterable[tuple[str, object]]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by a default per column."""
    values = dict(defaults)
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the named columns; absent names are ignored."""
    return df.drop(*cols)


def clean_specs(df: DataFrame, config: SpecConfig = VEHICLE_SPECS) -> DataFrame:
    """The cleaning recipe of the transform job, in order: blank names, positive
    measures, metres, cargo litres, default towing, dropped columns. Rows are
    never deduplicated."""
    out = fill_blank(df, config.name_columns, config.blank_value)
    out = filter_positive(out, config.positive_columns)
    out = convert_units(out, config.unit_columns, config.unit_divisor)
    out = normalize_quantity(out, config.quantity_column, config.quantity_pattern,
                             config.quantity_factor, config.quantity_ignore_case)
    out = fill_missing(out, config.fill_defaults)
    return drop_columns(out, config.dropped_columns)


def cleaning_outcome_columns(config: SpecConfig = VEHICLE_SPECS) -> dict:
    """Per-row flags that explain what cleaning does to a raw row."""
    kept = positive_condition(config.positive_columns)
    brand, model = config.name_columns[1], config.name_columns[0]
    cargo = extract_number(F.col(config.quantity_column).cast("string"))
    towing = config.fill_defaults[0][0]
    return {
        "kept": kept,
        "unknown_brand": is_blank(F.col(brand)),
        "unknown_model": is_blank(F.col(model)),
        "null_cargo": cargo.isNull(),
        "filled_towing": F.col(towing).isNull(),
    }
