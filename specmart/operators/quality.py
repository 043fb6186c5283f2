"""Data-quality rules evaluated as Spark aggregates.

All rules of a suite are counted in one aggregate over the table (one scan),
then reshaped into one row per rule. Nothing is collected except, for the gate,
the eight result rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from specmart.settings import VEHICLE_SPECS, SpecConfig


class ValidationError(ValueError):
    """The quality suite failed; the batch is rejected as a whole."""


@dataclass(frozen=True)
class Rule:
    """One expectation on one column."""

    rule_id: int
    expectation: str
    column: str
    low: float | None = None
    high: float | None = None
    allowed: tuple[str, ...] = ()
    dtype: DataType | None = None

    @property
    def is_type_check(self) -> bool:
        return self.expectation == "expect_column_values_to_be_of_type"

    def breaks(self) -> Column | None:
        """Row-level condition: this row breaks the rule (NULL never breaks a range
        or set rule). None for a type check, which concerns the column."""
        c = F.col(self.column)
        if self.expectation == "expect_column_values_to_not_be_null":
            return c.isNull()
        if self.expectation == "expect_column_values_to_be_between":
            d = c.cast("double")
            inside = (d >= F.lit(self.low)) & (d <= F.lit(self.high)) & ~F.isnan(d)
            return c.isNotNull() & ~inside
        if self.expectation == "expect_column_distinct_values_to_be_in_set":
            return c.isNotNull() & ~c.isin(list(self.allowed))
        return None


def expect_not_null(rule_id: int, col: str) -> Rule:
    return Rule(rule_id, "expect_column_values_to_not_be_null", col)


def expect_between(rule_id: int, col: str, low: float, high: float) -> Rule:
    return Rule(rule_id, "expect_column_values_to_be_between", col, low=low, high=high)


def expect_distinct_in_set(rule_id: int, col: str, allowed: Iterable[str]) -> Rule:
    return Rule(rule_id, "expect_column_distinct_values_to_be_in_set", col, allowed=tuple(allowed))


def expect_type(rule_id: int, col: str, dtype: DataType) -> Rule:
    return Rule(rule_id, "expect_column_values_to_be_of_type", col, dtype=dtype)


def spec_rules(config: SpecConfig = VEHICLE_SPECS) -> list[Rule]:
    """The eight checks of the transform job."""
    return [
        expect_not_null(1, "brand"),
        expect_not_null(2, "model"),
        expect_between(3, "top_speed_kmh", *config.speed_bounds),
        expect_between(4, "battery_capacity_kWh", *config.battery_bounds),
        expect_between(5, "range_km", *config.range_bounds),
        expect_distinct_in_set(6, "drivetrain", config.drivetrains),
        expect_type(7, "length_m", DoubleType()),
        expect_type(8, "cargo_volume_l", DoubleType()),
    ]


RESULT_COLUMNS = ["rule_id", "expectation", "column_name", "success", "element_count",
                  "missing_count", "unexpected_count", "unexpected_percent"]


def rule_counts(df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts every rule needs, in one aggregate: ``_n`` rows, ``_m<id>`` NULLs and
    ``_u<id>`` rows breaking a row-level rule (per group)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for r in rules:
        present = r.column in df.columns
        c = F.col(r.column) if present else F.lit(None)
        aggs.append(F.count_if(c.isNull()).alias(f"_m{r.rule_id}"))
        cond = r.breaks() if present else None
        if cond is not None:
            aggs.append(F.count_if(cond).alias(f"_u{r.rule_id}"))
    return df.groupBy(*group_cols).agg(*aggs)


def rule_results(counted: DataFrame, rules: Sequence[Rule], schema=None,
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Reshape ``rule_counts`` into one row per rule (per group).

    Type rules compare the Spark type of the column in ``schema``.
    """
    structs = []
    for r in rules:
        n = F.col("_n")
        missing = F.col(f"_m{r.rule_id}")
        if r.is_type_check:
            ok = schema is not None and r.column in schema.names \
                and schema[r.column].dataType == r.dtype
            unexpected = F.lit(None).cast("long")
            success = F.lit(bool(ok))
            percent = F.lit(None).cast("double")
        else:
            has = f"_u{r.rule_id}" in counted.columns
            unexpected = F.col(f"_u{r.rule_id}") if has else n
            success = unexpected == 0
            base = n if r.expectation == "expect_column_values_to_not_be_null" else n - missing
            percent = F.when(base > 0, unexpected * 100.0 / base).otherwise(F.lit(0.0))
        structs.append(F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.expectation).alias("expectation"),
            F.lit(r.column).alias("column_name"),
            success.alias("success"),
            n.cast("long").alias("element_count"),
            missing.cast("long").alias("missing_count"),
            unexpected.cast("long").alias("unexpected_count"),
            percent.alias("unexpected_percent"),
        ))
    return counted.select(*group_cols, F.inline(F.array(*structs)))


def validate(df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per rule (per group when ``group_cols`` are given).

    Counts come from a single aggregate. ``unexpected_percent`` is over all rows
    for not-null rules and over non-NULL rows otherwise. Without rows, row
    rules succeed with zero counts; type rules compare the column's Spark type.
    """
    return rule_results(rule_counts(df, rules, group_cols), rules, df.schema, group_cols)


def suite_summary(results: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Suite verdict from per-rule results: success when every rule succeeds."""
    return results.groupBy(*group_cols).agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).cast("int").alias("evaluated"),
        F.count_if("success").cast("int").alias("successful"),
    ).withColumns({
        "unsuccessful": (F.col("evaluated") - F.col("successful")).cast("int"),
        "success_percent": F.when(F.col("evaluated") > 0,
                                  F.col("successful") * 100.0 / F.col("evaluated")),
    })


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the row-level rules a row breaks, ascending by rule id."""
    flags = [F.when(r.breaks(), F.lit(r.rule_id)) for r in sorted(rules, key=lambda r: r.rule_id)
             if r.breaks() is not None]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Rows breaking at least one row-level rule, with the rules they break."""
    return df.select(*keep, failed_rules(rules).alias("failed_rules")) \
        .where(F.size("failed_rules") > 0)


def report_document(results: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The suite outcome and every rule result as one nested row (per group), for a JSON report.

    The input holds one row per rule, so the nested list is bounded by the size
    of the suite.
    """
    return results.groupBy(*group_cols).agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).cast("int").alias("evaluated"),
        F.count_if("success").cast("int").alias("successful"),
        F.array_sort(F.collect_list(F.struct(*RESULT_COLUMNS))).alias("results"),
    ).select(
        *group_cols, "success", "evaluated", "successful",
        (F.col("evaluated") - F.col("successful")).cast("int").alias("unsuccessful"),
        F.when(F.col("evaluated") > 0, F.col("successful") * 100.0 / F.col("evaluated"))
        .alias("success_percent"),
        "results",
    )
