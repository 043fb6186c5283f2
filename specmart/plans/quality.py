"""The transform job's quality suite, its report and the gate on the processed write.

The gate decides before anything is overwritten: the suite's eight counts come
from one column-pruned aggregate over the cleaned rows, the JSON report is
written on success and failure alike, and only a passing batch replaces the
processed table. The rows written are the rows checked, because both come from
the same deterministic plan over immutable input.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from specmart.operators.quality import (
    Rule,
    ValidationError,
    failed_rules,
    quarantine,
    report_document,
    spec_rules,
    suite_summary,
    validate,
)
from specmart.plans.snapshots import all_clean, latest_clean, stem
from specmart.session import new_run_dir
from specmart.settings import VEHICLE_SPECS, SpecConfig
from specmart.sinks.files import write_json_report, write_parquet
from specmart.sources.tables import latest_source_file, spec_rows

log = logging.getLogger(__name__)

SUITE_COLUMNS = ["rule_id", "column_name", "success", "element_count", "missing_count",
                 "unexpected_count"]
QUARANTINE_KEEP = ["source_file", "line_no", "brand", "model"]


def run_suite(clean: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One result row per rule over the cleaned rows."""
    return validate(clean, rules or spec_rules())


def write_if_valid(clean: DataFrame, path: str, report_path: str,
                   rules: Sequence[Rule] | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Validate, write the report, then overwrite ``path`` only if every rule passes.

    Raises ValidationError on failure and leaves ``path`` untouched. Returns the
    per-rule results. The batch passes or fails whole; with ``quarantine_path``
    the rows breaking a rule are written beside the report.
    """
    rules = list(rules or spec_rules())
    results = run_suite(clean, rules).cache()
    try:
        write_json_report(report_document(results), report_path)
        if quarantine_path:
            write_parquet(quarantine(clean, rules, QUARANTINE_KEEP), quarantine_path)
        passed = [r["success"] for r in results.select("success").collect()]
    finally:
        results.unpersist()
    if not all(passed):
        broken = passed.count(False)
        raise ValidationError(f"{broken} of {len(passed)} checks failed, so {path} was not written; see {report_path}")
    write_parquet(clean, path)
    log.info("%s replaced after %d passing checks", path, len(passed))
    return results


def write_valid_rows(clean: DataFrame, path: str, report_path: str, quarantine_path: str,
                     rules: Sequence[Rule] | None = None) -> DataFrame:
    """Write the rows that break no rule to ``path`` and the others to ``quarantine_path``.

    The report covers all rows. Both tables come from one staged copy of the rows,
    and neither is touched unless the staged rows add up to the input. Returns the
    valid rows as written.
    """
    spark, rules = clean.sparkSession, list(rules or spec_rules())
    staging = new_run_dir(spark, "split")
    read = Observation()
    (clean.observe(read, F.count(F.lit(1)).alias("rows"))
     .withColumn("failed_rules", failed_rules(rules)).write.parquet(staging))
    staged = spark.read.parquet(staging)
    is_valid = F.size("failed_rules") == 0
    valid, failing = staged.where(is_valid).drop("failed_rules"), staged.where(~is_valid)
    counts = staged.agg(F.count_if(is_valid), F.count_if(~is_valid)).first()
    if sum(counts) != read.get["rows"]:
        raise ValidationError(f"{sum(counts)} of {read.get['rows']} rows were staged, so {path} was not written")
    write_json_report(report_document(run_suite(staged.drop("failed_rules"), rules)), report_path)
    write_parquet(failing, quarantine_path)
    write_parquet(valid, path)
    log.info("%s replaced with %d valid rows; %d are in %s", path, *counts, quarantine_path)
    return spark.read.parquet(path)


def transform_and_validate(spark: SparkSession, tables_dir: str, processed_dir: str,
                           report_path: str, config: SpecConfig = VEHICLE_SPECS,
                           name: str | None = None) -> DataFrame:
    """The transform job: clean the snapshot ``name`` (default: the latest), gate, write ``processed_<stem>``.

    Returns the cleaned rows that were checked (and written when the suite passes).
    Raises ValidationError when a check fails.
    """
    name = name or latest_source_file(spec_rows(spark, tables_dir))
    if name is None:
        raise FileNotFoundError("no landed snapshot")
    clean = latest_clean(spark, tables_dir, config, name)
    target = f"{processed_dir.rstrip('/')}/processed_{stem(name)}"
    write_if_valid(clean, target, report_path, spec_rules(config),
                   quarantine_path=quarantine_beside(report_path))
    return clean


def quarantine_beside(report_path: str) -> str:
    """The quarantine table's folder, next to the validation report."""
    return report_path.rsplit("/", 1)[0] + "/quarantine"


# Entry points over a folder of input tables ---------------------------------

def validate_spec_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eight checks on the latest cleaned snapshot, one row per check; the JSON
    report is saved too."""
    results = run_suite(latest_clean(spark, tables_dir))
    results = spark.createDataFrame(results.collect(), results.schema)  # one row per check
    write_json_report(report_document(results), f"{out_dir or new_run_dir(spark, 'validation')}/validation_report.json")
    return results.select(*SUITE_COLUMNS)


def validation_report_summary(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Suite verdict and counts of passing checks; the JSON report is saved too."""
    results = run_suite(latest_clean(spark, tables_dir))
    out = out_dir or new_run_dir(spark, "validation")
    write_json_report(report_document(results), f"{out}/validation_report.json")
    return suite_summary(results)


def transform_validate_latest(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Run the transform job and return the rows it checked.

    A failing suite is the job's expected answer on dirty data: it is logged,
    nothing is written, and the checked rows are still returned.
    """
    out = out_dir or new_run_dir(spark, "transform")
    try:
        return transform_and_validate(spark, tables_dir, f"{out}/processed",
                                      f"{out}/expectations/validation_report.json")
    except ValidationError as err:
        log.warning("transform gate rejected the batch: %s", err)
        return latest_clean(spark, tables_dir)


def validate_each_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suite per snapshot in one grouped aggregate, with each snapshot's verdict."""
    results = validate(all_clean(spark, tables_dir), spec_rules(), ["source_file"])
    # Eight result rows per snapshot: a window over them is metadata-sized.
    verdict = F.bool_and("success").over(Window.partitionBy("source_file"))
    return results.select("source_file", *SUITE_COLUMNS, verdict.alias("suite_success"))


def quarantine_failed_rows(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Latest cleaned rows breaking a check, with the checks broken; also written
    as a table beside the validation report."""
    clean = latest_clean(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "quarantine")
    report = f"{out}/expectations/validation_report.json"
    write_json_report(report_document(run_suite(clean)), report)
    path = quarantine_beside(report)
    write_parquet(quarantine(clean, spec_rules(), QUARANTINE_KEEP), path)
    return spark.read.parquet(path)
