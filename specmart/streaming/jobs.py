"""Continuous forms of the jobs, as Structured Streaming queries.

Each query reads an input table as a stream of Parquet files, keeps its
progress and aggregation state in a checkpoint, and drains what is available
(``availableNow``), so rerunning it after a stop resumes where it left off.
Aggregates run in update mode and are upserted into a versioned keyed table;
none uses a watermark, because late rows must still count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from specmart import fs
from specmart.functions.numeric import exact_mean
from specmart.operators.cleaning import clean_specs
from specmart.operators.quality import rule_counts, rule_results, spec_rules
from specmart.session import new_run_dir
from specmart.settings import VEHICLE_SPECS
from specmart.sources.raw_drops import file_status, parse_drops
from specmart.sources.tables import SPEC_LINES, SPEC_ROWS, table_path
from specmart.streaming.sinks import BatchLog, KeyedTable
from specmart.plans.raw import StagedDrops, mark_failed

STATUS_SCHEMA = ("file_name string, stem string, encoding string, status string, "
                 "row_count bigint, column_count int")


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``source_dir``.

    A table stored as a folder is streamed from its part files; otherwise files
    named ``<name>*.parquet`` are picked up as they appear. The schema is taken
    from the files already there.
    """
    folder, files = source_dir, f"{name}*.parquet"
    if any(e.is_dir and e.name == f"{name}.parquet" for e in fs.list_entries(spark, source_dir)):
        folder, files = table_path(source_dir, name), "*.parquet"
    schema = spark.read.option("pathGlobFilter", files).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _cleaned_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    return clean_specs(stream_table(spark, source_dir, SPEC_ROWS, max_files), VEHICLE_SPECS)


def clean_landed_rows(spark: SparkSession, source_dir: str, out_dir: str,
                      max_files: int | None = None) -> DataFrame:
    """Append cleaned rows to ``<out_dir>/processed`` as they land; returns the table."""
    cleaned = _cleaned_stream(spark, source_dir, max_files)
    target = f"{out_dir}/processed"
    _drain(cleaned.writeStream.format("parquet").outputMode("append").option("path", target),
           f"{out_dir}/checkpoint")
    return spark.read.schema(cleaned.schema).parquet(target)


def validation_by_file(spark: SparkSession, source_dir: str, out_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Running counts of the row-level rules per snapshot file."""
    cleaned = _cleaned_stream(spark, source_dir, max_files)
    rules = [r for r in spec_rules() if not r.is_type_check]
    counts = rule_counts(cleaned, rules, ["source_file"])
    table = KeyedTable(f"{out_dir}/counts", ["source_file"])
    _drain(counts.writeStream.outputMode("update").foreachBatch(table.foreach_batch()),
           f"{out_dir}/checkpoint")
    current = table.read(spark)
    if current is None:
        current = spark.createDataFrame([], counts.schema)
    return rule_results(current, rules, None, ["source_file"]).select(
        "source_file", "rule_id", "element_count", "missing_count", "unexpected_count", "success")


def brand_running_averages(spark: SparkSession, source_dir: str, out_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Running row count and means per brand over all cleaned rows so far."""
    cleaned = _cleaned_stream(spark, source_dir, max_files)
    agg = cleaned.groupBy("brand").agg(
        F.count(F.lit(1)).alias("row_count"),
        exact_mean("battery_capacity_kWh").alias("avg_battery"),
        exact_mean("top_speed_kmh").alias("avg_top_speed"),
        exact_mean("range_km").alias("avg_range"))
    table = KeyedTable(f"{out_dir}/averages", ["brand"])
    _drain(agg.writeStream.outputMode("update").foreachBatch(table.foreach_batch()),
           f"{out_dir}/checkpoint")
    current = table.read(spark)
    return current if current is not None else spark.createDataFrame([], agg.schema)


def landing_counts_by_day(spark: SparkSession, source_dir: str, out_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Raw rows per UTC landing day and snapshot file, late rows included."""
    rows = stream_table(spark, source_dir, SPEC_ROWS, max_files)
    counts = rows.groupBy(F.window("landed_at", "1 day").alias("_day"), "source_file") \
        .agg(F.count(F.lit(1)).alias("row_count")) \
        .select(utc_day(F.col("_day.start")).alias("landing_day"), "source_file", "row_count")
    table = KeyedTable(f"{out_dir}/daily", ["landing_day", "source_file"])
    _drain(counts.writeStream.outputMode("update").foreachBatch(table.foreach_batch()),
           f"{out_dir}/checkpoint")
    current = table.read(spark)
    return current if current is not None else spark.createDataFrame([], counts.schema)


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


CURRENT_SPEC_FIELDS = ("landed_at", "source_file", "line_no", "top_speed_kmh",
                       "battery_capacity_kWh", "range_km", "cargo_volume_l", "drivetrain")


def current_spec_by_model(spark: SparkSession, source_dir: str, out_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Newest cleaned row per (brand, model): greatest landing time, then snapshot
    name, then line number."""
    cleaned = _cleaned_stream(spark, source_dir, max_files)
    best = cleaned.groupBy("brand", "model").agg(
        F.max(F.struct(*CURRENT_SPEC_FIELDS)).alias("_best"))
    flat = best.select("brand", "model", *[F.col(f"_best.{c}").alias(c) for c in (
        "source_file", "line_no", "landed_at", "top_speed_kmh", "battery_capacity_kWh",
        "range_km", "cargo_volume_l", "drivetrain")])
    table = KeyedTable(f"{out_dir}/current", ["brand", "model"])
    _drain(flat.writeStream.outputMode("update").foreachBatch(table.foreach_batch()),
           f"{out_dir}/checkpoint")
    current = table.read(spark)
    return current if current is not None else spark.createDataFrame([], flat.schema)


#: Parts by which the lines of earlier batches are kept, so that a batch reads few of them.
LINE_BUCKETS = 256


def ingest_raw_drops(spark: SparkSession, source_dir: str, out_dir: str,
                     max_files: int | None = None) -> DataFrame:
    """Land each CSV drop of the raw-line stream and log its status.

    The lines of a drop may arrive in several micro-batches, in any order. They are
    kept, and each batch lands the drops it has lines of anew, with all their lines so
    far; a drop whose header has not arrived waits. So the result does not depend on
    the batches, and a batch that runs twice changes nothing.
    """
    lines = stream_table(spark, source_dir, SPEC_LINES, max_files)
    log = BatchLog(f"{out_dir}/status")
    raw_dir, kept_dir = f"{out_dir}/raw_parquet", f"{out_dir}/lines"

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bucket = F.pmod(F.xxhash64("file_name"), F.lit(LINE_BUCKETS)).cast("int")
        own = f"{kept_dir}/batch={batch_id}"
        batch.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(own)
        touched = session.read.schema(batch.schema).parquet(own).select("file_name").distinct()
        # A batch without rows leaves no folder from which Spark could tell the buckets.
        schema = StructType([*batch.schema.fields, StructField("batch", LongType()), StructField("bucket", IntegerType())])
        seen = session.read.schema(schema).parquet(kept_dir)
        now = seen.where(F.col("batch") <= batch_id).join(
            touched.withColumn("bucket", bucket), ["file_name", "bucket"], "left_semi").select(*batch.columns)
        facts, data = parse_drops(now)
        # One row per drop, kept so that the status and the landing do not read all lines for it again.
        facts = facts.persist(StorageLevel.MEMORY_AND_DISK)
        status = file_status(facts)
        unwritten: list[str] = []
        if status.where(F.col("status") == "landed").count() > 0:
            staged = StagedDrops(session, data, status, facts, raw_dir)
            unwritten = list(staged.land(raw_dir))
            staged.release()
        log.write(mark_failed(status, unwritten), batch_id)
        facts.unpersist()

    _drain(lines.writeStream.foreachBatch(land), f"{out_dir}/checkpoint")
    return log.read(spark, STATUS_SCHEMA, "file_name")


# Entry points over a folder of input tables ---------------------------------
# With the ``out_dir`` of an earlier run, a stream goes on where that one stopped.

def stream_clean_landed_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream-clean the landed rows into a processed table; returns it when drained."""
    return clean_landed_rows(spark, tables_dir, out_dir or new_run_dir(spark, "stream_clean"))


def stream_validation_by_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running rule counts per snapshot file; returns them when drained."""
    return validation_by_file(spark, tables_dir, out_dir or new_run_dir(spark, "stream_validation"))


def stream_brand_running_averages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running brand averages; returns them when drained."""
    return brand_running_averages(spark, tables_dir, out_dir or new_run_dir(spark, "stream_brand_avg"))


def stream_landing_counts_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per landing day and file; returns them when drained."""
    return landing_counts_by_day(spark, tables_dir, out_dir or new_run_dir(spark, "stream_daily"))


def stream_current_spec_by_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upserted newest spec per (brand, model); returns it when drained."""
    return current_spec_by_model(spark, tables_dir, out_dir or new_run_dir(spark, "stream_current"))


def stream_ingest_raw_drops(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw CSV drops as they arrive; returns the status table when drained."""
    return ingest_raw_drops(spark, tables_dir, out_dir or new_run_dir(spark, "stream_ingest"))
