"""The load job: publish the latest processed table to the lake's processed zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specmart import fs
from specmart.plans.snapshots import latest_clean, stem
from specmart.session import lake_root, new_run_dir
from specmart.settings import DATASET
from specmart.sinks.files import write_parquet
from specmart.sinks.lake import lake_path, publish_table
from specmart.sources.files import latest_entry_name
from specmart.sources.tables import latest_source_file, spec_rows


def publish_latest_processed(spark: SparkSession, processed_dir: str, lake: str,
                             dataset: str = DATASET, name: str | None = None) -> DataFrame:
    """Copy the processed table ``name``, or else the one whose name sorts last, to
    ``<lake>/processed/<dataset>/<name>``, replacing the previous copy."""
    name = name or latest_entry_name([e.name for e in fs.list_entries(spark, processed_dir)])
    source = f"{processed_dir.rstrip('/')}/{name}"
    return publish_table(spark, source, lake_path(lake, "processed", dataset, name))


# Entry points over a folder of input tables ---------------------------------

def publish_processed_to_lake(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the processed table of the latest snapshot, publish it, and return
    the published copy as read back from the lake.

    The lake is ``specmart.lake.root`` when configured, else a folder of this run.
    """
    out = out_dir or new_run_dir(spark, "load")
    name = latest_source_file(spec_rows(spark, tables_dir))
    processed = f"{out}/processed"
    write_parquet(latest_clean(spark, tables_dir), f"{processed}/processed_{stem(name)}")
    lake = lake_root(spark) or f"{out}/lake"
    return publish_latest_processed(spark, processed, lake, name=f"processed_{stem(name)}")
