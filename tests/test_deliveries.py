"""Jobs that follow the deliveries do only what a delivery changed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import rows_of, same_rows
from specmart.plans.deliveries import running_reports, sync_partitions, update_summaries
from specmart.plans.snapshots import all_clean
from specmart.sources.tables import spec_rows


def files_of(folder: str) -> dict[str, set[str]]:
    return {name: set(os.listdir(f"{folder}/{name}")) for name in os.listdir(folder) if "=" in name}


def test_only_changed_snapshots_are_summarised_again(spark, small_tables, scratch):
    rows = spec_rows(spark, small_tables)
    late = (F.col("source_file") == "ev_specs_v3.parquet") & (F.col("line_no") % 2 == 0)
    update_summaries(rows.where((F.col("source_file") != "ev_specs_v7.parquet") & ~late), f"{scratch}/steps")
    before = files_of(f"{scratch}/steps/summaries")
    steps = running_reports(*update_summaries(rows, f"{scratch}/steps"))
    after = files_of(f"{scratch}/steps/summaries")
    changed = {name for name in after if after[name] != before.get(name)}
    assert changed == {"source_file=ev_specs_v3.parquet", "source_file=ev_specs_v7.parquet"}
    whole = running_reports(*update_summaries(rows, f"{scratch}/whole"))
    assert same_rows(rows_of(steps.collect()), rows_of(whole.collect()))


def test_lake_keeps_untouched_files_and_mends_a_stopped_sync(spark, small_tables, scratch):
    cleaned = all_clean(spark, small_tables)
    lake, manifest = f"{scratch}/lake", f"{scratch}/manifest"
    early = cleaned.where("source_file != 'ev_specs_v7.parquet'")
    assert {action for _, action, _ in sync_partitions(early, lake, manifest)} == {"added"}
    before = files_of(lake)
    # A sync that stopped before its manifest was written.
    cleaned.where("source_file = 'ev_specs_v7.parquet'").limit(3).write.mode("append").partitionBy("source_file").parquet(lake)
    actions = {name: action for name, action, _ in sync_partitions(cleaned, lake, manifest)}
    assert actions.pop("ev_specs_v7.parquet") == "added" and set(actions.values()) == {"kept"}
    assert all(files_of(lake)[name] == files for name, files in before.items())
    synced = spark.read.schema(cleaned.schema).parquet(lake).select(*cleaned.columns)
    assert rows_of(synced.collect()) == rows_of(cleaned.collect())
    assert {action for _, action, _ in sync_partitions(cleaned, lake, manifest)} == {"kept"}
