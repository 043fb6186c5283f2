"""Session helpers: where jobs keep checkpoints and their own output.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``. A session without one gets a fresh
local folder only when Spark runs in local mode; on a cluster a machine-local
folder would be invisible to executors, so the helpers refuse instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "specmart.output.root"
LAKE_ROOT_CONF = "specmart.lake.root"


def build_session(app_name: str = "specmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up for local runs if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="specmart-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it read from there.

    The rows are kept (spilling to disk if needed) while the checkpoint is
    written, so the input is computed once rather than once for the action and
    again for the checkpoint file.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def output_root(spark: SparkSession) -> str:
    """Folder under which the table-folder entry points write their outputs."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/specmart-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lake_root(spark: SparkSession) -> str | None:
    """The configured lake URI, or None when no lake is configured."""
    value = spark.conf.get(LAKE_ROOT_CONF, None)
    return value.rstrip("/") if value else None
