"""Intermediate tables, written as Parquet to the folder that the cluster shares for checkpoints.

They take a fraction of a checkpoint's space, and Spark knows their size, so it
ships a small one to the other side of a join instead of shuffling both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from specmart.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """``df``, written once and read from there."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
