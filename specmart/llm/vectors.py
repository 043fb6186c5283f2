"""Usable vectors of an embedding column."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def stack(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares cannot overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
