"""Splitting groups whose members are compared with each other.

A group that is too large for one task is dealt over several parts, and every
pair of parts becomes a block of its own. Any two members still meet in a
block, and no task holds more than two parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_groups(members: DataFrame, key: str, member: str, label: str, weight: str,
                 block_weight: int) -> DataFrame:
    """Members of the groups that hold more than one ``label``, with their blocks.

    Adds ``part``, ``low`` and ``high``. Members of the same part meet in the block
    whose ``low`` and ``high`` are that part, members of two parts in the block of
    these two. ``block_weight`` is about the largest summed ``weight`` of a part.
    """
    mixed = (members.groupBy(key)
             .agg(F.min(label).alias("first"), F.max(label).alias("last"), F.sum(weight).alias("total"))
             .where("first != last")
             .select(key, F.ceil(F.col("total") / block_weight).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(member, F.lit(7)), F.col("parts")).cast("int")
    return (members.join(mixed, key).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("other", "parts"))
