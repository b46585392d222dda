"""First-write-wins over keys.

``first_per_key`` keeps the earliest row of every key in arrival order.  It is
a ``row_number() == 1`` filter over a window partitioned by the key; Spark
plans that with a ``WindowGroupLimit`` on both sides of the shuffle, so each
map task already reduces every key to one row before anything is exchanged.
A hot key therefore ships at most one row per map task, however many rows it
holds.  ``dropDuplicates`` is not used: it does not promise which row stays.

``insert_if_absent`` is the append rule of a keyed table: the first row per key
of a batch whose key is not stored yet.  The anti join reads only the key
columns of the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_first_rank", F.row_number().over(w)).filter("_first_rank = 1").drop(
        "_first_rank"
    )


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest row of every key in arrival order."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_last_rank", F.row_number().over(w)).filter("_last_rank = 1").drop("_last_rank")


def rank_within_key(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Adds the 1-based arrival rank of every row within its key."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(name, F.row_number().over(w))


def skip_stored(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``stored``."""
    return batch.join(stored.select(*key), on=list(key), how="left_anti")


def insert_if_absent(
    batch: DataFrame, stored: DataFrame | None, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The rows a keyed append would store: first per key, then unseen keys only."""
    first = first_per_key(batch, key, order)
    return first if stored is None else skip_stored(first, stored, key)
