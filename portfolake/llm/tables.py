"""Reading the text tables and keeping intermediate results.

``kept`` writes a result to the folder that ``spark.checkpoint.dir`` names and
reads it back.  Work that is needed more than once is then done once, later
stages see the same rows however often a lost executor makes Spark repeat a
task, and the lineage is cut by files that every executor can reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.session import new_run_folder


#: Characters of text that a task holds as words at a time, about.
CHARACTERS_AT_ONCE = 8_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, label: str, **options: str) -> DataFrame:
    """The rows of ``df``, computed once and read from the shared folder from then on."""
    path = new_run_folder(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, columns: Sequence[str], *more: str) -> str:
    """A schema string: ``columns`` with the types that they have in ``df``, then ``more``."""
    return ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns), *more])


def row_key() -> Column:
    """Tells documents apart where doc_id alone may not: rows agree if both doc_id and text do.

    Ordered by doc_id, null last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_id"))


def in_parts(batches: Iterator[pa.RecordBatch], characters: int = CHARACTERS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cuts batches into parts of about so many ``characters`` in their ``text``; a longer text is a part of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // characters, prepend=0))
        bounds = [0, *cuts[cuts > 0].tolist(), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
