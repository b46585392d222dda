"""Parquet table store with batch commits.

Every stored table is a folder; every append is one batch sub-folder
``batch=<label>``.  A batch is first written by Spark to a hidden staging
folder (names starting with ``_`` are ignored by Spark's file listing) and
then published with a single directory rename, so readers see a batch
either whole or not at all.  A batch whose folder already exists is not
written again, which makes a re-run after a crash resume where it stopped.

A batch can also replace earlier ones of its table: it carries a list of their
labels, so that one rename both shows it and hides them.  Their files stay.

The rename is atomic on HDFS and local/POSIX file systems.  On object stores
without atomic rename, use a transactional table format instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portfolake.schemas import STORED_TABLES, TableSpec

BATCH_COLUMN = "batch"
#: Stored rows are written once and read often, so small files are worth a little more time.
COMPRESSION = "zstd"
#: Ends the label of a batch that replaces others, whose labels are in this file of its folder.
REPLACING, REPLACED = "+replacing", "_replaced"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = dict(specs or STORED_TABLES)

    # -- paths -----------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_path(self, name: str, label: str) -> str:
        return f"{self.table_path(name)}/{BATCH_COLUMN}={label}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(hconf), jpath

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    # -- tables ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._exists(self.table_path(name))

    def create_missing(self, names: list[str] | None = None) -> list[str]:
        """Creates the tables that do not exist yet, leaving existing ones alone.

        A table is its folder; with no batch published it reads as empty.
        """
        created = []
        for name in names or list(self.specs):
            if not self.exists(name):
                fs, p = self._fs(self.table_path(name))
                fs.mkdirs(p)
                created.append(name)
        return created

    def read(self, name: str, *labels: str) -> DataFrame:
        """The stored rows of a table, or those of some batches."""
        return self._with_batch(name, *labels).select(*self.specs[name].columns)

    def batches_with(self, name: str, condition: Column) -> list[str]:
        """Labels of the table's batches that hold a row for which ``condition`` is true."""
        found = self._with_batch(name).filter(condition).select(BATCH_COLUMN).distinct()
        return sorted(r[0] for r in found.collect())

    def _with_batch(self, name: str, *labels: str) -> DataFrame:
        spec = self.specs[name]
        path = self.table_path(name)
        if not self.committed_batches(name):
            return self.spark.createDataFrame([], spec.schema).withColumn(BATCH_COLUMN, F.lit(""))
        schema = T.StructType([*spec.schema.fields, T.StructField(BATCH_COLUMN, T.StringType())])
        paths = [f"{path}/{BATCH_COLUMN}={x}" for x in labels or self._current_batches(name)]
        return self.spark.read.schema(schema).option("basePath", path).parquet(*paths)

    def read_near(self, name: str, batch: DataFrame) -> DataFrame:
        """The stored rows whose keys ``batch`` may hold.

        A delivery covers a short time, give or take late rows.  Reading only
        keys from that time lets Parquet skip the files of all others, so adding
        to a long history costs no more than adding to a short one.
        """
        column, stored = self.specs[name].rises_with_time, self.read(name)
        if column is None or not self.committed_batches(name):
            return stored
        known = F.col(column) != ""
        low, high = batch.filter(known).agg(F.min(column), F.max(column)).first()
        return stored.filter(F.col(column).between(F.lit(low), F.lit(high)) | ~known)

    def _current_batches(self, name: str) -> list[str]:
        """The batches that make up the table: ``*`` for all, unless some were replaced."""
        labels = self.committed_batches(name)
        replacing = [x for x in labels if x.endswith(REPLACING)]
        if not replacing:
            return ["*"]
        replaced = set()
        for label in replacing:
            fs, path = self._fs(f"{self.batch_path(name, label)}/{REPLACED}")
            listed = fs.open(path)
            replaced |= set(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(listed, "UTF-8").split("\n"))
            listed.close()
        return sorted(labels - replaced)

    def committed_batches(self, name: str) -> set[str]:
        """Labels of the batches published so far (a folder listing, no data read)."""
        path = self.table_path(name)
        if not self._exists(path):
            return set()
        fs, p = self._fs(path)
        out = set()
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith(BATCH_COLUMN + "="):
                out.add(n.split("=", 1)[1])
        return out

    # -- writing ---------------------------------------------------------
    def stage(self, name: str, df: DataFrame, label: str) -> str:
        """Writes ``df`` to a fresh hidden staging folder and returns its path."""
        staging = f"{self.table_path(name)}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        spec = self.specs[name]
        df.select(*spec.columns).write.mode("errorifexists").parquet(staging, compression=COMPRESSION)
        return staging

    def publish(self, name: str, staging: str, label: str) -> bool:
        """Renames a staged batch into place; False if the batch was already published."""
        target = self.batch_path(name, label)
        if self._exists(target):
            return False
        fs, src = self._fs(staging)
        _, dst = self._fs(target)
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish {staging} as {target}")
        return True

    def commit(self, name: str, df: DataFrame, label: str) -> bool:
        """Stages and publishes one batch; a batch already published is left as it is."""
        if self._exists(self.batch_path(name, label)):
            return False
        return self.publish(name, self.stage(name, df, label), label)

    def replace(self, name: str, df: DataFrame, label: str, batches: list[str] | None = None) -> bool:
        """Puts ``df`` in the place of some ``batches``, or of the whole table; it may be read from them."""
        label += REPLACING
        if self._exists(self.batch_path(name, label)):
            return False
        before = sorted(self.committed_batches(name)) if batches is None else batches
        staging = self.stage(name, df, label)
        fs, path = self._fs(f"{staging}/{REPLACED}")
        out = fs.create(path)
        out.write(bytearray("\n".join(before).encode()))
        out.close()
        return self.publish(name, staging, label)

    def stage_many(self, name: str, df: DataFrame, label_col: str) -> str:
        """Writes several batches in one job, one staged sub-folder per label."""
        staging = f"{self.table_path(name)}/_staging/multi-{uuid.uuid4().hex[:12]}"
        spec = self.specs[name]
        (
            df.select(*spec.columns, F.col(label_col).alias(BATCH_COLUMN))
            .write.mode("errorifexists")
            .partitionBy(BATCH_COLUMN)
            .parquet(staging, compression=COMPRESSION)
        )
        return staging

    def publish_from_many(self, name: str, staging: str, label: str) -> bool:
        """Publishes one label of a ``stage_many`` write; an empty label gets an empty batch."""
        part = f"{staging}/{BATCH_COLUMN}={label}"
        if self._exists(part):
            return self.publish(name, part, label)
        return self.commit(name, self.spark.createDataFrame([], self.specs[name].schema), label)

    def write_rejects(self, name: str, df: DataFrame, label: str) -> str:
        """Writes the rejects of one load run, staged and published like a batch."""
        path = f"{self.root}/_rejects/{name}/{BATCH_COLUMN}={label}"
        if not self._exists(path):
            staging = f"{self.root}/_rejects/{name}/_staging/{label}-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").parquet(staging)
            fs, src = self._fs(staging)
            _, dst = self._fs(path)
            if not fs.rename(src, dst):
                raise RuntimeError(f"could not publish {staging} as {path}")
        return path

    def read_rejects(self, name: str) -> DataFrame | None:
        path = f"{self.root}/_rejects/{name}"
        if not self._exists(path):
            return None
        return self.spark.read.option("basePath", path).parquet(f"{path}/{BATCH_COLUMN}=*")
