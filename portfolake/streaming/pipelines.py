"""Structured Streaming versions of the loads and of the running aggregates.

Ingest streams read landed files as they arrive and, per micro-batch, apply
the batch load rules: validate, write rejects, keep the first row per key in
arrival order, skip keys already stored (the stored table is the key memory,
so a re-send weeks later is still skipped) and publish the batch into the
``TableStore`` under a label derived from the micro-batch id.  A replayed
micro-batch after a restart finds its label already published and writes
nothing, so the store is exactly-once together with the stream checkpoint.
The label also holds the stream's own id, which its checkpoint keeps, so
several streams can fill one store.

Downstream streams read the stored table itself as a file stream (each
published batch folder is new input), so they see exactly the stored rows:
skipped repeats and rejects never reach them.  What they keep current, such as
positions or sessions, is described in ``streaming.running``; alerts go through
the file sink, whose log makes the output exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portfolake.functions.columns import notional
from portfolake.operators.keys import first_per_key, skip_stored
from portfolake.plans import fx, loads
from portfolake.schemas import ARRIVAL_ORDER, DEFAULT_FX_RANGE
from portfolake.sources.store import BATCH_COLUMN, TableStore
from portfolake.streaming.running import RunningResult, add_rows

LARGE_NOTIONAL = 100_000


def epoch_label(epoch_id: int) -> str:
    return f"E{epoch_id:012d}"


def batch_label(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    """Names a micro-batch of the stream that owns ``checkpoint``; only a replay gets the same name."""
    stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
    return f"{stream_id}-{epoch_label(epoch_id)}"


def _run(writer, checkpoint: str):
    """Runs a stream over everything available now and waits for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _landed_stream(spark: SparkSession, landed: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of one feed, in arrival order; ``landed`` is a folder of files or one file."""
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams take folders and patterns only; this pattern matches just the file itself.
    single = f"{landed[:-1]}[{landed[-1]}]"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landed)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return reader.parquet(single if fs.getFileStatus(path).isFile() else landed)


def stored_stream(store: TableStore, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The stored table as a stream of its published batches."""
    spec = store.specs[table]
    schema = T.StructType([*spec.schema.fields, T.StructField(BATCH_COLUMN, T.StringType())])
    path = store.table_path(table)
    reader = store.spark.readStream.schema(schema).option("basePath", path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path}/{BATCH_COLUMN}=*").select(*spec.columns)


# -- ingest ------------------------------------------------------------------------


def _keyed_ingest(store: TableStore, table: str, checkpoint: str, validate: Callable[[DataFrame], DataFrame]):
    spec = store.specs[table]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        label = batch_label(store.spark, checkpoint, epoch_id)
        if label in store.committed_batches(table):
            return
        validated = validate(batch)
        store.write_rejects(table, loads.rejects(validated, table), label)
        valid = loads.text_as_empty(validated.filter(loads.is_valid()), spec)
        first = first_per_key(valid, spec.key, ARRIVAL_ORDER[table])
        new = skip_stored(first, store.read_near(table, batch), spec.key)
        if table == "trades":
            new = new.persist()
            store.commit("trade_landings", new, label)
        store.commit(table, new.select(*spec.columns), label)
        if table == "trades":
            new.unpersist()

    return handle


def ingest_trades(
    spark: SparkSession,
    landed: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
):
    """Streams landed trade files into the stored trades table."""
    store.create_missing()
    handle = _keyed_ingest(store, "trades", checkpoint, lambda b: loads.validate_trades(b, store.read("instruments")))
    return _run(_landed_stream(spark, landed, files_per_batch).writeStream.foreachBatch(handle), checkpoint)


def ingest_prices(
    spark: SparkSession,
    landed: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
):
    """Streams landed price files into the stored prices table."""
    store.create_missing()
    handle = _keyed_ingest(store, "prices", checkpoint, lambda b: loads.validate_prices(b, store.read("instruments")))
    return _run(_landed_stream(spark, landed, files_per_batch).writeStream.foreachBatch(handle), checkpoint)


def ingest_fx(
    spark: SparkSession,
    landed: str,
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
    date_range: tuple[str, str] = DEFAULT_FX_RANGE,
):
    """Streams exchange-rate payloads into the stored currencies table."""
    store.create_missing()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        label = batch_label(store.spark, checkpoint, epoch_id)
        if label in store.committed_batches("currencies"):
            return
        store.write_rejects("currencies", fx.fx_rejects(batch, date_range), label)
        new = fx.stored_rates(fx.rate_candidates(batch, date_range), store.read("currencies"))
        store.commit("currencies", new, label)

    return _run(_landed_stream(spark, landed, files_per_batch).writeStream.foreachBatch(handle), checkpoint)


# -- running results ---------------------------------------------------------------


def keep_current(
    result: RunningResult, store: TableStore, results: TableStore, checkpoint: str, files_per_batch: int | None = None
):
    """Adds everything newly stored in the result's table to the result."""
    results.create_missing([result.parts.name])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        add_rows(result, results, batch, batch_label(store.spark, checkpoint, epoch_id))

    return _run(stored_stream(store, result.source, files_per_batch).writeStream.foreachBatch(handle), checkpoint)


def large_trade_alerts_stream(store: TableStore, checkpoint: str, sink: str, threshold: int = LARGE_NOTIONAL):
    """One alert per stored trade whose notional reaches ``threshold`` (file sink, exactly once)."""
    alerts = (
        stored_stream(store, "trades")
        .withColumn("notional", notional().cast("decimal(38,12)"))
        .filter(F.col("notional") >= threshold)
        .select("customer_id", "execution_time", "instrument_id", "direction", "notional")
    )
    return _run(alerts.writeStream.format("parquet").option("path", sink), checkpoint)
