"""Streaming jobs: run each stream over everything landed, then return its result.

Each job uses a fresh store and fresh checkpoints below the session's
checkpoint folder; rerunning a stream with the same checkpoint continues
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.jobs.loads import _store_with_instruments, new_store
from portfolake.sources.landed import landed_path
from portfolake.sources.store import TableStore
from portfolake.streaming import pipelines as sp
from portfolake.streaming import running


def _ingested_trades(spark: SparkSession, source_dir: str, label: str):
    store = _store_with_instruments(spark, source_dir, label)
    sp.ingest_trades(spark, landed_path(source_dir, "trades"), store, f"{store.root}/_checkpoints/ingest")
    return store


def _kept_current(store: TableStore, result: running.RunningResult) -> DataFrame:
    results = running.result_store(store.spark, f"{store.root}/_results")
    sp.keep_current(result, store, results, f"{store.root}/_checkpoints/{result.parts.name}")
    return running.current(result, results)


def stream_trade_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored trades after streaming ingest of the landed trade files."""
    return _ingested_trades(spark, source_dir, "stream-trades").read("trades")


def stream_net_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-pair bought, sold and net quantities maintained from the stored trade stream."""
    return _kept_current(_ingested_trades(spark, source_dir, "stream-positions"), running.NET_POSITIONS)


def stream_large_trade_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per stored trade with a notional of at least 100,000."""
    store = _ingested_trades(spark, source_dir, "stream-alerts")
    sink = f"{store.root}/_results/alerts"
    sp.large_trade_alerts_stream(store, f"{store.root}/_checkpoints/alerts", sink)
    return spark.read.parquet(sink)


def stream_instrument_volume_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly volume per instrument from the stored trade stream, late landings dropped."""
    volume = _kept_current(_ingested_trades(spark, source_dir, "stream-windows"), running.VOLUME_WINDOWS)
    return volume.filter(F.col("n_trades") > 0).select(
        "instrument_id",
        F.col("window_start").cast("timestamp").alias("window_start"),
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp").alias("window_end"),
        "n_trades",
        "buy_qty",
        "sell_qty",
        "turnover",
    )


def stream_customer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer activity sessions kept current from the stored trade stream."""
    return _kept_current(_ingested_trades(spark, source_dir, "stream-sessions"), running.CUSTOMER_SESSIONS)


def stream_latest_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest stored price per instrument, maintained as price files are ingested."""
    store = _store_with_instruments(spark, source_dir, "stream-prices")
    sp.ingest_prices(spark, landed_path(source_dir, "prices"), store, f"{store.root}/_checkpoints/ingest")
    return _kept_current(store, running.LATEST_PRICES).select("instrument_id", "date", F.col("price").alias("latest_price"))


def stream_fx_rate_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rates after streaming ingest of the rate payloads."""
    store = new_store(spark, "stream-fx")
    sp.ingest_fx(spark, landed_path(source_dir, "fx_payloads"), store, f"{store.root}/_checkpoints/ingest")
    return store.read("currencies")

