"""Load jobs: landed feeds into a fresh table store, and their audits.

Jobs that store data create a new store below the session's checkpoint
folder (``spark.checkpoint.dir``) and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.jobs.common import landed, new_store, stored_instruments
from portfolake.operators.keys import first_per_key, insert_if_absent
from portfolake.plans import fx, ingest, loads
from portfolake.schemas import ARRIVAL_ORDER, TRADES
from portfolake.sources.store import TableStore

FIRST_HALF_END = "2020-07-01 00:00:00"
FIRST_HALF_LAST_LANDING = "2020-06-30 23:59:59"


def _counts_df(spark: SparkSession, counts: list[ingest.LoadCounts]) -> DataFrame:
    return spark.createDataFrame(
        [(c.table_name, c.rows_read, c.rows_rejected, c.rows_skipped, c.rows_stored) for c in counts],
        "table_name string, rows_read bigint, rows_rejected bigint, rows_skipped bigint, rows_stored bigint",
    )


# -- loads into a store ----------------------------------------------------------


def load_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates the instrument master, keeps the first row per id, appends."""
    store = new_store(spark, "load-instruments")
    store.create_missing()
    ingest.load_instruments(store, landed(spark, source_dir, "instruments"))
    return store.read("instruments")


def _store_with_instruments(spark: SparkSession, source_dir: str, label: str) -> TableStore:
    store = new_store(spark, label)
    store.create_missing()
    ingest.load_instruments(store, landed(spark, source_dir, "instruments"))
    return store


def load_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates prices against stored instruments, keeps the first per date and instrument."""
    store = _store_with_instruments(spark, source_dir, "load-prices")
    ingest.load_prices(store, landed(spark, source_dir, "prices"))
    return store.read("prices")


def load_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validates trades, keeps the first per customer and execution time, appends."""
    store = _store_with_instruments(spark, source_dir, "load-trades")
    ingest.load_trades(store, landed(spark, source_dir, "trades"))
    return store.read("trades")


def load_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses rate payloads, keeps 2020 rates, validates, keeps first per date and currency."""
    store = new_store(spark, "load-fx")
    store.create_missing()
    ingest.load_fx_rates(store, landed(spark, source_dir, "fx_payloads"))
    return store.read("currencies")


def load_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the last-digit lookup as given, minus rows with missing or over-long values."""
    store = new_store(spark, "load-prefixes")
    store.create_missing()
    ingest.load_prefixes(store, landed(spark, source_dir, "prefixes"))
    return store.read("prefixes")


def _market_inputs(spark, source_dir):
    return (
        landed(spark, source_dir, "instruments"),
        landed(spark, source_dir, "prices"),
        landed(spark, source_dir, "trades"),
    )


def load_market_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates missing tables, loads instruments, prices, trades; counts per table."""
    store = new_store(spark, "load-market")
    return _counts_df(spark, ingest.load_market(store, *_market_inputs(spark, source_dir)))


def rerun_market_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the market load twice on one store; the second run must store nothing."""
    store = new_store(spark, "rerun-market")
    inputs = _market_inputs(spark, source_dir)
    first = ingest.load_market(store, *inputs)
    after_first = {t: store.read(t).count() for t in ("instruments", "prices", "trades")}
    second = ingest.load_market(store, *inputs)
    after_second = {t: store.read(t).count() for t in ("instruments", "prices", "trades")}
    rows = [
        (c1.table_name, after_first[c1.table_name], after_second[c1.table_name], c2.rows_stored)
        for c1, c2 in zip(first, second)
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, stored_by_second bigint"
    )


def incremental_trade_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads trades one landing at a time, each landing its own published batch."""
    store = _store_with_instruments(spark, source_dir, "incremental-trades")
    ingest.load_trades_incremental(store, landed(spark, source_dir, "trades"))
    return store.read("trades")


def restart_trade_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops the landing-by-landing load after June, leaves the next batch staged but
    unpublished (as a crash during its write would), restarts, and returns the table."""
    store = _store_with_instruments(spark, source_dir, "restart-trades")
    trades = landed(spark, source_dir, "trades")
    ingest.load_trades_incremental(store, trades, stop_after=FIRST_HALF_LAST_LANDING)
    done = store.committed_batches("trades")
    pending = [t for t in ingest.landings(trades) if t not in done]
    if pending:
        ingest.stage_landings(store, trades, pending[:1])
    ingest.load_trades_incremental(store, trades)
    return store.read("trades")


# -- rejects and audits ------------------------------------------------------------


def _written_rejects(spark: SparkSession, table: str, rejects: DataFrame) -> DataFrame:
    """Writes the rejects table of a new store and returns what it holds."""
    store = new_store(spark, f"quarantine-{table}")
    store.write_rejects(table, rejects, "quarantine")
    return store.read_rejects(table).select(*rejects.columns)


def quarantine_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades failing validation, as delivered, with every failing check."""
    validated = loads.validate_trades(landed(spark, source_dir, "trades"), stored_instruments(spark, source_dir))
    return _written_rejects(spark, "trades", loads.rejects(validated, "trades"))


def quarantine_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price rows failing validation, as delivered, with every failing check."""
    validated = loads.validate_prices(landed(spark, source_dir, "prices"), stored_instruments(spark, source_dir))
    return _written_rejects(spark, "prices", loads.rejects(validated, "prices"))


def quarantine_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instrument master rows without an instrument id."""
    validated = loads.validate_instruments(landed(spark, source_dir, "instruments"))
    return _written_rejects(spark, "instruments", loads.rejects(validated, "instruments"))


def quarantine_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable payloads and rejected in-range rate entries, one reason each."""
    return _written_rejects(spark, "currencies", fx.fx_rejects(landed(spark, source_dir, "fx_payloads")))


def flatten_fx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every entry of every readable payload with the rate parsed and the base stamped."""
    return fx.flatten(landed(spark, source_dir, "fx_payloads"))


def insert_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a batch of trades landed from July on appends to the store of earlier landings."""
    valid = loads.valid_trades(landed(spark, source_dir, "trades"), stored_instruments(spark, source_dir))
    cut = F.to_timestamp(F.lit(FIRST_HALF_END))
    existing = first_per_key(valid.filter(F.col("landed_at") < cut), TRADES.key, ARRIVAL_ORDER["trades"])
    batch = valid.filter(F.col("landed_at") >= cut)
    return insert_if_absent(batch, existing, TRADES.key, ARRIVAL_ORDER["trades"]).select(*TRADES.columns)


def insert_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends the new rates of payloads requested from July on to the stored ones, and returns what was appended."""
    store = new_store(spark, "insert-currencies")
    store.create_missing(["currencies"])
    candidates = fx.rate_candidates(landed(spark, source_dir, "fx_payloads"))
    cut = F.to_timestamp(F.lit(FIRST_HALF_END))
    store.commit("currencies", fx.stored_rates(candidates.filter(F.col("requested_at") < cut)), "first-half")
    later = candidates.filter(F.col("requested_at") >= cut)
    store.commit("currencies", fx.stored_rates(later, store.read("currencies")), "top-up")
    return store.read("currencies", "top-up")


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed trade file: rows read, rejected, skipped as repeated keys, stored."""
    trades = landed(spark, source_dir, "trades")
    validated = loads.validate_trades(trades, stored_instruments(spark, source_dir))
    valid = loads.text_as_empty(validated.filter(loads.is_valid()), TRADES)
    stored = first_per_key(valid, TRADES.key, ARRIVAL_ORDER["trades"])
    per_file = validated.groupBy("source_file").agg(
        F.min("landed_at").cast("timestamp").alias("landed_at"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~loads.is_valid(), 1)).alias("rows_rejected"),
    )
    stored_per_file = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_stored"))
    return (
        per_file.join(stored_per_file, "source_file", "left")
        .withColumn("rows_stored", F.coalesce(F.col("rows_stored"), F.lit(0)).cast("bigint"))
        .withColumn(
            "rows_skipped", F.col("rows_read") - F.col("rows_rejected") - F.col("rows_stored")
        )
        .select("source_file", "landed_at", "rows_read", "rows_rejected", "rows_skipped", "rows_stored")
    )
