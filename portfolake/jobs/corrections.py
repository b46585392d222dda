"""Jobs around what arrives late or wrong: replayed rejects and restated positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.jobs.common import computed_once, landed, new_store, stored_instruments
from portfolake.plans import ingest, loads, quarantine
from portfolake.plans import portfolio as pf
from portfolake.plans.restatements import changed_rows, corrected_tables, restatements
from portfolake.sources.store import TableStore


def replay_rejected_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all trades knowing only the first instrument delivery, then the others, and replays the rejected trades.

    Returns the trades that the replay recovered.
    """
    store = new_store(spark, "replay-trades")
    store.create_missing()
    instruments = landed(spark, source_dir, "instruments")
    first = instruments.select(F.min("source_file")).scalar()
    ingest.load_instruments(store, instruments.filter(F.col("source_file") == first))
    quarantine.load_trades(store, landed(spark, source_dir, "trades"))
    ingest.load_instruments(store, instruments.filter(F.col("source_file") > first))
    return quarantine.replay(store)


def statement_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end positions of 2020 that were reported wrongly because trades landed late."""
    instruments = stored_instruments(spark, source_dir)
    trades = loads.stored_trades(landed(spark, source_dir, "trades"), instruments, keep_provenance=True)
    trades = computed_once(trades.drop("source_file", "line_no"), "landed-trades")
    return restatements(trades, loads.stored_prices(landed(spark, source_dir, "prices"), instruments))


def _performance(store: TableStore, label: str) -> DataFrame:
    tables = (store.read(t) for t in ("trades", "prices", "instruments"))
    return computed_once(pf.portfolio_performance(*tables, ordered=False), label)


def rebuild_with_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the market tables, replaces them by tables in which later corrections and all different trades count,
    and returns the rows of the performance report that change."""
    store = new_store(spark, "rebuild")
    delivered = {t: landed(spark, source_dir, t) for t in ("instruments", "prices", "trades")}
    ingest.load_market(store, *delivered.values())
    stored = _performance(store, "stored-report")
    for table, rows in corrected_tables(delivered, store.read("instruments")).items():
        store.replace(table, rows, ingest.run_label())
    return changed_rows(stored, _performance(store, "corrected-report"))


def withdraw_trade_file(spark: SparkSession, source_dir: str, source_file: str | None = None) -> DataFrame:
    """Loads all trades and takes one file back, by default the largest; returns what that removes and stores."""
    store = new_store(spark, "withdraw-file")
    store.create_missing()
    ingest.load_instruments(store, landed(spark, source_dir, "instruments"))
    trades = landed(spark, source_dir, "trades")
    quarantine.load_trades(store, trades)
    if source_file is None:
        sizes = trades.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "source_file")
        source_file = sizes.first()["source_file"]
    return quarantine.withdraw_file(store, source_file, trades)
