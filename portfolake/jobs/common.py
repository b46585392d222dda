"""Inputs shared by the jobs.

``stored_tables`` derives, lazily, what first-write-wins loads of the landed
feeds onto an empty store hold.  Reports built on it read the landed tables
directly; in a deployment that keeps the stored tables, pass
``TableStore.read(...)`` frames to the ``plans`` functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portfolake.plans import fx, loads
from portfolake.plans.loads import StoredTables
from portfolake.session import computed_once, new_run_folder
from portfolake.sources.landed import read_landed
from portfolake.sources.store import TableStore


def landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_landed(spark, source_dir, name)


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, label))


def stored_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.stored_instruments(landed(spark, source_dir, "instruments"))


def stored_tables(spark: SparkSession, source_dir: str, used_often: tuple[str, ...] = ()) -> StoredTables:
    """What the loads store; tables named in ``used_often`` are derived once, for jobs that read them repeatedly."""
    instruments = stored_instruments(spark, source_dir)
    prices = loads.stored_prices(landed(spark, source_dir, "prices"), instruments)
    trades = loads.stored_trades(landed(spark, source_dir, "trades"), instruments)
    return StoredTables(
        instruments=instruments,
        prices=computed_once(prices, "prices") if "prices" in used_often else prices,
        trades=computed_once(trades, "trades") if "trades" in used_often else trades,
        currencies=fx.stored_rates(fx.rate_candidates(landed(spark, source_dir, "fx_payloads"))),
        prefixes=loads.stored_prefixes(landed(spark, source_dir, "prefixes")),
    )
