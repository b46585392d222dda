"""Audits of what the first-write-wins loads ignored, and of late or stale data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portfolake.jobs.common import landed, stored_instruments, stored_tables
from portfolake.plans import audits, fx, loads
from portfolake.schemas import INSTRUMENTS


def price_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price corrections that arrived after the stored price and were ignored."""
    validated = loads.validate_prices(landed(spark, source_dir, "prices"), stored_instruments(spark, source_dir))
    valid = loads.text_as_empty(validated.filter(loads.is_valid()), loads.PRICES)
    return audits.price_corrections(valid)


def instrument_master_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-delivered instrument rows whose attributes differ from the stored row."""
    validated = loads.validate_instruments(landed(spark, source_dir, "instruments"))
    valid = loads.text_as_empty(validated.filter(loads.is_valid()), INSTRUMENTS)
    return audits.instrument_master_conflicts(valid)


def fx_rate_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revised rates from later payloads that differ from the stored rate."""
    return audits.fx_rate_revisions(fx.rate_candidates(landed(spark, source_dir, "fx_payloads")))


def trade_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade keys carried by different trades, of which the load keeps only the first."""
    valid = loads.valid_trades(landed(spark, source_dir, "trades"), stored_instruments(spark, source_dir))
    return audits.trade_key_collisions(valid)


def late_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade lines that landed more than a day after execution."""
    return audits.late_trades(landed(spark, source_dir, "trades"))


def stale_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instruments whose newest price is more than ten days old, or missing."""
    s = stored_tables(spark, source_dir)
    return audits.stale_prices(s.prices, s.instruments)
