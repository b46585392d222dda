"""Trading activity jobs over the stored trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portfolake.jobs.common import stored_tables
from portfolake.plans import activity


def daily_instrument_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per instrument and trading day: trades, customers, bought and sold quantity, turnover."""
    return activity.daily_instrument_volume(stored_tables(spark, source_dir).trades)


def daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trading day: customers who traded, trades and turnover."""
    return activity.daily_active_customers(stored_tables(spark, source_dir).trades)


def monthly_customer_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover per customer and month of 2020, one column per month, and the total."""
    return activity.monthly_customer_turnover(stored_tables(spark, source_dir).trades)


def top_instruments_by_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten instruments with the highest turnover in every month."""
    return activity.top_instruments_by_turnover(stored_tables(spark, source_dir).trades)


def trade_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades and turnover by UTC hour of day and instrument type."""
    s = stored_tables(spark, source_dir)
    return activity.trade_hour_profile(s.trades, s.instruments)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first trade, counted in each month they trade."""
    return activity.customer_cohorts(stored_tables(spark, source_dir).trades)
