"""Portfolio reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.jobs.common import computed_once, new_store, stored_tables
from portfolake.plans import ingest, rollups
from portfolake.plans import portfolio as pf
from portfolake.sources.store import TableStore


def portfolio_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and instrument type: bought and sold quantities and amounts,
    current value at the newest prices, return and ROI, ordered by customer."""
    s = stored_tables(spark, source_dir)
    return pf.portfolio_performance(s.trades, s.prices, s.instruments)


def portfolio_in_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The performance report plus the preferred currency of each customer (by the
    last digit of its id), that currency's newest rate and the converted value."""
    s = stored_tables(spark, source_dir)
    perf = pf.portfolio_performance(s.trades, s.prices, s.instruments, ordered=False)
    return pf.portfolio_in_currency(perf, s.prefixes, s.currencies)


def answered_from_store(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The performance report and the report in preferred currencies, from stored tables alone."""
    performance = pf.portfolio_performance(
        store.read("trades"), store.read("prices"), store.read("instruments"), ordered=False
    )
    # Both reports need the performance figures, so they are computed once.
    performance = computed_once(performance, "performance-report")
    in_currency = pf.portfolio_in_currency(performance, store.read("prefixes"), store.read("currencies"))
    return pf.order_report(performance), in_currency


def reports_from_files(spark: SparkSession, folder: str, payload_glob: str = "*.json") -> DataFrame:
    """Loads delivered files into a new store and answers both reports from it; returns the one in currencies."""
    store = new_store(spark, "reports-from-files")
    ingest.load_delivery(store, folder, payload_glob=payload_glob)
    return answered_from_store(store)[1]


def net_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current holdings per customer and instrument; oversold pairs left out."""
    s = stored_tables(spark, source_dir)
    return pf.net_positions(pf.trade_totals(s.trades))


def oversold_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs that sold more than they bought; the reports drop them whole."""
    s = stored_tables(spark, source_dir)
    return pf.oversold_pairs(pf.trade_totals(s.trades))


def latest_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest stored price of every priced instrument."""
    return pf.latest_prices(stored_tables(spark, source_dir).prices)


def latest_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest stored exchange rate of every currency."""
    return pf.latest_rates(stored_tables(spark, source_dir).currencies)


def mark_to_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every kept position valued at its instrument's newest price (null if unpriced)."""
    s = stored_tables(spark, source_dir)
    return pf.mark_to_market(pf.net_positions(pf.trade_totals(s.trades)), pf.latest_prices(s.prices)).select(
        "customer_id", "instrument_id", "current_qty", "latest_price", "current_value"
    )


def preferred_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trading customer's preferred currency and its newest rate."""
    s = stored_tables(spark, source_dir)
    customers = s.trades.select("customer_id").distinct()
    return pf.preferred_currencies(customers, s.prefixes, s.currencies).select(
        "customer_id", "last_digit", "fav_currency", "latest_rate"
    )


def unpriced_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept positions whose instrument has no stored price."""
    s = stored_tables(spark, source_dir)
    m = pf.mark_to_market(pf.net_positions(pf.trade_totals(s.trades)), pf.latest_prices(s.prices))
    m = m.filter(F.col("latest_price").isNull())
    return pf.with_instrument_attrs(m, s.instruments, "instrument_type").select(
        "customer_id", "instrument_id", "instrument_type", "current_qty"
    )


def _performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = stored_tables(spark, source_dir)
    return pf.portfolio_performance(s.trades, s.prices, s.instruments, ordered=False)


def customer_portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-portfolio totals per customer across instrument types."""
    return rollups.customer_portfolio_summary(_performance(spark, source_dir))


def performance_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept positions rolled up by instrument sector."""
    s = stored_tables(spark, source_dir)
    return rollups.performance_by_attribute(pf.valued_positions(s.trades, s.prices), s.instruments, "sector_name")


def performance_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept positions rolled up by instrument country."""
    s = stored_tables(spark, source_dir)
    return rollups.performance_by_attribute(pf.valued_positions(s.trades, s.prices), s.instruments, "country_name")


def performance_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Performance per customer and type, per type, and in total."""
    return rollups.performance_rollup(_performance(spark, source_dir))


def currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio value per preferred currency, in source amounts and converted."""
    s = stored_tables(spark, source_dir)
    perf = pf.portfolio_performance(s.trades, s.prices, s.instruments, ordered=False)
    return rollups.currency_exposure(pf.portfolio_in_currency(perf, s.prefixes, s.currencies, ordered=False))


def top_customers_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred customers with the highest current portfolio value."""
    return rollups.top_customers_by_value(_performance(spark, source_dir))


def customer_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each instrument type in every customer's current value."""
    return rollups.customer_type_mix(_performance(spark, source_dir))


def portfolio_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest position share and Herfindahl index per customer."""
    s = stored_tables(spark, source_dir)
    return rollups.portfolio_concentration(pf.valued_positions(s.trades, s.prices))
