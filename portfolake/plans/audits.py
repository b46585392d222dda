"""What first-write-wins ignored or could not decide: corrections, conflicts,
key collisions, revisions, late and stale data.

The ignored-versus-stored comparisons use one window per key, ordered by
arrival: the first row's values are carried to the later rows with
``first()`` and compared in place, so no self join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portfolake.functions.columns import (
    compact_date_as_date,
    execution_wall_clock,
    hours_between,
    well_formed_execution_time,
)
from portfolake.schemas import ARRIVAL_ORDER, INSTRUMENTS


def _arrival_window(key, order):
    return Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])


def _with_first(df: DataFrame, key, order, cols: dict[str, str]) -> DataFrame:
    w = _arrival_window(key, order)
    df = df.withColumn("_arrival", F.row_number().over(w))
    for src, name in cols.items():
        # The default running frame starts at the first row in arrival order.
        df = df.withColumn(name, F.first(src).over(w))
    return df


def price_corrections(valid_prices: DataFrame) -> DataFrame:
    """Later rows of a stored (date, instrument) whose price differs from the stored one."""
    d = _with_first(
        valid_prices,
        ["date", "instrument_id"],
        ARRIVAL_ORDER["prices"],
        {"price": "stored_price", "source_file": "stored_file"},
    )
    return d.filter((F.col("_arrival") > 1) & (F.col("price") != F.col("stored_price"))).select(
        "date",
        "instrument_id",
        "stored_price",
        F.col("price").alias("ignored_price"),
        "stored_file",
        F.col("source_file").alias("ignored_file"),
        F.col("line_no").alias("ignored_line"),
    )


def instrument_master_conflicts(valid_instruments: DataFrame) -> DataFrame:
    """Re-delivered master rows whose attributes differ from the stored (first) row."""
    attrs = [c for c in INSTRUMENTS.columns if c != "instrument_id"]
    d = _with_first(
        valid_instruments,
        ["instrument_id"],
        ARRIVAL_ORDER["instruments"],
        {**{a: f"_stored_{a}" for a in attrs}, "source_file": "stored_file"},
    )
    changed = F.array_compact(
        F.array(*[F.when(F.col(a) != F.col(f"_stored_{a}"), F.lit(a)) for a in attrs])
    )
    return (
        d.filter(F.col("_arrival") > 1)
        .withColumn("changed_columns", changed)
        .filter(F.size("changed_columns") > 0)
        .select(
            "instrument_id",
            "changed_columns",
            "stored_file",
            F.col("source_file").alias("ignored_file"),
            F.col("line_no").alias("ignored_line"),
        )
    )


def fx_rate_revisions(candidates: DataFrame) -> DataFrame:
    """Later candidates of a stored (date, currency) with another rate."""
    d = _with_first(
        candidates,
        ["date", "currency"],
        ARRIVAL_ORDER["fx_payloads"],
        {"rate": "stored_price", "payload_id": "stored_payload_id"},
    )
    return d.filter((F.col("_arrival") > 1) & (F.col("rate") != F.col("stored_price"))).select(
        "date",
        "currency",
        "stored_payload_id",
        F.col("payload_id").alias("ignored_payload_id"),
        "stored_price",
        F.col("rate").alias("ignored_price"),
        F.when(
            F.col("stored_price") != 0,
            F.col("rate").cast("double") / F.col("stored_price").cast("double") - F.lit(1.0),
        ).alias("relative_change"),
    )


def trade_key_collisions(valid_trades: DataFrame) -> DataFrame:
    """Keys carried by trades that differ in direction, size, price or instrument.

    One aggregation per key (partial on the map side); the kept instrument is
    the one of the earliest row in arrival order (``min_by``).
    """
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER["trades"]])
    variant = F.struct("direction", "execution_size", "execution_price", "instrument_id")
    out = valid_trades.groupBy("customer_id", "execution_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(variant).alias("n_variants"),
        F.min_by("instrument_id", order).alias("kept_instrument_id"),
    )
    return out.filter(F.col("n_variants") > 1)


def late_trades(trades: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Lines that landed more than ``max_delay_hours`` after execution."""
    d = trades.filter(well_formed_execution_time()).withColumn("_exec", execution_wall_clock())
    delay = hours_between(F.col("_exec"), F.col("landed_at").cast("timestamp_ntz"))
    return (
        d.withColumn("delay_hours", delay)
        .filter(F.col("_exec").isNotNull() & (F.col("delay_hours") > max_delay_hours))
        .select(
            "customer_id", "execution_time", "instrument_id", "source_file", "line_no", F.col("landed_at").cast("timestamp").alias("landed_at"), "delay_hours"
        )
    )


def stale_prices(prices: DataFrame, instruments: DataFrame, max_age_days: int = 10) -> DataFrame:
    """Instruments whose newest dated price is more than ``max_age_days`` before the newest of all."""
    dated = prices.withColumn("_d", compact_date_as_date("date")).filter(F.col("_d").isNotNull())
    reference = dated.select(F.max("_d")).scalar()
    latest = dated.groupBy("instrument_id").agg(F.max("_d").alias("_latest"))
    d = instruments.select("instrument_id", "instrument_type").join(latest, "instrument_id", "left")
    age = F.datediff(reference, F.col("_latest"))
    return d.filter(F.col("_latest").isNull() | (age > max_age_days)).select(
        "instrument_id",
        "instrument_type",
        F.date_format("_latest", "yyyyMMdd").alias("latest_date"),
        age.cast("int").alias("days_stale"),
    )
