"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from portfolake.schemas import AMOUNT_SUM, QTY_SUM

BUY = "BUY"
SELL = "SELL"

# execution_time values in this exact form are timestamps (UTC, microseconds).
EXECUTION_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"
EXECUTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def is_buy(direction: str = "direction") -> Column:
    """Exact, case-sensitive match; any other direction counts as neither side."""
    return F.col(direction) == F.lit(BUY)


def is_sell(direction: str = "direction") -> Column:
    return F.col(direction) == F.lit(SELL)


def side_amount(cond: Column, x: Column) -> Column:
    """``x`` when the side matches, else 0 -- never null for a null direction."""
    return F.when(cond, x).otherwise(F.lit(0))


def notional(size: str = "execution_size", price: str = "execution_price") -> Column:
    """Exact size x price: decimal(18,6) x decimal(18,6) -> decimal(37,12)."""
    return F.col(size) * F.col(price)


def signed_size(direction: str = "direction", size: str = "execution_size") -> Column:
    """+size for BUY, -size for SELL, 0 for anything else."""
    return (
        F.when(is_buy(direction), F.col(size))
        .when(is_sell(direction), -F.col(size))
        .otherwise(F.lit(0))
    )


def valued(qty: Column, price: Column) -> Column:
    """Exact quantity x price, for values below 10^25.

    Up to 13 digits before the point, the product of a quantity and a
    decimal(18,6) price fits decimal(38,12).  Of larger quantities, the whole
    trillions are multiplied apart from the rest.  ANSI mode turns a value out of
    range into an error instead of a silent null.
    """
    trillion = F.lit(Decimal(10**12))
    rest = qty % trillion
    trillions = ((qty - rest) / trillion).cast("decimal(20,0)")
    large = ((trillions * price).cast("decimal(20,6)") * trillion).cast("decimal(37,12)")
    apart = large + (rest.cast("decimal(19,6)") * price).cast("decimal(37,12)")
    fits = F.abs(qty) < F.lit(Decimal(10**13))
    return F.when(fits, (qty.cast("decimal(19,6)") * price).cast(AMOUNT_SUM)).otherwise(apart.cast(AMOUNT_SUM))


def total_return(value: Column, sells: Column, buys: Column) -> Column:
    """value + sells - buys, exact at 12 decimal places."""
    return (
        value.cast("decimal(36,12)") + sells.cast("decimal(36,12)") - buys.cast("decimal(36,12)")
    ).cast(AMOUNT_SUM)


def roi(value: Column, sells: Column, buys: Column) -> Column:
    """100 x ((value + sells) / buys - 1) in percent, as a double.

    Null when buys is 0 or value is null, where a database would fail the
    whole query on the division.
    """
    num = (value.cast("decimal(37,12)") + sells.cast("decimal(37,12)")).cast("double")
    den = buys.cast("double")
    return F.when((buys != 0) & value.isNotNull(), F.lit(100.0) * (num / den - F.lit(1.0)))


def last_digit(customer_id: str = "customer_id") -> Column:
    """Last character of the id written in decimal (``-17`` -> ``'7'``)."""
    return F.substring(F.col(customer_id).cast("long").cast("string"), -1, 1)


def qty_sum(c: Column) -> Column:
    return F.sum(c).cast(QTY_SUM)


def amount_sum(c: Column) -> Column:
    return F.sum(c).cast(AMOUNT_SUM)


def well_formed_execution_time(col: str = "execution_time") -> Column:
    return F.col(col).rlike(EXECUTION_TIME_PATTERN)


def execution_ts(col: str = "execution_time") -> Column:
    """execution_time as a timestamp when well formed, else null."""
    return F.when(
        well_formed_execution_time(col), F.try_to_timestamp(F.col(col), F.lit(EXECUTION_TIME_FORMAT))
    )


def execution_wall_clock(col: str = "execution_time") -> Column:
    """execution_time as a ``timestamp_ntz`` holding the written (UTC) wall clock.

    Parsing and casting both use the session time zone, so the round trip
    returns exactly the written date and time, comparable with other UTC
    ``timestamp_ntz`` columns such as ``landed_at``.
    """
    return execution_ts(col).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours, as a double, for two ``timestamp_ntz`` values."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def trade_date(col: str = "execution_time") -> Column:
    return F.substring(F.col(col), 1, 10)


def compact_date_as_date(col: str = "date") -> Column:
    """A ``yyyyMMdd`` text as a date when it is exactly that form and a real calendar day."""
    c = F.col(col)
    parsed = F.try_to_date(c, "yyyyMMdd")
    return F.when(
        c.rlike(r"^\d{8}$") & (F.date_format(parsed, "yyyyMMdd") == c), parsed
    )


def iso_date_as_date(col: str = "date") -> Column:
    """A ``yyyy-MM-dd`` text as a date when it is exactly that form and a real calendar day."""
    c = F.col(col)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == c), parsed
    )


def reasons(*checks: tuple[Column, str]) -> Column:
    """An array of the labels whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in checks]))
