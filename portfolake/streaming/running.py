"""Results that streams keep current by adding to them.

Each result can be put together from parts: totals add up, of two newest prices
the newer one counts, and sessions that lie close enough become one.  So every
micro-batch only writes what its own rows add, one row per key that it touches,
and reading merges the parts.  No micro-batch reads or rewrites what is there, no
state is held between them, and rows may come in any order, however late.

Parts are published like batches of a stored table, each under the name of its
micro-batch, so a replay after a restart adds nothing twice.  Now and then they
are folded into one part, which keeps reading as cheap as the result is large.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portfolake.functions.columns import (
    amount_sum,
    execution_wall_clock,
    hours_between,
    is_buy,
    is_sell,
    notional,
    qty_sum,
    side_amount,
    well_formed_execution_time,
)
from portfolake.plans.portfolio import trade_totals
from portfolake.plans.timeseries import merged_sessions, sessions_within_days
from portfolake.schemas import AMOUNT_SUM, PRICES, QTY_SUM, TableSpec
from portfolake.sources.store import REPLACING, TableStore

LATE_WINDOW_HOURS = 48
#: Parts that may pile up before they are folded into one.
MOST_PARTS = 100


@dataclass(frozen=True)
class RunningResult:
    """A result made of parts, and the stored table whose rows it follows."""

    parts: TableSpec
    source: str
    part: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def _parts(name: str, key: dict[str, T.DataType], values: dict[str, T.DataType]) -> TableSpec:
    return TableSpec(name, T.StructType([T.StructField(c, t) for c, t in (key | values).items()]), tuple(key))


def _merged_positions(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy("customer_id", "instrument_id").agg(
        *(qty_sum(F.col(c)).alias(c) for c in ("qty_buys", "qty_sells")),
        *(amount_sum(F.col(c)).alias(c) for c in ("total_buys", "total_sells")),
    )
    return totals.withColumn("current_qty", (F.col("qty_buys") - F.col("qty_sells")).cast(QTY_SUM))


NET_POSITIONS = RunningResult(
    _parts(
        "net_positions",
        {"customer_id": T.LongType(), "instrument_id": T.LongType()},
        {"qty_buys": QTY_SUM, "qty_sells": QTY_SUM, "total_buys": AMOUNT_SUM, "total_sells": AMOUNT_SUM},
    ),
    "trades",
    trade_totals,
    _merged_positions,
)


def _newest_prices(prices: DataFrame) -> DataFrame:
    newest = prices.groupBy("instrument_id").agg(F.max(F.struct("date", "price")).alias("newest"))
    return newest.select("newest.date", "newest.price", "instrument_id")


LATEST_PRICES = RunningResult(
    TableSpec(name="latest_prices", schema=PRICES.schema, key=("instrument_id",)), "prices", _newest_prices, _newest_prices
)


def _hourly_volume(trades: DataFrame) -> DataFrame:
    """Trades that landed in time are summed up, later ones are counted as dropped."""
    timed = trades.filter(well_formed_execution_time()).withColumn("w", F.window(execution_wall_clock(), "1 hour"))
    late = hours_between(F.col("w.end").cast("timestamp_ntz"), F.col("landed_at"))
    counted, traded = F.col("counted"), is_buy() | is_sell()
    return (
        timed.withColumn("counted", late <= LATE_WINDOW_HOURS)
        .groupBy("instrument_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"))
        .agg(
            F.count(F.when(counted, 1)).alias("n_trades"),
            F.count(F.when(~counted, 1)).alias("n_dropped"),
            qty_sum(side_amount(counted & is_buy(), F.col("execution_size"))).alias("buy_qty"),
            qty_sum(side_amount(counted & is_sell(), F.col("execution_size"))).alias("sell_qty"),
            amount_sum(side_amount(counted & traded, notional())).alias("turnover"),
        )
    )


def _merged_volume(parts: DataFrame) -> DataFrame:
    return parts.groupBy("instrument_id", "window_start").agg(
        *(F.sum(c).alias(c) for c in ("n_trades", "n_dropped")),
        *(qty_sum(F.col(c)).alias(c) for c in ("buy_qty", "sell_qty")),
        amount_sum(F.col("turnover")).alias("turnover"),
    )


VOLUME_WINDOWS = RunningResult(
    _parts(
        "volume_windows",
        {"instrument_id": T.LongType(), "window_start": T.TimestampNTZType()},
        {
            "n_trades": T.LongType(),
            "n_dropped": T.LongType(),
            "buy_qty": QTY_SUM,
            "sell_qty": QTY_SUM,
            "turnover": AMOUNT_SUM,
        },
    ),
    "trade_landings",
    _hourly_volume,
    _merged_volume,
)


CUSTOMER_SESSIONS = RunningResult(
    _parts(
        "customer_sessions",
        {"customer_id": T.LongType(), "session_start": T.TimestampType()},
        {"session_end": T.TimestampType(), "n_trades": T.LongType(), "turnover": AMOUNT_SUM},
    ),
    "trades",
    sessions_within_days,
    merged_sessions,
)

RUNNING_RESULTS = (NET_POSITIONS, LATEST_PRICES, VOLUME_WINDOWS, CUSTOMER_SESSIONS)


def result_store(spark: SparkSession, root: str) -> TableStore:
    """A store for the parts of all running results."""
    return TableStore(spark, root, {r.parts.name: r.parts for r in RUNNING_RESULTS})


def current(result: RunningResult, results: TableStore) -> DataFrame:
    """The result as of the last finished micro-batch."""
    return result.merge(results.read(result.parts.name))


def add_rows(result: RunningResult, results: TableStore, rows: DataFrame, label: str, most_parts: int = MOST_PARTS) -> None:
    """Publishes what ``rows`` add to the result, once per label."""
    name = result.parts.name
    if not results.commit(name, result.part(rows), label):
        return
    labels = results.committed_batches(name)
    if len([x for x in labels if not x.endswith(REPLACING)]) % most_parts == 0:
        results.replace(name, current(result, results), f"folded-{label}")
