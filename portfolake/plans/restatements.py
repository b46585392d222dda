"""Month-end positions as reported, and as they should have been.

A trade has two times: when it was executed, and when it landed and became known.
A month's statement holds what was known at the month's end.  A trade that lands in
a later month than it was executed in is missing from every statement in between.
Only these late trades can change a statement, so everything else is computed
for the positions that they touch.

Loads keep the first delivery of a key.  ``corrected_tables`` has what counts if
later corrections do, and ``changed_rows`` what that changes in a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolake.functions.columns import execution_wall_clock, signed_size, valued
from portfolake.operators.keys import last_per_key
from portfolake.plans import loads
from portfolake.plans.timeseries import dated_prices
from portfolake.schemas import ARRIVAL_ORDER, INSTRUMENTS, PRICES, QTY_SUM, STORED_TABLES, TRADES

PAIR = ["customer_id", "instrument_id"]


def _month_number(c: Column) -> Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def restatements(trades: DataFrame, prices: DataFrame, year: int = 2020) -> DataFrame:
    """Positions at the month ends of ``year`` that were reported wrongly.

    ``trades`` are the stored trades with their landed_at.  Returns the month,
    the pair, reported_qty and restated_qty, the newest price up to the month's
    end (null if there is none) and value_change.
    """
    t = trades.withColumn("_time", execution_wall_clock()).filter(F.col("_time").isNotNull())
    monthly = t.groupBy(*PAIR, _month_number(F.col("_time")).alias("executed"), _month_number(F.col("landed_at")).alias("landed")).agg(
        F.sum(signed_size()).alias("qty")
    )
    first, last = F.lit(12 * year), F.lit(12 * year + 11)
    late = monthly.withColumns({"from": F.greatest("executed", first), "to": F.least(F.col("landed") - 1, last)}).filter("from <= to")
    missing = late.withColumn("month", F.explode(F.sequence("from", "to"))).groupBy(*PAIR, "month").agg(F.sum("qty").alias("missing"))
    missing = missing.filter("missing <> 0")

    changes = monthly.groupBy(*PAIR, "executed").agg(F.sum("qty").alias("qty"))
    restated = missing.join(changes, PAIR).filter("executed <= month").groupBy(*PAIR, "month", "missing").agg(
        F.sum("qty").cast(QTY_SUM).alias("restated_qty")
    )

    closes = dated_prices(prices).groupBy("instrument_id", _month_number(F.col("day")).alias("priced")).agg(
        F.max_by("price", "day").alias("price")
    )
    wanted = missing.select("instrument_id", "month").distinct()
    newest = wanted.join(closes, "instrument_id").filter("priced <= month").groupBy("instrument_id", "month").agg(
        F.max_by("price", "priced").alias("price")
    )
    month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return restated.join(newest, ["instrument_id", "month"], "left").select(
        month.alias("month"),
        *PAIR,
        (F.col("restated_qty") - F.col("missing")).cast(QTY_SUM).alias("reported_qty"),
        "restated_qty",
        "price",
        valued(F.col("missing"), F.col("price")).alias("value_change"),
    )


def corrected_tables(landed: dict[str, DataFrame], instruments: DataFrame) -> dict[str, DataFrame]:
    """What the tables hold if corrections count: the last delivery of every instrument and price, and all different trades.

    ``landed`` has the delivered instruments, prices and trades; ``instruments``
    are the stored ones.
    """
    valid = {
        "instruments": loads.validate_instruments(landed["instruments"]),
        "prices": loads.validate_prices(landed["prices"], instruments),
        "trades": loads.validate_trades(landed["trades"], instruments),
    }
    rows = {t: loads.text_as_empty(df.filter(loads.is_valid()), STORED_TABLES[t]) for t, df in valid.items()}
    return {
        "instruments": last_per_key(rows["instruments"], INSTRUMENTS.key, ARRIVAL_ORDER["instruments"]),
        "prices": last_per_key(rows["prices"], PRICES.key, ARRIVAL_ORDER["prices"]),
        "trades": rows["trades"].select(*TRADES.columns).distinct(),
    }


def changed_rows(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rows of two performance reports that differ or that only one of them has."""
    figures = ["total_buys", "total_sells", "current_value", "return"]
    same = F.lit(True)
    for c in ("customer_id", "instrument_type"):
        same &= F.col(f"stored.{c}").eqNullSafe(F.col(f"corrected.{c}"))
    both = stored.alias("stored").join(corrected.alias("corrected"), same, "full")
    equal = F.lit(True)
    for c in ("customer_id", "qty_buys", "qty_sells", "total_buys", "total_sells", "current_value"):
        equal &= F.col(f"stored.{c}").eqNullSafe(F.col(f"corrected.{c}"))
    return both.filter(~equal).select(
        F.coalesce("stored.customer_id", "corrected.customer_id").alias("customer_id"),
        F.coalesce("stored.instrument_type", "corrected.instrument_type").alias("instrument_type"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("stored", "corrected") for c in figures],
    )
