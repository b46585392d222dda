"""Validated, first-write-wins loads of the landed feeds.

Every load follows the same order: validate (each row gets the array of the
checks it fails), keep the first valid row per key in arrival order, drop keys
that are already stored, append.  Validating before deduplicating means a bad
row never hides a later good row of its key.

The ``validate_*`` functions return the landed rows with a ``reasons`` column
(an empty array for a valid row); ``stored_*`` functions return the rows a
load onto a given store (or an empty one) appends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolake.functions.columns import reasons
from portfolake.operators.keys import insert_if_absent
from portfolake.schemas import (
    ARRIVAL_ORDER,
    INSTRUMENTS,
    PREFIXES,
    PRICES,
    TRADES,
    TableSpec,
)


def text_as_empty(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Null text cells become empty strings, as blank CSV cells do."""
    for c in spec.text_as_empty:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return df


def _known_instrument(df: DataFrame, stored_instruments: DataFrame) -> DataFrame:
    """Adds ``_known``: true when instrument_id is a stored instrument.

    A left join against the stored keys only; adaptive execution broadcasts
    the key list when it is measured small and falls back to a shuffle join
    otherwise.
    """
    ids = stored_instruments.select("instrument_id").withColumn("_known", F.lit(True))
    return df.join(ids, on="instrument_id", how="left").withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False))
    )


def _unknown_instrument() -> Column:
    return F.col("instrument_id").isNotNull() & ~F.col("_known")


def is_valid() -> Column:
    return F.size("reasons") == 0


# -- instruments ---------------------------------------------------------------


def validate_instruments(landed: DataFrame) -> DataFrame:
    return landed.withColumn(
        "reasons", reasons((F.col("instrument_id").isNull(), "missing_instrument_id"))
    )


def stored_instruments(landed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    valid = text_as_empty(validate_instruments(landed).filter(is_valid()), INSTRUMENTS)
    new = insert_if_absent(valid, stored, INSTRUMENTS.key, ARRIVAL_ORDER["instruments"])
    return new.select(*INSTRUMENTS.columns)


# -- prices --------------------------------------------------------------------


def validate_prices(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    df = _known_instrument(landed, instruments)
    return df.withColumn(
        "reasons",
        reasons(
            (F.col("price").isNull(), "missing_price"),
            (F.col("instrument_id").isNull(), "missing_instrument_id"),
            (F.length(F.coalesce(F.col("date"), F.lit(""))) > PRICES.max_length["date"], "date_too_long"),
            (_unknown_instrument(), "unknown_instrument_id"),
        ),
    ).drop("_known")


def stored_prices(
    landed: DataFrame, instruments: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    valid = text_as_empty(validate_prices(landed, instruments).filter(is_valid()), PRICES)
    new = insert_if_absent(valid, stored, PRICES.key, ARRIVAL_ORDER["prices"])
    return new.select(*PRICES.columns)


# -- trades --------------------------------------------------------------------


def validate_trades(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    df = _known_instrument(landed, instruments)
    return df.withColumn(
        "reasons",
        reasons(
            (F.col("execution_size").isNull(), "missing_execution_size"),
            (F.col("execution_price").isNull(), "missing_execution_price"),
            (F.col("instrument_id").isNull(), "missing_instrument_id"),
            (_unknown_instrument(), "unknown_instrument_id"),
        ),
    ).drop("_known")


def valid_trades(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Landed trades passing validation, null text as '', provenance kept."""
    return text_as_empty(validate_trades(landed, instruments).filter(is_valid()), TRADES).drop(
        "reasons"
    )


def stored_trades(
    landed: DataFrame, instruments: DataFrame, stored: DataFrame | None = None, keep_provenance=False
) -> DataFrame:
    new = insert_if_absent(
        valid_trades(landed, instruments), stored, TRADES.key, ARRIVAL_ORDER["trades"]
    )
    return new if keep_provenance else new.select(*TRADES.columns)


# -- prefixes ------------------------------------------------------------------


def validate_prefixes(landed: DataFrame) -> DataFrame:
    return landed.withColumn(
        "reasons",
        reasons(
            (F.col("last_digit").isNull(), "missing_last_digit"),
            (F.col("currency").isNull(), "missing_currency"),
            (F.length("last_digit") > PREFIXES.max_length["last_digit"], "last_digit_too_long"),
            (F.length("currency") > PREFIXES.max_length["currency"], "currency_too_long"),
        ),
    )


def stored_prefixes(landed: DataFrame) -> DataFrame:
    """The lookup has no key: every accepted row is stored, repeats included."""
    return validate_prefixes(landed).filter(is_valid()).select(*PREFIXES.columns)


# -- rejects ---------------------------------------------------------------------

REJECT_COLUMNS = {
    "instruments": [*INSTRUMENTS.columns, "source_file", "line_no", "reasons"],
    "prices": [*PRICES.columns, "source_file", "line_no", "reasons"],
    "trades": [*TRADES.columns, "source_file", "line_no", "reasons"],
}


def rejects(validated: DataFrame, table: str) -> DataFrame:
    """Rows failing validation, as delivered, with every failing check."""
    return validated.filter(~is_valid()).select(*REJECT_COLUMNS[table])


@dataclass(frozen=True)
class StoredTables:
    """What first-write-wins loads onto an empty store would hold, as lazy DataFrames."""

    instruments: DataFrame
    prices: DataFrame
    trades: DataFrame
    currencies: DataFrame
    prefixes: DataFrame
