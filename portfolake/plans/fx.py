"""Exchange-rate payloads: parse, flatten, validate, store.

A payload body is an object whose member ``data`` maps dates to maps from
currency to rate.  It is parsed into that declared shape, which skips all other
members.  The parts below ``data`` are first kept as text and parsed on their
own, so one bad day or rate never spoils the rest, and a body may have any size
that fits a row.  Rates may be JSON numbers or numeric strings; they are read as
text and cast to ``decimal(18,8)``.  Of a repeated member the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolake.operators.keys import insert_if_absent
from portfolake.schemas import (
    ARRIVAL_ORDER,
    CURRENCIES,
    DEFAULT_BASE_CURRENCY,
    DEFAULT_FX_RANGE,
    RATE,
)

PAYLOAD_REASONS = ("body_missing", "body_not_json", "no_data_member")


#: Only standard JSON counts.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "bad"}


def last_of_each(members: Column) -> Column:
    """The entries of a parsed JSON object; of those with the same name, the last one."""

    def in_order(m: Column) -> Column:
        placed = F.transform(F.map_entries(m), lambda x, i: F.struct(x["key"].alias("key"), i.alias("i"), x["value"].alias("value")))
        return F.array_sort(placed)

    def without_earlier(sorted_entries: Column) -> Column:
        following = F.concat(F.slice(F.transform(sorted_entries, lambda x: x["key"]), 2, F.size(sorted_entries)), F.array(F.lit(None).cast("string")))
        marked = F.arrays_zip(sorted_entries.alias("entry"), following.alias("next"))
        return F.transform(
            F.filter(marked, lambda x: ~x["entry"]["key"].eqNullSafe(x["next"])),
            lambda x: F.struct(x["entry"]["key"].alias("key"), x["entry"]["value"].alias("value")),
        )

    repeated = F.size(F.array_distinct(F.map_keys(members))) < F.size(members)
    return F.when(repeated, without_earlier(in_order(members))).otherwise(F.map_entries(members))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``payload_reason`` (null for a usable body) and ``data`` (map from date to the day's JSON text)."""
    parsed = payloads.select("payload_id", "requested_at", "body").withColumn(
        "_parsed", F.from_json("body", "data map<string,string>, bad string", JSON_OPTIONS)
    )
    # What doesn't have the shape may still be JSON, such as a list; such bodies are few and short.
    not_json = F.col("_parsed.bad").isNotNull() & F.try_parse_json("body").isNull()
    # The parser stops at the object's end and would accept anything behind it.
    goes_on = F.col("_parsed.data").isNotNull() & ~F.rtrim("body", F.lit(" \t\r\n")).endswith("}")
    reason = (
        F.when(F.col("body").isNull(), F.lit("body_missing"))
        .when(not_json | goes_on | (F.trim("body") == ""), F.lit("body_not_json"))
        .when(F.col("_parsed.data").isNull(), F.lit("no_data_member"))
    )
    return parsed.select("payload_id", "requested_at", F.col("_parsed.data").alias("data"), reason.alias("payload_reason"))


def entries(parsed: DataFrame) -> DataFrame:
    """One row per date -> currency -> rate entry of every usable payload.

    ``rate_is_null`` marks a JSON null; ``rate`` is null when the value is not
    a number or a numeric string.
    """
    days = parsed.filter(F.col("payload_reason").isNull()).select(
        "payload_id", "requested_at", F.explode(last_of_each(F.col("data"))).alias("_day")
    )
    rates = days.select(
        "payload_id",
        "requested_at",
        F.col("_day.key").alias("date"),
        F.explode(last_of_each(F.from_json("_day.value", "map<string,string>", JSON_OPTIONS))).alias("_rate"),
    )
    return rates.select(
        "payload_id",
        "requested_at",
        "date",
        F.col("_rate.key").alias("currency"),
        F.col("_rate.value").isNull().alias("rate_is_null"),
        F.col("_rate.value").try_cast(RATE).alias("rate"),
    )


def flatten(payloads: DataFrame, base: str = DEFAULT_BASE_CURRENCY) -> DataFrame:
    """Every entry of every readable payload, no range filter and no deduplication."""
    return entries(parse_payloads(payloads)).select(
        "payload_id",
        F.col("requested_at").cast("timestamp").alias("requested_at"),
        "date",
        "currency",
        F.lit(base).alias("base_currency"),
        "rate",
    )


def in_range(date_col: str, date_range: tuple[str, str]) -> Column:
    return F.col(date_col).between(F.lit(date_range[0]), F.lit(date_range[1]))


def entry_reason() -> Column:
    """The first failing check of an entry, or null when it can be stored."""
    return (
        F.when(F.length("date") > CURRENCIES.max_length["date"], F.lit("date_too_long"))
        .when(F.length("currency") > CURRENCIES.max_length["currency"], F.lit("currency_too_long"))
        .when(F.col("rate_is_null"), F.lit("rate_missing"))
        .when(F.col("rate").isNull(), F.lit("rate_not_numeric"))
    )


def checked_entries(
    payloads: DataFrame, date_range: tuple[str, str] = DEFAULT_FX_RANGE
) -> tuple[DataFrame, DataFrame]:
    """(parsed payloads, in-range entries with a ``reason`` column)."""
    parsed = parse_payloads(payloads)
    ent = entries(parsed).filter(in_range("date", date_range)).withColumn("reason", entry_reason())
    return parsed, ent


def rate_candidates(
    payloads: DataFrame, date_range: tuple[str, str] = DEFAULT_FX_RANGE
) -> DataFrame:
    """In-range, valid rate entries with their payload's arrival columns."""
    _, ent = checked_entries(payloads, date_range)
    return ent.filter(F.col("reason").isNull()).select(
        "payload_id", "requested_at", "date", "currency", "rate"
    )


def fx_rejects(payloads: DataFrame, date_range: tuple[str, str] = DEFAULT_FX_RANGE) -> DataFrame:
    """Unusable payloads (one row each) and rejected in-range entries (first reason)."""
    parsed, ent = checked_entries(payloads, date_range)
    bad_payloads = parsed.filter(F.col("payload_reason").isNotNull()).select(
        "payload_id",
        F.lit(None).cast("string").alias("date"),
        F.lit(None).cast("string").alias("currency"),
        F.col("payload_reason").alias("reason"),
    )
    bad_entries = ent.filter(F.col("reason").isNotNull()).select(
        "payload_id", "date", "currency", "reason"
    )
    return bad_payloads.unionByName(bad_entries)


def stored_rates(
    candidates: DataFrame, stored: DataFrame | None = None, base: str = DEFAULT_BASE_CURRENCY
) -> DataFrame:
    """First candidate per (date, currency) in payload arrival order, unseen keys only."""
    new = insert_if_absent(candidates, stored, CURRENCIES.key, ARRIVAL_ORDER["fx_payloads"])
    return new.select(
        "date", F.lit(base).alias("base_currency"), "currency", F.col("rate").alias("price")
    )
