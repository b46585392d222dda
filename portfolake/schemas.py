"""Table declarations.

Each stored table is declared once: its columns and Spark types, its unique
key (if any), the text columns whose blank cells count as empty strings, and
the length limits a value must respect to be stored.  Landed inputs carry the
same business columns plus their provenance (file, line, landing time), which
fixes the arrival order that first-write-wins depends on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)
RATE = T.DecimalType(18, 8)
QTY_SUM = T.DecimalType(38, 6)
AMOUNT_SUM = T.DecimalType(38, 12)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    text_as_empty: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    #: A key column whose values rise with the time of delivery, more or less.
    rises_with_time: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


INSTRUMENTS = TableSpec(
    name="instruments",
    schema=T.StructType(
        [
            T.StructField("instrument_id", T.LongType()),
            T.StructField("sector_name", T.StringType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("index_name", T.StringType()),
            T.StructField("instrument_type", T.StringType()),
        ]
    ),
    key=("instrument_id",),
    text_as_empty=("sector_name", "country_name", "index_name", "instrument_type"),
    required=("instrument_id",),
)

PRICES = TableSpec(
    name="prices",
    schema=T.StructType(
        [
            T.StructField("date", T.StringType()),
            T.StructField("price", PRICE),
            T.StructField("instrument_id", T.LongType()),
        ]
    ),
    key=("date", "instrument_id"),
    text_as_empty=("date",),
    required=("price", "instrument_id"),
    max_length={"date": 8},
    rises_with_time="date",
)

TRADES = TableSpec(
    name="trades",
    schema=T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("execution_time", T.StringType()),
            T.StructField("direction", T.StringType()),
            T.StructField("execution_size", PRICE),
            T.StructField("execution_price", PRICE),
            T.StructField("instrument_id", T.LongType()),
        ]
    ),
    key=("customer_id", "execution_time"),
    text_as_empty=("execution_time", "direction"),
    required=("execution_size", "execution_price", "instrument_id"),
    rises_with_time="execution_time",
)

CURRENCIES = TableSpec(
    name="currencies",
    schema=T.StructType(
        [
            T.StructField("date", T.StringType()),
            T.StructField("base_currency", T.StringType()),
            T.StructField("currency", T.StringType()),
            T.StructField("price", RATE),
        ]
    ),
    key=("date", "currency"),
    max_length={"date": 10, "currency": 5, "base_currency": 5},
)

PREFIXES = TableSpec(
    name="prefixes",
    schema=T.StructType(
        [
            T.StructField("last_digit", T.StringType()),
            T.StructField("currency", T.StringType()),
        ]
    ),
    key=(),
    required=("last_digit", "currency"),
    max_length={"last_digit": 1, "currency": 5},
)

# Stored trades with the landing they came from, written next to ``trades``
# by streaming ingest for consumers that judge lateness.
TRADE_LANDINGS = TableSpec(
    name="trade_landings",
    schema=T.StructType(
        [*TRADES.schema.fields, T.StructField("source_file", T.StringType()),
         T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampNTZType())]
    ),
    key=TRADES.key,
)

# Trades that failed a check, as delivered, waiting for the check to pass.
TRADE_QUARANTINE = TableSpec(
    name="trade_quarantine",
    schema=T.StructType([*TRADE_LANDINGS.schema.fields, T.StructField("reasons", T.ArrayType(T.StringType()))]),
)

STORED_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (INSTRUMENTS, PRICES, TRADES, CURRENCIES, PREFIXES, TRADE_LANDINGS, TRADE_QUARANTINE)
}

# Arrival order of each landed input: the first row of a key in this order is
# the one a first-write-wins load keeps.
ARRIVAL_ORDER: dict[str, tuple[str, ...]] = {
    "instruments": ("source_file", "line_no"),
    "prices": ("source_file", "line_no"),
    "trades": ("landed_at", "source_file", "line_no"),
    "fx_payloads": ("requested_at", "payload_id"),
}

# Provenance columns carried by landed rows next to the business columns.
PROVENANCE: dict[str, tuple[str, ...]] = {
    "instruments": ("source_file", "line_no"),
    "prices": ("source_file", "line_no"),
    "trades": ("source_file", "line_no", "landed_at"),
}

# Columns of the delivered CSV files, besides source_file; rate responses are JSON files.
_LINE = T.StructField("line_no", T.LongType())
DELIVERIES: dict[str, T.StructType | None] = {
    "instruments": T.StructType([*INSTRUMENTS.schema.fields, _LINE]),
    "prices": T.StructType([*PRICES.schema.fields, _LINE]),
    "trades": T.StructType([*TRADES.schema.fields, _LINE, T.StructField("landed_at", T.TimestampNTZType())]),
    "prefixes": PREFIXES.schema,
    "fx_payloads": None,
}

FX_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Exchange rates are quoted per one unit of this currency unless told otherwise.
DEFAULT_BASE_CURRENCY = "EUR"
# Rate dates a load keeps, both ends inclusive, compared as text.
DEFAULT_FX_RANGE = ("2020-01-02", "2020-12-30")


def empty_df(spark, spec: TableSpec):
    return spark.createDataFrame([], spec.schema)
